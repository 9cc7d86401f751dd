"""Encoding and decoding with the pieces of a SentencePiece model, by a streaming Viterbi search.

The search goes over the characters once and keeps, for every boundary, the best path of pieces to it. In a
unigram model, the best path is the one whose pieces' scores add up highest. In a byte-pair model, it is the
result of the merges. Two pieces may follow each other there only if merging their joint text gives these two
again, and under this condition just one path reaches each boundary: the one that merging gives.

A piece has a largest length, so only that many last positions can still be continued. Whenever the paths to all
of these come from one earlier boundary, everything before it is settled: its ids are handed out and forgotten.
Texts of any length thus need a small window.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from workhours.llm.batches import id_and_text, map_arrow

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 600_000
CACHED_PAIRS = 500_000
_NEVER = float("-inf")
_MARKS = ".,!?:;#*$%&|"  # often written right after a word
_BYTE_PAIR = 2  # the model type; all others are read as unigram models
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6


class PieceModel:
    """The pieces of a model file with their ids and scores. Models that rewrite the text first are refused."""

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep the text as it is can be used")
        self.space_first = rules.add_dummy_prefix
        self.scores = {p.piece: (p.score, i) for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER)}
        self.prefixes = {p[:k] for p in self.scores for k in range(1, len(p) + 1)}
        self.longest = max(map(len, self.scores))
        self.unknown_score = min(s for s, _ in self.scores.values()) - UNKNOWN_PENALTY
        self.byte_ids = [0] * 256
        self.unknown_id = next((i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN), 0)
        self.texts = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == _BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.texts[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type in (_NORMAL, _USER):
                self.texts[i] = p.piece.replace(SPACE, " ").encode()
        self.has_bytes = model.trainer_spec.byte_fallback
        self.merges = model.trainer_spec.model_type == _BYTE_PAIR
        self.pairs: dict[tuple[str, str], bool] = {}
        # Words can be segmented one by one if pieces have the space only in front, or have nothing else.
        self.by_word = not any(SPACE in p[1:] and p.strip(SPACE) or "\n" in p for p in self.scores)

        # Marks after a word can be segmented apart from it if no piece has a mark after a letter.
        self.by_mark = not any(a.isalpha() and b in _MARKS for p in self.scores for a, b in zip(p, p[1:]))

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives: again and again, the neighbours that make the best piece are joined."""
        parts = list(text)
        while True:
            joined = [self.scores.get(a + b, (_NEVER,))[0] for a, b in zip(parts, parts[1:])]
            best = max(joined, default=_NEVER)
            if best == _NEVER:
                return parts
            k = joined.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether a piece may come after another in a byte-pair model."""
        pair = (before, piece)
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            found = self.pairs[pair] = self.merged(before + piece) == [before, piece]
        return found

    def ids_of(self, piece: str) -> list[int]:
        """A piece's id; for a character without one, the ids of its bytes or the unknown id."""
        known = self.scores.get(piece)
        if known:
            return [known[1]]
        return [self.byte_ids[b] for b in piece.encode()] if self.has_bytes else [self.unknown_id]


class ViterbiStream:
    """Segments text that arrives in parts; both methods return the ids that are settled by then."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.text = ""  # not settled yet
        self.best: list[float] = [0.0]  # per boundary in the text, the highest score of a path to it
        self.back = [0]  # and where that path's last piece starts
        self.done = 0  # boundaries before this one have been continued with all their pieces
        self.before = ""  # the last settled piece

    def _continue_to(self, ready: int) -> None:
        """Continue the best paths to the next boundaries with every piece that starts there."""
        text, best, back = self.text, self.best, self.back
        scores, prefixes, longest = self.model.scores, self.model.prefixes, self.model.longest
        merges, may_follow, unknown_score = self.model.merges, self.model.may_follow, self.model.unknown_score
        for at in range(self.done, ready):
            here = best[at]
            if here == _NEVER:
                continue
            before = text[back[at] : at] if at else self.before
            for end in range(at + 1, min(len(text), at + longest) + 1):
                piece = text[at:end]
                known = scores.get(piece)
                if known is not None:
                    total = here + known[0]
                elif end == at + 1:
                    total = here + unknown_score
                elif piece in prefixes:
                    continue
                else:
                    break
                if merges:  # the first path found is the only one
                    better = best[end] == _NEVER and (not before or may_follow(before, piece))
                else:
                    better = total > best[end]
                if better:
                    best[end], back[end] = total, at
                if known is None and piece not in prefixes:
                    break
        self.done = ready

    def _settled(self) -> int:
        """The last boundary that the best paths to all boundaries still open to pieces have in common."""
        ends = {e for e in range(self.done, len(self.best)) if self.best[e] > _NEVER}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(self.back[last])
        return ends.pop()

    def _release(self, boundary: int) -> list[int]:
        """Hand out the ids up to a boundary and forget the text before it."""
        cuts = [boundary]
        while cuts[-1]:
            cuts.append(self.back[cuts[-1]])
        cuts.reverse()
        ids = [i for a, b in zip(cuts, cuts[1:]) for i in self.model.ids_of(self.text[a:b])]
        if boundary:
            self.before = self.text[cuts[-2] : boundary]
        base = self.best[boundary]
        self.text = self.text[boundary:]
        self.best = [x - base for x in self.best[boundary:]]
        self.back = [x - boundary for x in self.back[boundary:]]
        self.back[0] = 0
        self.done -= boundary
        return ids

    def push(self, more: str) -> list[int]:
        """Read more text. Its last characters wait, as longer pieces may still start there."""
        self.text += more
        self.best += [_NEVER] * len(more)
        self.back += [0] * len(more)
        ready = len(self.text) - self.model.longest + 1
        if ready <= self.done:
            return []
        self._continue_to(ready)
        return self._release(self._settled())

    def finish(self) -> list[int]:
        """The ids of the rest; the stream is then ready for another text."""
        self._continue_to(len(self.text))
        ids = self._release(len(self.text))
        self.before = ""
        return ids


class _Words(dict):
    """Ids of words, packed as unsigned 32-bit integers and worked out when first asked for."""

    def __init__(self, model: PieceModel, before: str, marks: dict[str, bytes] | None = None) -> None:
        super().__init__()
        self.model, self.before = model, before
        self.marks = marks if marks is not None else self

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS) if self.model.by_mark else word
        if letters != word and letters[-1:].isalpha():
            found = self[letters] + self.marks[word[len(letters) :]]
        else:
            found = segment(self.model, self.before + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


def segment(model: PieceModel, text: str, part: int = 4096) -> bytes:
    """The packed ids of a text whose spaces are escaped already, read in parts."""
    stream, ids = ViterbiStream(model), array("I")
    for at in range(0, len(text), part):
        ids.extend(stream.push(text[at : at + part]))
    ids.extend(stream.finish())
    return ids.tobytes()


class PieceEncoder:
    """Encodes and decodes whole texts and remembers the words."""

    def __init__(self, path: str) -> None:
        self.model = PieceModel(path)
        self.first = _Words(self.model, "")
        self.later = _Words(self.model, SPACE, self.first)
        self.line_end = segment(self.model, "\n")

    def encode(self, text: str) -> bytes:
        """A text's ids as unsigned 32-bit integers."""
        if not text:
            return b""
        if self.model.space_first:
            text = " " + text
        if not self.model.by_word or "  " in text or SPACE in text:
            return segment(self.model, text.replace(" ", SPACE))
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append((self.first[first] if first else b"") + b"".join(map(self.later.__getitem__, later)))
        return self.line_end.join(lines)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of packed ids."""
        text = b"".join(map(self.model.texts.__getitem__, array("I", ids)))
        return text[1:] if self.model.space_first else text


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file, which keeps its words from task to task."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, ids_crc32, round_trip and, if asked for, ids.

    ``round_trip`` tells whether the ids decode to the very text. It is false only for texts that hold the
    character that stands for a space in pieces, or unknown characters where the model has no byte pieces. Null and
    empty texts have no ids. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [t.as_py() for t in part.column(1)]
                ids = [own.encode(t.decode()) for t in texts]
                columns = [
                    part.column(0),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.array([own.decode(x) == t for x, t in zip(ids, texts)]),
                ]
                names = ["doc_id", "n_tokens", "ids_crc32", "round_trip"]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, np.int32) for x in ids], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_crc32 long, round_trip boolean" + (", ids array<int>" if with_ids else "")
    return map_arrow(id_and_text(docs, id_col, text_col), run, schema)
