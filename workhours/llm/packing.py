"""Packing token ids of documents into training sequences of one length.

A document longer than the window fills whole sequences of its own; what is left of each document is a rest
shorter than the window. Every task packs the rests of the documents it reads, some ten thousand at a time, and
carries leftovers on, so nothing is shuffled and a lost task can simply run again:

1. Count the rests by length, and list shallow combinations of lengths that fill a window exactly.
2. Solve for how often to use each combination: non-negative least squares against the counts.
3. Round, and fill sequences by these combinations as far as the rests go.
4. Pack what remains greedily, longest first, cutting the rest that crosses the end of a sequence.

Only the last ids of a task don't fill a sequence. They go into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from workhours.llm.batches import id_and_text, map_arrow
from workhours.llm.tokens import encoder

WINDOW = 1024
END_ID = 0
GROUP_RESTS = 1 << 15
SWEEPS = 20


@lru_cache(maxsize=4)
def combinations(window: int) -> list[tuple[int, ...]]:
    """Combinations of two or three lengths that fill the window exactly.

    All pairs; all triples with two equal lengths; and all triples with a half, quarter, eighth or sixteenth of
    the window.
    """
    found = {(a, window - a) for a in range(1, window // 2 + 1)}
    twos = ((a, a) for a in range(1, window // 2))
    parts = ((window // k, a) for k in (2, 4, 8, 16) for a in range(1, window))
    for a, b in (*twos, *parts):
        if a > 0 and a + b < window:
            found.add(tuple(sorted((a, b, window - a - b))))
    return sorted(found, key=lambda c: (len(c), c))


def repeat_counts(counts: list[int], window: int) -> list[tuple[float, tuple[int, ...]]]:
    """How often to use each combination so that the lengths' uses come closest to ``counts``.

    Non-negative least squares by coordinate descent: each step sets one count to its best value given the
    others, and not below zero.
    """
    combos = combinations(window)
    norms = [sum(c.count(x) ** 2 for x in set(c)) for c in combos]
    missing = [float(n) for n in counts]
    uses = [0.0] * len(combos)
    for _ in range(SWEEPS):
        for k, combo in enumerate(combos):
            step = max(-uses[k], sum([missing[x] for x in combo]) / norms[k])
            if step:
                uses[k] += step
                for x in combo:
                    missing[x] -= step
    return sorted(((n, c) for n, c in zip(uses, combos) if n >= 0.5), reverse=True)


class Packer:
    """Packs documents one by one; ``pieces`` gathers (doc, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, first_sequence: int, window: int = WINDOW, group: int = GROUP_RESTS) -> None:
        self.window, self.group = window, group
        self.sequence = first_sequence
        self.pieces: list[tuple] = []
        self.rests: list[tuple] = []

    def _fill(self, parts: list[tuple]) -> None:
        """Put parts (doc, start, ids, doc_tokens) into one new sequence."""
        offset = 0
        for doc, start, ids, total in parts:
            self.pieces.append((doc, start, ids, total, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total, whole = len(ids) // 4, len(ids) // 4 // self.window * self.window
        for start in range(0, whole, self.window):
            self._fill([(doc, start, ids[4 * start : 4 * (start + self.window)], total)])
        if whole < total:
            self.rests.append((doc, whole, ids[4 * whole :], total))
            if len(self.rests) >= self.group:
                self.pack()

    def pack(self, last: bool = False) -> None:
        """Pack the rests; what doesn't fill a sequence waits for more, unless these are the last."""
        by_length: list[list[tuple]] = [[] for _ in range(self.window)]
        for rest in self.rests:
            by_length[len(rest[2]) // 4].append(rest)
        for n, combo in repeat_counts([len(x) for x in by_length], self.window):
            most = min(len(by_length[x]) // combo.count(x) for x in combo)
            for _ in range(min(round(n), most)):
                self._fill([by_length[x].pop() for x in combo])
        self._pack_greedily([rest for same in reversed(by_length) for rest in same], last)

    def _pack_greedily(self, rests: list[tuple], last: bool) -> None:
        held, size = [], 0
        for doc, start, ids, total in rests:
            while size + len(ids) // 4 >= self.window:
                cut = self.window - size
                self._fill([*held, (doc, start, ids[: 4 * cut], total)])
                held, size, start, ids = [], 0, start + cut, ids[4 * cut :]
            if ids:
                held.append((doc, start, ids, total))
                size += len(ids) // 4
        self.rests = held
        if last:
            self._finish(size)

    def _finish(self, size: int) -> None:
        """The last ids, in sequences whose lengths are powers of two."""
        while size:
            room = 1 << size.bit_length() - 1
            size -= room
            parts = []
            while room:
                doc, start, ids, total = self.rests.pop(0)
                cut = min(room, len(ids) // 4)
                parts.append((doc, start, ids[: 4 * cut], total))
                room -= cut
                if cut < len(ids) // 4:
                    self.rests.insert(0, (doc, start + cut, ids[4 * cut :], total))
            self._fill(parts)


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if asked for, ids.

    Each text's ids, with ``end_id`` after them, are cut into pieces, and every id lies in exactly one.
    ``start`` is the piece's place in its document and ``offset`` its place in its sequence. Sequence ids are
    unique but not gapless. A null text counts as empty and gives just the end id; rows that repeat an id are
    packed each on its own. Columns other than the two named ones are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset = zip(*pieces)
        columns = [doc, start, [len(x) // 4 for x in ids], [zlib.crc32(x) for x in ids], total, sequence, offset]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        arrays = [pa.array(c, pa.int64()) for c in columns]
        if with_ids:
            arrays.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
            names.append("ids")
        return pa.RecordBatch.from_arrays(arrays, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, encode(text.as_py().decode()) + end)
                if len(packer.pieces) >= 5000:
                    yield rows(packer.pieces)
                    packer.pieces = []
        packer.pack(last=True)
        if packer.pieces:
            yield rows(packer.pieces)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return map_arrow(id_and_text(docs, id_col, text_col), run, schema + (", ids array<int>" if with_ids else ""))
