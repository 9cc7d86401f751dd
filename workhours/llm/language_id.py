"""Language identification with a small convolutional network over bytes.

Texts are read as windows of 256 lower-cased bytes. Filters of several widths slide over a window; each keeps its
highest answer, and a softmax over these gives the languages' probabilities. With single bytes as input, a filter
is a table of one weight per place and byte value, so convolving is looking up and adding. The network is trained
with numpy on a bounded sample of labelled texts; a document's prediction is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workhours.llm.batches import id_and_text, map_arrow

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Labelled texts that are learned from, at most. Up to this number, Spark cuts each language's ranks before it
# shuffles them, so a language that most texts have doesn't fill one task.
SAMPLE_PER_LANGUAGE = 1000
EPOCHS = 12
UNDETERMINED = "und"


def windows(text: bytes) -> np.ndarray:
    """All of a text as rows of ``WINDOW`` bytes, the last one filled up with zeros."""
    text = text.lower()
    return np.frombuffer(text.ljust(-(-len(text) // WINDOW) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``filters[k]`` has shape (width, 256, FILTERS); ``out`` maps all filters' answers to languages."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        n = FILTERS * len(WIDTHS)
        return cls(
            languages,
            [draw(w, 256, FILTERS) for w in WIDTHS],
            np.zeros(n, np.float32),
            draw(n, len(languages)),
            np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.bias, self.out, self.out_bias]

    @staticmethod
    def _convolved(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        n = rows.shape[1] - len(weights) + 1
        total = weights[0][rows[:, :n]]
        for j in range(1, len(weights)):
            total += weights[j][rows[:, j : j + n]]
        return total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray, at_once: int = 64) -> np.ndarray:
        """One row of probabilities per window."""
        found = [
            np.concatenate([self._convolved(rows[k : k + at_once], f).max(axis=1) for f in self.filters], axis=1)
            for k in range(0, len(rows), at_once)
        ]
        return self._softmax(np.concatenate(found))

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of :meth:`parameters`."""
        answers = [self._convolved(rows, f) for f in self.filters]
        places = [a.argmax(axis=1) for a in answers]
        pooled = np.concatenate([a.max(axis=1) for a in answers], axis=1)
        hidden = np.maximum(pooled + self.bias, 0)
        error = self._softmax(pooled)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ self.out.T) * (hidden > 0)
        found = []
        each = np.arange(len(rows))[:, None]
        for k, (weights, place) in enumerate(zip(self.filters, places)):
            grad = np.zeros_like(weights)
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(len(weights)):  # only the place of the highest answer gets a gradient
                np.add.at(grad[j], (rows[each, place + j], np.arange(FILTERS)), own)
            found.append(grad)
        return [*found, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def train(texts: list[bytes], languages: list[str], epochs: int = EPOCHS, seed: int = 0) -> ByteNetwork:
    """Fit a network to windows of texts with Adam. Each pass cuts half the windows short at random, so that short
    texts are learned as well. The same input gives the same network."""
    names = sorted(set(languages))
    network = ByteNetwork.new(names, seed)
    rows = np.concatenate([windows(t[:WINDOW] or b" ")[:1] for t in texts])
    labels = np.array([names.index(x) for x in languages])
    random = np.random.default_rng(seed)
    parameters = network.parameters()
    mean, square, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs):
        length = np.where(random.random(len(rows)) < 0.5, random.integers(8, WINDOW, len(rows)), WINDOW)
        cut = np.where(np.arange(WINDOW) < length[:, None], rows, 0).astype(np.uint8)
        order = random.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            step += 1
            for p, g, m, s in zip(parameters, network.gradients(cut[batch], labels[batch]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int) -> tuple[list[bytes], list[str]]:
    """A window from a random place of at most ``per_language`` texts of each language, the same on every run."""
    order = F.xxhash64(F.col(id_col), F.lit("sample"))
    ranked = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("sample_id"),
        F.col(lang_col).alias("lang"),
        F.row_number().over(Window.partitionBy(lang_col).orderBy(order, id_col)).alias("rank"),
    )
    chosen = ranked.where(F.col("rank") <= per_language).select("sample_id", "lang").distinct()
    texts = id_and_text(docs, id_col, text_col)
    at = F.pmod(F.xxhash64("doc_id"), F.greatest(F.octet_length("text") - WINDOW + 1, F.lit(1))) + 1
    picked = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("sample_id"))
    rows = picked.select("doc_id", "lang", F.substring("text", at.cast("int"), F.lit(WINDOW)).alias("text")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], r["text"]))
    return [bytes(r["text"]) for r in rows], [r["lang"] for r in rows]


def identify(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score, the mean probability of that language.

    Texts that are null or have no letter get ``und`` with score 0, and so do all texts without a network, as when
    there was nothing to learn from. Rows that repeat are each answered, an empty table gives no rows, and other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t.as_py() for t in part.column(1)]
                texts = [t if any(map(str.isalpha, t.decode())) else b"" for t in texts]
                counts = np.array([-(-len(t) // WINDOW) for t in texts])
                names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                known = np.flatnonzero(counts if network else ())
                if len(known):
                    found = network.probabilities(np.concatenate([windows(texts[k]) for k in known]))
                    firsts = np.cumsum(counts[known]) - counts[known]
                    mean = np.add.reduceat(found.astype(float), firsts) / counts[known][:, None]
                    best = mean.argmax(axis=1)
                    names[known] = np.array(network.languages, object)[best]
                    scores[known] = np.minimum(mean.max(axis=1), 1)
                columns = [part.column(0), pa.array(names, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return map_arrow(id_and_text(docs, id_col, text_col), run, "doc_id long, lang_pred string, score double")


def fit(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> ByteNetwork | None:
    """Train on the labelled rows of ``docs``; None if no row has a language."""
    texts, languages = labelled_sample(docs, id_col, text_col, lang_col, per_language)
    return train(texts, languages) if texts else None
