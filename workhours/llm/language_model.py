"""Scoring texts with a hidden Markov language model that is trained on a corpus.

Every training word has expected counts per latent state. Those of the commonest ``COMMON`` words, whose number is
fixed, are summed by Spark and reach every task with the model. All other words share one symbol while Baum-Welch
rounds over all training texts find the states; the last round then also gives each of them counts of its own.
These stay in Spark, however many words there are, and are joined to the places where the words occur before the
texts are scored. Words are known by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhours.llm.batches import map_arrow
from workhours.llm.expressions import text_or_empty
from workhours.llm.hidden_markov import Expectations, HiddenMarkov, expect, first_model, likelihoods
from workhours.llm.stored import stored

COMMON = 65_000
RARE, END = COMMON, COMMON + 1  # the symbol of all other words, and that of a text's end
SYMBOLS = COMMON + 2
STATES = 8  # one byte of a long each
MOST_ROUNDS = 10
SETTLED = 0.01  # rounds end when they gain less log likelihood per token
SEGMENT = 256  # training reads texts in segments of so many tokens
FIRST_SEGMENTS = 1600  # drawn from all texts to find a first model, before the rounds over all texts
TEXTS_AT_ONCE = 2000
COUNTED_AT_ONCE = 1_000_000


def tokens(text: bytes) -> list[bytes]:
    """The words of a text with A to Z lowered."""
    return text.lower().split()


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``: ``word`` (its hash) and ``n``."""

    def rows(counts: Counter) -> pa.RecordBatch:
        hashes = pa.array(list(map(word_hash, counts)), pa.int64())
        return pa.RecordBatch.from_arrays([hashes, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts = Counter()
        if counts:
            yield rows(counts)

    return map_arrow(texts.select("text"), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The common words' hashes and counts, and totals over the training texts."""

    hashes: np.ndarray
    counts: np.ndarray
    texts: int  # training texts, and so ends
    words: int  # training words
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame, texts: int, common: int = COMMON) -> Vocabulary:
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
        top = counts.orderBy(F.desc("n"), "word").limit(common).toPandas()
        return cls(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64), texts, int(total["n"]), int(total["v"]))

    @property
    def train_tokens(self) -> int:
        return self.words + self.texts

    def base_constant(self) -> float:
        """The logarithm of the denominator of the smoothed word frequencies."""
        return float(np.log10(self.train_tokens + 0.5 * (self.distinct + (self.texts > 0) + 1)))

    def rare_total(self) -> float:
        """The smoothed occurrences of all words that share a symbol, and of one unknown word."""
        n, v = self.words - int(self.counts.sum()), self.distinct - len(self.counts)
        return n + 0.5 * (v + 1)

    def symbol_counts(self) -> np.ndarray:
        """Training occurrences per symbol."""
        found = np.zeros(SYMBOLS)
        found[: len(self.counts)] = self.counts
        found[RARE], found[END] = self.words - self.counts.sum(), self.texts
        return found


class _Symbols(dict):
    """Symbols of words, looked up by hash when first asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.by_hash = {h: k for k, h in enumerate(vocabulary.hashes.tolist())}

    def __missing__(self, word: bytes) -> int:
        found = self.by_hash.get(word_hash(word), RARE)
        if found != RARE:  # rare words are too many to remember
            self[word] = found
        return found


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``texts`` (row, doc_id, train, text) with ``symbols``, two bytes each and an end, instead of the text.

    ``rare`` has the hashes of the words behind the shared symbol.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_of = _Symbols(vocabulary)
        for batch in batches:
            symbols, rare = [], []
            for text in batch.column(3):
                words = tokens(text.as_py())
                found = np.fromiter(map(symbol_of.__getitem__, words), np.uint16, len(words))
                rare.append([word_hash(words[k]) for k in np.flatnonzero(found == RARE).tolist()])
                symbols.append(np.append(found, np.uint16(END)).astype("<u2").tobytes())
            columns = [*batch.columns[:3], pa.array(symbols, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "train", "symbols", "rare"])

    return map_arrow(texts, run, "row long, doc_id long, train boolean, symbols binary, rare array<long>")


def _segments(texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The texts' segments, and which of them begin a text."""
    places = [(s, k) for s in texts for k in range(0, len(s), SEGMENT)]
    return [s[k : k + SEGMENT] for s, k in places], np.array([k == 0 for _, k in places], bool)


def _symbols(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(t, "<u2") for t in column.to_pylist()]


def _own_rare_symbols(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The texts with a symbol of its own, from ``SYMBOLS`` on, for each place that has a rare word."""
    ends = np.cumsum([len(s) for s in texts])
    joined = np.concatenate(texts).astype(np.int64)
    places = np.flatnonzero(joined == RARE)
    joined[places] = SYMBOLS + np.arange(len(places))
    return np.split(joined, ends[:-1])


def baum_welch_round(encoded: DataFrame, model: HiddenMarkov) -> Expectations:
    """Expected counts under ``model`` over all texts in ``encoded``, summed across partitions.

    Rows carry one count per state. Symbols have their number; the start has -1, the moves from state k have
    -2 - k, and the log likelihood comes last.
    """
    states = len(model.start)
    names = [f"state_{k}" for k in range(states)]
    special = -1 - np.arange(states + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Expectations.none(SYMBOLS, states)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = expect(model, *_segments(_symbols(batch.column(0).slice(at, TEXTS_AT_ONCE))))
                total.start += part.start
                total.move += part.move
                total.emit += part.emit
                total.likelihood += part.likelihood
        seen = np.flatnonzero(total.emit.sum(axis=1))
        likelihood = np.full((1, states), total.likelihood)
        values = np.concatenate((total.start[None], total.move, likelihood, total.emit[seen]))
        keys = np.concatenate((special, seen))
        yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, values.T.copy())], ["symbol", *names])

    parts = map_arrow(encoded.select("symbols"), run, "symbol long, " + ", ".join(f"{n} double" for n in names))
    summed = parts.groupBy("symbol").agg(*[F.sum(n).alias(n) for n in names]).toPandas().set_index("symbol")
    found = Expectations.none(SYMBOLS, states)
    start, *move, likelihood = summed.reindex(special, fill_value=0.0).to_numpy(float)
    found.start, found.move, found.likelihood = start, np.array(move), float(likelihood[0])
    emitted = summed[summed.index >= 0]
    found.emit[emitted.index.to_numpy()] = emitted.to_numpy(float)
    return found


def first_segments(learnt: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Segments drawn by hash from all texts, each as likely as any other, and which of them begin a text."""
    width = 2 * SEGMENT
    segment = F.explode(F.sequence(F.lit(0), F.floor((F.length("symbols") - 1) / width).cast("int"))).alias("segment")
    drawn = learnt.select("row", "symbols", segment).select(
        F.xxhash64("row", "segment").alias("draw"), "segment", F.expr(f"substring(symbols, segment * {width} + 1, {width})").alias("part")
    )
    rows = drawn.orderBy("draw").limit(FIRST_SEGMENTS).collect()
    return [np.frombuffer(bytes(r["part"]), "<u2") for r in rows], np.array([r["segment"] == 0 for r in rows], bool)


@dataclass(frozen=True)
class Trained:
    """A model, the one before it, and the counts expected under that, from which the model was made."""

    model: HiddenMarkov
    before: HiddenMarkov
    found: Expectations


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES) -> Trained:
    """Baum-Welch rounds over all training texts in ``encoded``, until the likelihood settles."""
    learnt = encoded.where("train")
    counts = vocabulary.symbol_counts() + 0.5 * np.isin(np.arange(SYMBOLS), (RARE, END))
    shares = counts / counts.sum()
    model, reached = first_model(*first_segments(learnt), shares, states), -np.inf
    for _ in range(MOST_ROUNDS):
        found = baum_welch_round(learnt, model)
        before, model = model, found.model(shares)
        if found.likelihood - reached <= SETTLED * vocabulary.train_tokens:
            break
        reached = found.likelihood
    return Trained(model, before, found)


def rare_places(encoded: DataFrame, model: HiddenMarkov) -> DataFrame:
    """Every place of a rare word: ``row``, ``place`` (among the text's rare words), ``word`` and ``states``.

    ``states`` has a byte per latent state, its probability there in 255ths, and is 0 outside the training texts.
    """

    def shares(texts: list[np.ndarray]) -> np.ndarray:
        own = _own_rare_symbols(texts)
        n = sum(int((s == RARE).sum()) for s in texts)
        emit = np.broadcast_to(model.emit[RARE], (n, STATES))
        found = expect(model.with_symbols(emit), *_segments(own)).emit[SYMBOLS:]
        # rounding the running totals keeps the states' sums right
        totals = np.floor(np.cumsum(found * 255, axis=0) + 0.5)
        return np.diff(totals, axis=0, prepend=0).clip(0, 255).astype(np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts, train = _symbols(batch.column(2)), batch.column(1).to_numpy(zero_copy_only=False)
                lengths = batch.column(3).value_lengths().to_numpy()
                states = np.zeros((lengths.sum(), STATES), np.uint8)
                if train.any():
                    states[np.repeat(train, lengths)] = shares([t for t, learnt in zip(texts, train) if learnt])
                place = np.arange(len(states)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                columns = [
                    pa.array(np.repeat(batch.column(0).to_numpy(), lengths)),
                    pa.array(place.astype(np.int32)),
                    batch.column(3).flatten(),
                    pa.array(states.view("<i8")[:, 0]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "place", "word", "states"])

    return map_arrow(encoded.select("row", "train", "symbols", "rare"), run, "row long, place int, word long, states long")


def rare_counts(places: DataFrame) -> DataFrame:
    """Per text with known rare words: ``rare``, their places with the word's expected count per state, and sums.

    A word's counts are added up where its places meet, so they take no further table or join. Common words are
    not among them, which bounds how many places of one word there are. Counts stay in 255ths: whole numbers
    compress well in the shuffle. Words unknown to the training texts are left out, as their counts are all 0.
    """
    word = Window.partitionBy("word")
    per_state = [F.sum(F.shiftrightunsigned("states", 8 * k).bitwiseAND(F.lit(255))).over(word) for k in range(STATES)]
    counted = places.select(
        "row",
        F.struct("place", F.array(*per_state).cast("array<float>").alias("counts")).alias("rare"),
        F.count_if(F.col("states") != 0).over(word).alias("n"),
    )
    return counted.where("n > 0").repartition("row").groupBy("row").agg(
        F.collect_list("rare").alias("rare"),
        F.sum(F.log10(F.col("n") + 0.5)).alias("rare_logs"),
        F.count("*").alias("rare_known"),
    )


def rare_emissions(trained: Trained, vocabulary: Vocabulary, counts: np.ndarray) -> np.ndarray:
    """Probabilities per state of rare words with these expected counts per state (all 0: an unknown word).

    Over all rare words and one unknown word, they add up to the probability of the symbol that they share.
    """
    found = trained.found.emit[RARE] + 1e-3
    return trained.model.emit[RARE] * (counts * (found.sum() / found) + 0.5) / vocabulary.rare_total()


def _scored(encoded: DataFrame, vocabulary: Vocabulary, trained: Trained) -> DataFrame:
    """Per text, the sum over its common words and its end, and its likelihood."""
    logs = np.log10(vocabulary.symbol_counts() + 0.5)
    logs[RARE] = 0  # these words add their own counts later

    def likelihood(texts: list[np.ndarray], rare: pa.ListArray) -> np.ndarray:
        places, own = rare.flatten(), np.array([int((s == RARE).sum()) for s in texts])
        counts = np.zeros((own.sum(), STATES))
        at = np.repeat(np.cumsum(own) - own, rare.value_lengths().fill_null(0).to_numpy()) + places.field("place").to_numpy()
        counts[at] = places.field("counts").flatten().to_numpy().reshape(-1, STATES) / 255
        return likelihoods(trained.model.with_symbols(rare_emissions(trained, vocabulary, counts)), _own_rare_symbols(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = _symbols(batch.column(4))
                columns = [
                    *batch.columns[:4],
                    pa.array([len(s) for s in texts], pa.int64()),
                    pa.array([int((s == RARE).sum()) for s in texts], pa.int64()),
                    pa.array([float(logs[s].sum()) for s in texts]),
                    pa.array(likelihood(texts, batch.column(5)) / np.log(10)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "train", "rare_logs", "rare_known", "n_tokens", "n_rare", "common_logs", "score"]
    schema = "doc_id long, train boolean, rare_logs double, rare_known long, n_tokens long, n_rare long, common_logs double, score double"
    return map_arrow(encoded.select("doc_id", "train", "rare_logs", "rare_known", "symbols", "rare"), run, schema)


def score_corpus(
    docs: DataFrame, train_on: Column, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON
) -> DataFrame:
    """Train on the rows where ``train_on`` holds and score all rows of ``docs``.

    Returns per row: doc_id, train, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word frequencies) and score (log10 probability by the model). A
    null text counts as empty and has just its end. Repeated rows are scored and learned from one by one. Without
    training texts, all words are unknown; an empty table gives an empty result. Columns of ``docs`` other than
    those named are ignored. ``common`` (at most ``COMMON``) words travel with the model; the others are joined.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(train_on, F.lit(False)).alias("train"),
        text_or_empty(F.col(text_col)).cast("binary").alias("text"),
    )
    counts = stored(word_counts(texts.where("train")), "word_counts")
    vocabulary = Vocabulary.of(counts, texts.where("train").count(), common)
    encoded = stored(encode(texts, vocabulary), "encoded_texts")
    trained = train(encoded, vocabulary)

    rare = rare_counts(rare_places(encoded, trained.before))
    scored = _scored(encoded.drop("rare").join(rare, "row", "left"), vocabulary, trained)
    rare_known = F.coalesce("rare_known", F.lit(0))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0)) + (F.col("n_rare") - rare_known) * F.log10(F.lit(0.5))
    end_known = F.lit(int(vocabulary.texts > 0))
    return scored.select(
        "doc_id",
        "train",
        "n_tokens",
        (F.col("n_tokens") - 1 - F.col("n_rare") + rare_known + end_known).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_logs") + rare_logs - F.col("n_tokens") * F.lit(vocabulary.base_constant())).alias("base_score"),
        "score",
    )
