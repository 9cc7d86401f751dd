"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Every row is stored with its norm and its angles to a few reference directions. By the triangle inequality,
the angle between an anchor and a row lies between the difference and the sum of their angles to any of
them. Times the norms, this bounds the score of a whole group of similar rows, with a margin for rounding.
Only groups whose bounds overlap the window of scores that a search still needs are scored, in integers.

Anchors are searched in blocks of a fixed size: a block goes to all tasks, each of which keeps its best few
rows per search, and only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhours.llm.batches import map_arrow
from workhours.llm.stored import stored

REFERENCES = 16  # rows whose directions all angles are taken to
ANCHORS_AT_ONCE = 4096  # on average; they reach every task
GROUP = 128  # rows that are let through or left out together
MARGIN = 1e-6  # of the product of two norms; rounding moves a bound by less than a tenth of it
LARGEST_EXACT = 2.0**53  # integer sums below it are exact in doubles

INDEXED = "id long, label long, vector array<double>, norm double, angles array<double>, nearest int, angle double"


@dataclass
class Searches:
    """Searches for the best rows of the anchor's label, or of all others, whose score lies in a window."""

    anchors: np.ndarray  # ids
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter lists end in zeros."""
    lengths, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    found = np.zeros((len(column), width))
    found[np.arange(width) < lengths[:, None]] = values
    return found


def angles_to(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each vector to each direction; a zero vector has a right angle to all."""
    cosines = vectors @ directions.T / np.where(norms, norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def index_rows(rows: DataFrame, directions: np.ndarray, width: int) -> DataFrame:
    """``rows`` (id, label, vector) with norms and angles, stored so that rows of similar direction lie together."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], width)
            norms = np.linalg.norm(vectors, axis=1)
            angles = angles_to(vectors, norms, directions)
            nearest = angles.argmin(axis=1) if len(angles) else np.zeros(0, int)
            lists = lambda m: pa.array(list(m), pa.list_(pa.float64()))
            columns = [batch["id"], batch["label"], lists(vectors), norms, lists(angles), nearest.astype("int32"), angles[np.arange(len(angles)), nearest]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [c.split()[0] for c in INDEXED.split(", ")])

    order = ("nearest", "angle", "id")
    return stored(map_arrow(rows, measure, INDEXED).repartitionByRange(*order).sortWithinPartitions(*order), "vectors")


def score_bounds(q: Searches, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of every search's scores with all rows of a group."""
    near, far = angles.min(axis=0), angles.max(axis=0)
    least = np.maximum(0, np.maximum(q.angles - far, near - q.angles)).max(axis=1)
    most = np.minimum(np.pi, np.minimum(q.angles + far, 2 * np.pi - q.angles - near)).min(axis=1)
    short, long = norms.min() * q.norms, norms.max() * q.norms
    margin = MARGIN * long + 1
    low, high = np.cos(most), np.cos(np.minimum(least, most))
    return np.minimum(low * short, low * long) - margin, np.maximum(high * short, high * long) + margin


def search(table: DataFrame, q: Searches, k: int, width: int) -> DataFrame:
    """Each task's ``k`` best rows per search: search (its number), id, score. Ties go to the smaller id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(q.anchors), k), -np.inf)
        best_ids = np.full((len(q.anchors), k), np.iinfo(np.int64).max)
        for batch in batches:
            all_ids, all_labels, all_norms = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label", "norm"))
            all_vectors, all_angles = _matrix(batch["vector"], width), _matrix(batch["angles"], q.angles.shape[1])
            for start in range(0, len(all_ids), GROUP):
                part = slice(start, start + GROUP)
                ids, labels = all_ids[part], all_labels[part]
                least, most = score_bounds(q, all_norms[part], all_angles[part])
                needed = np.flatnonzero((most >= np.maximum(q.low, best[:, -1])) & (least <= q.high))
                scores = q.vectors[needed] @ all_vectors[part].T
                fits = (q.labels[needed, None] == labels) == q.same_label
                fits &= (scores >= q.low[needed, None]) & (scores <= q.high[needed, None]) & (q.anchors[needed, None] != ids)
                scores = np.where(fits, scores, -np.inf)
                better = (fits & (scores >= best[needed, -1:])).any(axis=1)
                rows, scores = needed[better], np.hstack([best[needed[better]], scores[better]])
                found = np.hstack([best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
                order = np.lexsort((found, -scores), axis=-1)[:, :k]
                best[rows], best_ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
        number, place = np.nonzero(np.isfinite(best))
        columns = [number, best_ids[number, place], best[number, place].astype("int64")]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["search", "id", "score"])

    found = map_arrow(table.select("id", "label", "vector", "norm", "angles"), run, "search long, id long, score long")
    by_score = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def _searches(anchors: pd.DataFrame, same_label: bool, low: np.ndarray, high: np.ndarray) -> Searches:
    columns = [np.stack(anchors[c]) if len(anchors) else np.zeros((0, 1)) for c in ("vector", "angles")]
    return Searches(anchors["id"].to_numpy(), anchors["label"].to_numpy(), columns[0], anchors["norm"].to_numpy(), columns[1], same_label, low, high)


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, the best ``negatives`` rows of another label that score close to the positive.

    Components become ``floor(scale * x)``, and a score is the integer inner product with the anchor. An
    anchor's positives are the best other rows of its label. A negative scores at most as much as the
    positive and at least ``least_percent`` of it, so a positive below zero has none. Ties go to the smaller
    id. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part.
    Vectors of different lengths count as if the shorter ones ended in zeros. Ids are expected to be unique: of rows that
    share one, each counts, but none as another row than the anchor with that id. An empty table gives no rows;
    other columns are ignored. Scores beyond 2^53 raise an error, as they would not be exact.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_col).cast("array<double>")
    complete = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    anchor = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    rows = embeddings.where(complete).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), anchor)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = rows.agg(F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width"), F.max(squares).alias("squares")).first()
    if (facts["squares"] or 0) >= LARGEST_EXACT:
        raise ValueError("scores of these vectors are too large to be exact; use a smaller scale")
    width = max(facts["width"] or 0, 1)
    sample = rows.where(F.sqrt(squares) > 0).orderBy(F.xxhash64("id"), "id").limit(REFERENCES).toPandas()
    directions = np.array([np.pad(v, (0, width - len(v))) / np.linalg.norm(v) for v in sample["vector"]]).reshape(-1, width)
    if not len(directions):
        directions = np.zeros((1, width))
    table = index_rows(rows.drop("is_anchor"), directions, width)
    anchor_ids = stored(rows.where("is_anchor").select("id").distinct(), "anchors")

    blocks, mined = facts["anchors"] // ANCHORS_AT_ONCE + 1, []
    for block in range(blocks):
        ids = anchor_ids.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        anchors = table.join(F.broadcast(ids), "id", "left_semi").toPandas()
        anywhere = np.full(len(anchors), np.inf)
        best = search(table, _searches(anchors, True, -anywhere, anywhere), positives, width).toPandas()
        pairs = anchors.iloc[best["search"]].reset_index(drop=True)
        score = best["score"].to_numpy()
        near = search(table, _searches(pairs, False, -(-score * least_percent // 100), score), negatives, width)
        pair = pd.DataFrame({"search": range(len(best)), "anchor_id": pairs["id"], "positive_id": best["id"], "positive_score": score})
        names = table.sparkSession.createDataFrame(pair, "search long, anchor_id long, positive_id long, positive_score long")
        columns = ["anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
        mined.append(stored(near.join(F.broadcast(names), "search").select(*columns), "negatives"))
    return reduce(DataFrame.unionByName, mined)
