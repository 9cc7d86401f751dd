"""Exact deduplication with a two-pass Bloom filter.

The texts are read once, to store one digest per row. The first pass over the digests builds a Bloom
filter of the positions that two or more digests hit. The second pass tests every digest: those that
miss the filter are unique for certain and go straight to the result, and only the others are shuffled
and grouped. The filter has a fixed largest size. When it fills up, more rows are shuffled and grouped,
and the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhours.llm.batches import map_arrow
from workhours.llm.expressions import SPACE, text_or_empty
from workhours.llm.stored import stored

BLOCK_BITS = 32768  # positions in one bitmap of Spark's bitmap aggregates
MAX_BLOCKS = 16384  # 64 MB, the largest filter that is sent to the executors: room for 33 million keys
BITS_PER_KEY = 16


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(text_or_empty(text), SPACE + "+", " ")


def _places(key: Column, blocks: int) -> tuple[Column, Column, Column]:
    """A key's block in the filter and its two bit positions there."""
    h = F.xxhash64(key)
    position = lambda shift: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int")
    return F.pmod(F.xxhash64(h), F.lit(blocks)).cast("int"), position(0), position(20)


def _hits_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, the positions that a task's keys hit, two bytes each: once, or twice if several keys do."""
    places = [np.ravel(b.column(0).to_numpy() * BLOCK_BITS + b.column(c).to_numpy()) for b in batches for c in (1, 2)]
    if not places:
        return
    place, n = np.unique(np.concatenate(places), return_counts=True)
    place = np.repeat(place, np.minimum(n, 2))
    block, starts = np.unique(place // BLOCK_BITS, return_index=True)
    offsets = pa.array(np.append(starts, len(place)), pa.int32())
    positions = pa.ListArray.from_arrays(offsets, pa.array((place % BLOCK_BITS).astype(np.int16)))
    yield pa.RecordBatch.from_arrays([pa.array(block), positions], ["block", "positions"])


def bloom_filter(keys: DataFrame, max_blocks: int = MAX_BLOCKS, min_keys: int = 1) -> tuple[DataFrame, int]:
    """A filter over the one column of ``keys``, with its number of blocks, for ``may_hold``.

    It has a bitmap per block, with the positions that at least ``min_keys`` (1 or 2) rows hit. ``max_blocks`` bounds
    its size at 4 KB a block, whatever the number of keys; raise it where executors have memory for more.
    """
    blocks = min(max_blocks, keys.count() * BITS_PER_KEY // BLOCK_BITS + 1)
    block, first, second = _places(F.col(keys.columns[0]), blocks)
    places = keys.select(block.cast("long").alias("block"), first.alias("first"), second.alias("second"))
    hits = map_arrow(places, _hits_by_block, "block long, positions array<smallint>").repartition("block")
    hits = hits.select("block", F.explode("positions").alias("position")).groupBy("block", "position").count()
    bitmap = F.bitmap_construct_agg(F.col("position").cast("long")).alias("bitmap")
    return stored(hits.where(F.col("count") >= min_keys).groupBy("block").agg(bitmap), "bloom_filter"), blocks


def may_hold(bloom: DataFrame, blocks: int, key: Column) -> Column:
    """The condition that joins a row to the filter if the filter may hold its key; one block joins at most."""
    block, first, second = _places(key, blocks)

    def is_set(position: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bloom["bitmap"], F.floor(position / 8) + 1, F.lit(1))), 16, 10).cast("int")
        return byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), position % 8 + 1)) != 0

    return (bloom["block"] == block.cast("long")) & is_set(first) & is_set(second)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of white space becomes one space; null counts
    as empty. Of equal texts, the row with the smallest id stays. Ids are expected to be unique: rows that
    repeat both the smallest id and the text all count as that one document and are all kept. A null id
    never wins over another; a group with null ids only has a null ``keep_id`` and stays. Columns of
    ``docs`` other than the two named ones are ignored.
    """
    digest = F.sha2(normalised(F.col(text_col)), 256)
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), F.unhex(digest).alias("digest")), "digests")
    bloom, blocks = bloom_filter(digests.select("digest"), max_blocks, min_keys=2)
    is_maybe_repeated = may_hold(bloom, blocks, digests["digest"])
    once = digests.join(F.broadcast(bloom), is_maybe_repeated, "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    maybe = digests.join(F.broadcast(bloom), is_maybe_repeated, "left_semi")
    groups = maybe.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Stored, the groups have a known size: Spark sends few to the rows, which then stay where they are, however many
    # copies a text has.
    groups = stored(groups.where("group_size > 1"), "digest_groups")
    alone = F.col("group_size").isNull()
    grouped = maybe.join(groups, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "digest",
    )
    return once.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id is not in the one-column table ``dropped``.

    A Bloom filter of the dropped ids lets nearly all other rows pass where they are. Only rows that it may hold
    are compared with the ids themselves, and shuffled if there are too many of these to send around.
    """
    gone = stored(dropped.toDF("dropped_id").where("dropped_id is not null"), "dropped_ids")
    key = docs[id_col].cast(gone.schema["dropped_id"].dataType)
    bloom, blocks = bloom_filter(gone)
    is_maybe_gone = may_hold(bloom, blocks, key)
    passed = docs.join(F.broadcast(bloom), is_maybe_gone, "left_anti")
    maybe = docs.join(F.broadcast(bloom), is_maybe_gone, "left_semi")
    return passed.union(maybe.join(gone, key == gone["dropped_id"], "left_anti"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row with a smaller id already has."""
    found = exact_duplicates(docs, id_col, text_col)
    return without(docs, found.where(~F.col("kept")).select("doc_id"), id_col)
