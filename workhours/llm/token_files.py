"""Token-id files: the ids of whole texts, range-coded, in ascending order of the documents' ids.

The files are Parquet, so Spark writes them, commits them and splits them for reading on any storage. A row is
a unit of about four million ids of whole documents. It holds

- ``part`` and ``ids_before``: the unit's file in order, and the ids before it in that file,
- ``doc_ids`` and ``doc_tokens``: its documents with their numbers of ids,
- ``table``: the frequency table that its blocks share,
- ``blocks``: independently decodable blocks, each with its checkpoint (``first``, the position of its first id in
  the unit, and ``states``, the coder's states there), its ``words`` and its ``checksum``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workhours.llm.batches import id_and_text, map_arrow
from workhours.llm.range_coder import BLOCK_IDS, Block, Coder, FrequencyTable
from workhours.llm.tokens import encoder

END_ID = 2
UNIT_IDS = 1 << 22

UNIT_SCHEMA = (
    "part int, ids_before long, n_ids long, doc_ids array<long>, doc_tokens array<long>, table binary, "
    "blocks array<struct<first: long, n_ids: long, states: binary, words: binary, checksum: long>>"
)
_BLOCK = pa.struct(
    [("first", pa.int64()), ("n_ids", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())]
)
_UNIT = pa.schema(
    [
        ("part", pa.int32()),
        ("ids_before", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("table", pa.binary()),
        ("blocks", pa.list_(_BLOCK)),
    ]
)


def _unit(part: int, before: int, docs: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(d for _, d in docs), "<u4")
    table = FrequencyTable.of(ids)
    coder = Coder(table)
    blocks = []
    for first in range(0, len(ids), BLOCK_IDS):
        b = coder.encode(ids[first : first + BLOCK_IDS])
        blocks.append({"first": first, "n_ids": b.n_ids, "states": b.states, "words": b.words, "checksum": b.checksum})
    row = {
        "part": part,
        "ids_before": before,
        "n_ids": len(ids),
        "doc_ids": [i for i, _ in docs],
        "doc_tokens": [len(d) // 4 for _, d in docs],
        "table": table.packed(),
        "blocks": blocks,
    }
    return pa.RecordBatch.from_pylist([row], schema=_UNIT)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``folder`` in ascending order of the ids.

    A null text counts as empty and gives just the end id. Null document ids come first; rows that repeat an
    id are all written, ordered by their text. An empty table gives an empty folder of files.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        part, before, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, encode(text.as_py().decode()) + end))
                size += len(held[-1][1]) // 4
                if size >= UNIT_IDS:
                    yield _unit(part, before, held)
                    before, held, size = before + size, [], 0
        if held:
            yield _unit(part, before, held)

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_arrow(ordered, run, UNIT_SCHEMA).write.parquet(folder)


def read_units(spark: SparkSession, folder: str) -> DataFrame:
    """The units of a folder with ``start``, the number of ids in all documents before the unit."""
    units = spark.read.schema(UNIT_SCHEMA).parquet(folder)
    files = units.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per file
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", F.coalesce(before, F.lit(0)).alias("file_start"))
    return units.join(starts, "part").withColumn("start", F.col("file_start") + F.col("ids_before"))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of a folder: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is the crc32 of the document's ids as
    little-endian unsigned 32-bit integers, with the end id. Damaged blocks raise an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit in batch.to_pylist():
                coder = Coder(FrequencyTable.unpacked(unit["table"]))
                blocks = (Block(b["n_ids"], b["states"], b["words"], b["checksum"]) for b in unit["blocks"])
                ids = np.concatenate([coder.decode(b) for b in blocks])
                lengths = np.array(unit["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                each = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                columns = [
                    pa.array(unit["doc_ids"], pa.int64()),
                    pa.array(unit["start"] + ends - lengths),
                    pa.array(lengths),
                    pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in each], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    units = read_units(spark, folder).select("start", "doc_ids", "doc_tokens", "table", "blocks")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return map_arrow(units, run, schema)
