"""Removal of long passages that an earlier document has too, with a logarithmic family of suffix arrays.

Equal strings of 50 bytes hold the same shorter strings, their seeds. Each string is dealt to a bucket by the
least of its seeds' hashes, so that equal ones meet, and strings that follow each other mostly stay together
as one fragment. A bucket takes its fragments in order of document, batch by
batch. A new batch gets a suffix array of its own, which is merge-scanned against the levels built so far:
a string found there, or earlier in the batch, is a repeat. The batch then becomes a level, and levels of
similar size are merged, so their number grows with the logarithm of the bucket's size.

Most text repeats nowhere. A first pass over the texts marks longer seeds that two documents share in a filter
of fixed size, and only strings with a marked seed are sent to buckets. When a corpus fills the filter, more
fragments are sent, and the result stays exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhours.llm.batches import id_and_text, map_arrow, share_code

LENGTH = 50  # bytes that have to be equal
SEED = 16  # bytes that say to which bucket a string goes; short ones leave long fragments
FILTER_SEED = 32  # bytes that the filter goes by; long ones are seldom shared by chance
CHUNK = 1 << 20  # bytes whose seeds are worked out at once
LONGEST = 4096  # strings in one fragment
FILTER_BITS = 28  # 2^28 bits are 32 MB, sent to all executors
SEGMENT_BYTES = 1 << 24  # text whose seeds one part of the filter is built from, on average
BUCKET_STRINGS = 1 << 20  # strings in one bucket, on average
PACKED_FRAGMENTS = 1 << 18  # fragments that a task holds before it sends them off
BATCH_FRAGMENTS = 1 << 14  # fragments that get a suffix array of their own

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xA24BAED4963EE407, 0xD6E8FEB86659FD93)]


def least_seeds(data: np.ndarray, length: int) -> np.ndarray:
    """For every 50-byte string of ``data``, the least hash of the seeds of ``length`` bytes in it."""
    words = np.ascontiguousarray(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    n = len(data) - length + 1
    hashes = np.zeros(n, "uint64")
    for at, factor in zip(range(0, length, 8), _FACTORS):
        hashes += words[at : n + at] * factor
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[-1]
    hashes ^= hashes >> np.uint64(29)
    covered, seeds = 1, LENGTH - length + 1
    while covered < seeds:
        step = min(covered, seeds - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def fragments(batch: pa.RecordBatch, seed: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with the same least seed: the texts' bytes, and per run its seed, row, start and end in the bytes.

    The end is that of its last string, so runs overlap by 49 bytes. ``wanted`` says of a stretch of bytes which
    of its strings to take.
    """
    offsets = _offsets(batch["text"])
    data = np.frombuffer(batch["text"].buffers()[2] or b"", "uint8")
    for chunk in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, CHUNK):
        last = min(chunk + CHUNK, int(offsets[-1]) - LENGTH + 1)
        stretch = data[chunk : last + LENGTH - 1]
        seeds = least_seeds(stretch, seed)
        taken = np.ones(last - chunk, bool) if wanted is None else wanted(stretch)
        begins = np.ones(last - chunk + 1, bool)
        begins[1:-1] = (seeds[1:] != seeds[:-1]) | (taken[1:] != taken[:-1])
        begins[::LONGEST] = True
        for edges in (offsets, offsets - LENGTH + 1):  # a text begins, or its strings would reach into the next one
            begins[edges[(edges >= chunk) & (edges < last)] - chunk] = True
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1] + chunk, edges[1:] + chunk + LENGTH - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        whole = (ends <= offsets[rows + 1]) & taken[edges[:-1]]
        yield data, seeds[edges[:-1][whole]], rows[whole], starts[whole], ends[whole]


def _offsets(column: pa.Array) -> np.ndarray:
    """Where each text of a binary column begins in its bytes, and where the last one ends."""
    kind = "int64" if pa.types.is_large_binary(column.type) else "int32"
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype("int64")


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield batch.take(pa.array(np.argsort(batch["doc_id"].to_numpy(), kind="stable")))


def seed_filter(texts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """The filter of seeds that several documents share, as bytes, and how often such seeds were met."""
    parts = min(max(size // SEGMENT_BYTES, 16).bit_length(), FILTER_BITS - 3)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_document(batches):
            found = [(seeds, rows) for _, seeds, rows, _, _ in fragments(batch, FILTER_SEED)]
            if not found:
                continue
            seeds, rows = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((rows, seeds))
            seeds, rows = seeds[order], rows[order]
            new = np.ones(len(seeds), bool)
            new[1:] = (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])
            seeds = seeds[new]  # once per document
            more = np.zeros(len(seeds), bool)
            more[2:] = seeds[2:] == seeds[:-2]
            seeds = seeds[~more]  # two documents say as much as a thousand
            edges = np.searchsorted(seeds, np.arange(1 << parts, dtype="uint64") << np.uint64(64 - parts))
            marks = (seeds >> np.uint64(32 - parts)).astype("uint32")
            blobs = [m.tobytes() for m in np.split(marks, edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(range(1 << parts), pa.int32()), pa.array(blobs, pa.binary())], ["part", "marks"])

    def build(group: pd.DataFrame) -> pd.DataFrame:
        marks = np.sort(np.frombuffer(b"".join(group["marks"]), "uint32"))
        same = marks[1:] == marks[:-1]
        bits = np.zeros(1 << (FILTER_BITS - parts), bool)
        bits[marks[1:][same] >> np.uint32(32 - FILTER_BITS + parts)] = True
        return pd.DataFrame({"part": group["part"].iloc[:1], "bits": [np.packbits(bits).tobytes()], "met": [2 * int(same.sum())]})

    built = map_arrow(texts, collect, "part int, marks binary").groupBy("part").applyInPandas(build, "part int, bits binary, met long").toPandas()
    found = np.zeros((1 << parts, 1 << (FILTER_BITS - parts - 3)), "uint8")
    for part, bits in zip(built["part"], built["bits"]):
        found[part] = np.frombuffer(bits, "uint8")
    return found.ravel(), int(built["met"].sum())


# What is known of a fragment besides its bytes: document, version, start, stop, and how many bytes follow for it.
FRAGMENT = np.dtype([("doc_id", "<i8"), ("version", "<i4"), ("start", "<i8"), ("stop", "<i8"), ("size", "<i4")])


def shared_fragments(texts: DataFrame, marked: np.ndarray, buckets: int) -> DataFrame:
    """Strings with marked seeds, as fragments packed by bucket.

    A fragment that an earlier document has as well, as far as a task still holds it, is a repeat for certain. Its bytes are left
    out, and it goes to any bucket, joined with those next to it.
    """

    def is_marked(data: np.ndarray) -> np.ndarray:
        place = least_seeds(data, FILTER_SEED) >> np.uint64(64 - FILTER_BITS)
        return (marked[place >> np.uint64(3)] << (place & np.uint64(7)).astype("uint8")) & 128 != 0

    def pack(bucket: np.ndarray, found: np.ndarray, content: list[bytes]) -> pa.RecordBatch:
        order = np.argsort(bucket, kind="stable")
        numbers, starts = np.unique(bucket[order], return_index=True)
        packed, sizes = [], []
        for at in np.split(order, starts[1:]) if len(order) else ():
            data = found[at].tobytes() + b"".join([content[k] for k in at.tolist()])
            packed.append(pa.compress(data, "zstd", asbytes=True))
            sizes.append((len(at), len(data)))
        counts, lengths = zip(*sizes) if sizes else ((), ())
        columns = [pa.array(numbers, pa.int64()), pa.array(counts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(packed, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "fragments", "size", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_document(batches):
            ids, versions, offsets = batch["doc_id"].to_numpy(), batch["version"].to_numpy(), _offsets(batch["text"])
            owners: dict[bytes, int] = {}
            buckets_of, found, content = [], [], []
            for data, seeds, rows, starts, ends in fragments(batch, SEED, is_marked):
                docs, raw = ids[rows], data.data
                texts = [bytes(raw[s:e]) for s, e in zip(starts.tolist(), ends.tolist())]
                known = np.array([owners.setdefault(t, d) != d for t, d in zip(texts, docs.tolist())], bool)
                goes_on = np.zeros(len(known), bool)
                goes_on[1:] = known[1:] & known[:-1] & (rows[1:] == rows[:-1]) & (starts[1:] <= ends[:-1])
                first = np.flatnonzero(~goes_on)
                last = np.append(first[1:], len(known)) - 1 if len(known) else first
                part = np.zeros(len(first), FRAGMENT)
                part["doc_id"], part["version"] = docs[first], versions[rows[first]]
                part["start"], part["stop"] = starts[first] - offsets[rows[first]], ends[last] - offsets[rows[first]]
                part["size"] = np.where(known[first], 0, ends[first] - starts[first])
                mixed = np.where(known[first], docs[first].astype("uint64"), seeds[first]) * _FACTORS[0] >> np.uint64(20)
                buckets_of.append((mixed % np.uint64(buckets)).astype("int64"))
                found.append(part)
                content += [b"" if known[k] else texts[k] for k in first.tolist()]
                if len(content) > PACKED_FRAGMENTS:
                    yield pack(np.concatenate(buckets_of), np.concatenate(found), content)
                    owners, buckets_of, found, content = {}, [], [], []
            if found:
                yield pack(np.concatenate(buckets_of), np.concatenate(found), content)

    return map_arrow(texts, run, "bucket long, fragments long, size long, packed binary")


class SuffixLevels:
    """Sorted 50-byte strings, each with the first document that has it, in levels that grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add a batch, in order of document, and say which of its strings an earlier document has."""
        order = np.argsort(strings, kind="stable")  # the suffix array of the batch
        ordered = strings[order]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        distinct, owners = ordered[new], docs[order][new]
        for known, first in self.levels:
            place = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
            owners = np.where(known[place] == distinct, np.minimum(owners, first[place]), owners)
        repeated = np.empty(len(strings), bool)
        repeated[order] = owners[np.cumsum(new) - 1] < docs[order]
        self.levels.append((distinct, owners))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self._merge()
        return repeated

    def _merge(self) -> None:
        (old, old_docs), (late, late_docs) = self.levels[-2:]
        both, docs = np.concatenate([old, late]), np.concatenate([old_docs, late_docs])
        order = np.argsort(both, kind="stable")  # merges two sorted runs; the older comes first
        both, docs = both[order], docs[order]
        new = np.ones(len(both), bool)
        new[1:] = both[1:] != both[:-1]
        self.levels[-2:] = [(both[new], docs[new])]


def bucket_repeats(packed: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """The repeated spans among the fragments of one bucket, taken in order of document."""
    names, parts, contents = ["doc_id", "version", "start", "stop"], [], []
    for count, size, data in packed:
        raw = pa.decompress(data, size, "zstd", asbytes=True)
        parts.append(np.frombuffer(raw, FRAGMENT, count))
        contents.append(raw[count * FRAGMENT.itemsize :])
    found, data = np.concatenate(parts), np.frombuffer(b"".join(contents), "uint8")
    begins = np.cumsum(found["size"].astype("int64")) - found["size"]
    known = found["size"] == 0
    yield pa.RecordBatch.from_arrays([pa.array(found[n][known]) for n in names], names)
    order = np.flatnonzero(~known)
    order = order[np.argsort(found["doc_id"][order], kind="stable")]
    levels = SuffixLevels()
    for at in range(0, len(order), BATCH_FRAGMENTS):
        part = found[order[at : at + BATCH_FRAGMENTS]]
        counts = part["size"].astype("int64") - LENGTH + 1
        rows = np.repeat(np.arange(len(part)), counts)
        inside = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[begins[order[at : at + BATCH_FRAGMENTS]][rows] + inside]
        repeated = np.concatenate([[False], levels.add(strings.view(f"S{LENGTH}").ravel(), part["doc_id"][rows]), [False]])
        cut = np.concatenate([[True], rows[1:] != rows[:-1], [True]])
        first = np.flatnonzero(repeated[1:] & (~repeated[:-1] | cut))
        last = np.flatnonzero(repeated[:-1] & (~repeated[1:] | cut)) - 1
        which = part[rows[first]]
        columns = [which["doc_id"], which["version"], which["start"] + inside[first], which["start"] + inside[last] + LENGTH]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated spans of fragments that come packed, sorted by bucket."""
    bucket, packed = None, []
    for batch in batches:
        for number, *rest in zip(*(batch[c].to_pylist() for c in ("bucket", "fragments", "size", "packed"))):
            if number != bucket and packed:
                yield from bucket_repeats(packed)
                packed = []
            bucket = number
            packed.append(rest)
    if packed:
        yield from bucket_repeats(packed)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Every document without the bytes of 50-byte strings that also start in a document with a smaller id.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and,
    unless ``with_text`` is false, ``kept``, the remaining UTF-8 bytes, which may begin or end within a
    character. Strings are compared as they are in the input, so overlapping ones all go, and none reaches
    from one document into another. A null text counts as empty. Rows that share an id don't count as
    earlier than each other. A row without an id keeps its text and counts for no other. An empty table
    gives no rows, and other columns are ignored.
    """
    share_code(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col).withColumn("version", F.hash("text"))
    long = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = long.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    marked, met = seed_filter(long, size)
    buckets = met * (LENGTH - FILTER_SEED) // BUCKET_STRINGS + 1
    dealt = shared_fragments(long, marked, buckets).repartition("bucket").sortWithinPartitions("bucket")
    spans = map_arrow(dealt, repeats, "doc_id long, version int, start long, stop long")
    listed = spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts as they travel to their spans."""
        for batch in batches:
            texts = pa.array([pa.compress(t.as_buffer(), "zstd", asbytes=True) for t in batch["text"]], pa.binary())
            sizes = pa.array([t.as_buffer().size for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], sizes, texts], ["doc_id", "version", "size", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for size, text, starts, stops in zip(*(batch[c].to_pylist() for c in ("size", "packed", "starts", "stops"))):
                text, kept, end, runs = pa.decompress(text, size, "zstd", asbytes=True), [], 0, 0
                for start, stop in zip(starts or (), stops or ()):
                    if start > end or not runs:
                        kept.append(text[end:start])
                        runs += 1
                    end = max(end, stop)
                kept = b"".join([*kept, text[end:]])
                rows.append((size, size - len(kept), runs, hashlib.sha256(kept).hexdigest(), *[kept] * with_text))
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in zip(*rows))], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    names = [c.split()[0] for c in schema.split(", ")]
    travelling = map_arrow(texts, packed, "doc_id long, version int, size long, packed binary")
    joined = travelling.join(listed, ["doc_id", "version"], "left")
    return map_arrow(joined.select("doc_id", "size", "packed", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")), cut, schema)
