"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits, read as eight bytes at fixed positions. Two fingerprints that differ in at most
four bits share at least four of these bytes. The index therefore lists fingerprints by three positional
bytes at a time, for twenty choices of positions that leave no four positions uncovered, so that every
close pair meets in some list. Pairs in a list are kept when they share four positional bytes, and then
verified bit by bit. Single positional bytes would make lists of a 256th of all fingerprints each.

Equal fingerprints are merged before the index, so exact copies cost one entry. Within a list, only links
between parts that aren't connected yet are returned, so that a dense group of n fingerprints gives n - 1
links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhours.llm.batches import id_and_text, map_arrow, map_batches
from workhours.llm.components import components
from workhours.llm.exact_dedup import without
from workhours.llm.stored import stored

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
SHARED_BYTES = 8 - MAX_BITS


def index_positions() -> list[tuple[int, int, int]]:
    """Twenty triples of the byte positions 0 to 7, at least one of them inside any four positions.

    The positions form three classes. A triple lies in one class, or has two positions in a class and one
    in the next.
    """
    of = lambda p: p % 3

    def listed(t: tuple[int, ...]) -> bool:
        inside = [sum(of(p) == c for p in t) for c in range(3)]
        return 3 in inside or any(inside[c] == 2 and inside[(c + 1) % 3] == 1 for c in range(3))

    return [t for t in combinations(range(8), 3) if listed(t)]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if more than half of the shingles' hashes have it.

    Only A to Z are lowered, and only ASCII white space separates words. Fewer words than a shingle make one
    shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - k].tolist(), ends[k:].tolist())
    shingles = [joined[a:b] for a, b in spans]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return map_arrow(id_and_text(docs, id_col, text_col), run, "doc_id long, bits long")


class _Links:
    """Finds links in lists of fingerprints, and forgets those inside a part that is connected already."""

    def __init__(self, prints: np.ndarray, max_bits: int) -> None:
        self.prints, self.max_bits = prints, max_bits
        self.parent = np.arange(len(prints))

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _flatten(self) -> None:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up

    def within(self, run_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links between entries of one list; ``run_end`` has the end of each entry's list.

        A list whose entries are all connected is done, so that many copies with small changes take few steps.
        """
        links: list[tuple[int, int]] = []
        starts = np.flatnonzero(np.diff(run_end, prepend=-1))
        lengths = np.diff(starts, append=len(run_end))
        at = np.arange(len(self.prints))
        step = 1
        while len(at := at[at + step < run_end[at]]):
            apart = at[self.parent[at] != self.parent[at + step]]
            differ = self.prints[apart] ^ self.prints[apart + step]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - self.max_bits
            near[near] = np.bitwise_count(differ[near]) <= self.max_bits
            for i in apart[near].tolist():
                a, b = self._root(i), self._root(i + step)
                if a != b:
                    self.parent[max(a, b)] = min(a, b)
                    links.append((i, i + step))
            if near.any():
                self._flatten()
                open_lists = np.minimum.reduceat(self.parent, starts) != np.maximum.reduceat(self.parent, starts)
                at = at[np.repeat(open_lists, lengths)[at]]
            step += 1
        found = np.array(links, dtype=np.int64).reshape(-1, 2)
        return self.prints[found[:, 0]], self.prints[found[:, 1]]


def _link_lists(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links of the lists in a partition sorted by ``entry``; a list may run over several batches."""

    def links(entry: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1])))
        ends = np.append(starts[1:], len(entry))
        a, b = _Links(prints, max_bits).within(np.repeat(ends, ends - starts))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        entry, prints = batch["entry"].to_numpy(), batch["bits"].to_numpy().view(np.uint64)
        last = int(np.searchsorted(entry, entry[-1]))
        if held and (last or held[0][0][0] != entry[0]):
            held.append((entry[:last], prints[:last]))
            yield links(*map(np.concatenate, zip(*held)))
            held = []
        elif last:
            yield links(entry[:last], prints[:last])
        held.append((entry[last:], prints[last:]))
    if held:
        yield links(*map(np.concatenate, zip(*held)))


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of the column ``bits`` within ``max_bits`` of each other.

    ``prints`` has distinct fingerprints. The links join the same groups as all close pairs would, and each
    is itself a close pair.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the index covers up to {MAX_BITS} differing bits")
    byte = lambda p: F.shiftrightunsigned("bits", 8 * p).bitwiseAND(F.lit(255))
    entries = [
        F.lit(k << 24) + F.shiftleft(byte(x), 16) + F.shiftleft(byte(y), 8) + byte(z)
        for k, (x, y, z) in enumerate(index_positions())
    ]
    index = prints.select("bits", F.explode(F.array(*entries)).alias("entry"))
    lists = index.repartition("entry").sortWithinPartitions("entry", "bits")
    return map_batches(lists, lambda batches: _link_lists(batches, max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    Two documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest id that links reach, the document's own included. Null, empty and blank texts have the
    fingerprint zero and link like any other. Rows that repeat an id are kept as they are. Columns of
    ``docs`` other than the two named ones are ignored.
    """
    found = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprints_distinct")
    linked = distinct.join(components(close_links(distinct.select("bits"), max_bits)).withColumnRenamed("node", "bits"), "bits")
    linked = stored(linked, "fingerprints_linked")
    # One row per group of linked fingerprints: sent to its members, if few, so that no group gathers in one task.
    smallest = stored(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    members = linked.join(smallest, "root").select("bits", "component_id")
    labels = distinct.join(members, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return found.join(labels, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of every near-duplicate group."""
    found = near_duplicates(docs, id_col, text_col)
    return without(docs, found.where("doc_id != component_id").select("doc_id"), id_col)
