"""Rules, deduplication, encoding and packing against plain versions of themselves."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from llm.helpers import ROWS, documents
from tokenizers import Tokenizer

from workhours.llm import exact_dedup, packing, quality_rules, range_coder, simhash, token_files
from workhours.llm.components import components
from workhours.llm.tokens import default_tokenizer

WORD = r"[^\x20\x09-\x0D]+"


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def plain_measures(text):
    words = re.findall(WORD, text or "")
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    at = defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_ledger_matches_plain_counts(spark):
    found = {r.doc_id: r for r in quality_rules.ledger(documents(spark)).collect()}
    assert len(found) == len(ROWS)
    for doc, text, _ in ROWS:
        r = found[doc]
        n, chars, symbols, lines, repeated = plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert not (r.base_failed and r.kept)


def test_policies_and_ablation_read_only_the_ledger(spark):
    entries = quality_rules.ledger(documents(spark))
    rows = entries.collect()
    kept = {r.doc_id for r in quality_rules.apply_policy(entries.drop("kept"), 1).where("kept").collect()}
    assert kept == {r.doc_id for r in rows if not r.base_failed}
    few = quality_rules.mask(("few_words",))
    row = quality_rules.ablation(entries).where("rule = 'few_words'").first()
    assert row.n_failed == sum(bool(r.failed_rules & few) for r in rows)
    assert row.n_kept_without_it == sum(not r.failed_rules & ~few for r in rows)


def test_exact_duplicates(spark):
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark)).collect()}
    same = defaultdict(list)
    for doc, text, _ in ROWS:
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    for text, docs in same.items():
        for doc in docs:
            r = found[doc]
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(docs), len(docs), doc == min(docs), digest)
    left = exact_dedup.drop_exact_duplicates(documents(spark))
    assert left.columns == documents(spark).columns
    assert {r.doc_id for r in left.collect()} == {min(d) for d in same.values()}


def test_a_full_bloom_filter_loses_nothing(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "cast(id % 2900 as string) as text")
    found = exact_dedup.exact_duplicates(docs, max_blocks=1)
    assert found.where("kept").count() == 2900 and found.count() == 3000


def test_dropped_ids_go_and_all_other_rows_stay(spark):
    docs = spark.range(5000).selectExpr("if(id = 9, null, cast(id as int)) as doc_id", "id as n", "'x' as bitmap", "1 as block")
    dropped = docs.where("n % 3 = 0").selectExpr("cast(doc_id as long) as doc_id")
    left = exact_dedup.without(docs, dropped)
    assert left.columns == docs.columns
    assert sorted(r.n for r in left.collect()) == [n for n in range(5000) if n % 3 or n == 9]
    assert exact_dedup.without(docs, dropped.limit(0)).count() == 5000


def test_unique_keys_miss_the_filter(spark):
    keys = spark.range(40000).selectExpr("id % 39000 as key").repartition(7)
    bloom, blocks = exact_dedup.bloom_filter(keys, min_keys=2)
    found = keys.join(bloom, exact_dedup.may_hold(bloom, blocks, keys["key"]), "left_semi")
    assert found.where("key < 1000").count() == 2000
    assert found.count() < 2000 + 0.03 * 38000


def plain_print(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_prints_and_groups(spark):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark)).collect()}
    prints = {doc: plain_print(text) for doc, text, _ in ROWS}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {d: (r.fingerprint, r.component_id) for d, r in found.items()} == {d: (f"{prints[d]:016x}", group[d]) for d in prints}


def test_close_links_connect_all_close_pairs(spark):
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << random.integers(0, 64, 4, dtype=np.uint64)) for _ in range(600)]
    prints = sorted({int(x) for x in base} | {int(base[i % 60] ^ f) for i, f in enumerate(flips)})
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "bits long")
    links = simhash.close_links(table)
    roots = {r.node % (1 << 64): r.root % (1 << 64) for r in components(links).collect()}
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 4:
            assert roots[a] == roots[b]
    assert all((r.a % (1 << 64) ^ r.b % (1 << 64)).bit_count() <= 4 for r in links.collect())


def test_index_positions_cover_any_four():
    lists = simhash.index_positions()
    assert all(any(set(t) <= set(four) for t in lists) for four in combinations(range(8), 4))


def test_range_coder_round_trip_and_damage():
    random = np.random.default_rng(0)
    for ids in (np.full(3000, 9), np.array([5]), random.zipf(1.3, 5000) % 50_000, np.empty(0, int)):
        ids = ids.astype("<u4")
        coder = range_coder.Coder(range_coder.FrequencyTable.unpacked(range_coder.FrequencyTable.of(ids).packed()))
        block = coder.encode(ids)
        assert coder.decode(block).tolist() == ids.tolist()
    ids = (random.zipf(1.3, 5000) % 50_000).astype("<u4")
    coder = range_coder.Coder(range_coder.FrequencyTable.of(ids))
    good = coder.encode(ids)
    words = bytes([good.words[0] ^ 1]) + good.words[1:]
    with pytest.raises(range_coder.CorruptBlock):
        coder.decode(range_coder.Block(good.n_ids, good.states, words, good.checksum))


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {doc: tokenizer.encode(text or "", add_special_tokens=False).ids for doc, text, _ in ROWS}


def test_token_files(spark, scratch, plain_ids):
    token_files.write_token_files(documents(spark), f"{scratch}/ids", default_tokenizer())
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    before = 0
    for doc, ids in sorted(plain_ids.items()):
        r = found[doc]
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (before, len(ids) + 1, crc([*ids, 2]), [*ids, 2])
        before += len(ids) + 1


def test_packing(spark, plain_ids):
    pieces = packing.pack(documents(spark), default_tokenizer()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length == len(p.ids) and p.ids_crc32 == crc(p.ids)
    for doc, ids in plain_ids.items():
        parts = sorted(by_doc[doc], key=lambda p: p.start)
        assert [i for p in parts for i in p.ids] == [*ids, 0]
        assert all(p.doc_tokens == len(ids) + 1 for p in parts)
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]] and ends[-1] <= 1024
        assert int(ends[-1]).bit_count() == 1


def test_packing_uses_combinations_that_fill_the_window():
    packer = packing.Packer(0, window=64)
    for k in range(600):
        packer.add(k, bytes(4 * (20 if k % 2 else 44)))
    packer.pack(last=True)
    assert Counter(Counter(p[4] for p in packer.pieces).values()) == {2: 300}


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    for run in (quality_rules.ledger, exact_dedup.exact_duplicates, simhash.near_duplicates):
        assert run(none).count() == 0
    assert packing.pack(none, default_tokenizer()).count() == 0
    token_files.write_token_files(none, f"{scratch}/ids", default_tokenizer())
    assert token_files.read_token_files(spark, f"{scratch}/ids").count() == 0
