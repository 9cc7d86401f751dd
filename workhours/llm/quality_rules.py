"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements and one integer whose
bits name the failed rules. Policies are masks over these bits, so a new policy version, or the
question "what would be kept without this rule", reads the ledger and never the texts again.

Everything is built from Spark's own functions, one row at a time: no shuffle, no Python, and memory
that depends only on the longest text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhours.llm.expressions import NOT_SPACE, let, text_or_empty, words

WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; it is true for documents that fail."""

    name: str
    fails: Callable[[Column], Column]


# The order fixes the bits: rule i sets bit i. Append new rules; never reorder them.
RULES = (
    Rule("few_words", lambda m: m.n_words < 20),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule("symbols", lambda m: 100 * m.n_symbols > 25 * m.n_words),
    Rule("repeated_lines", lambda m: (100 * m.n_dup_lines > 30 * m.n_lines) & (m.n_dup_lines >= 5)),
    Rule("word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words)),
)
BASE_RULES = ("few_words", "repeated_words")

# Policy versions: the rules that reject a document.
POLICIES = {
    1: BASE_RULES,
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}
CURRENT_POLICY = 2


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    known = [r.name for r in RULES]
    return sum(1 << known.index(n) for n in names)


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of eight words that the text holds twice or more.

    ``hashes`` has one hash per word. Hashing neighbours at distance 1, 2 and 4 gives one hash per
    window of 8. Only texts with a repeated window are sorted to find the positions.
    """

    def joined(h: Column, step: int) -> Column:
        return F.zip_with(h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b))

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        same = lambda entry, k: entry["h"] == F.get(ordered, k)["h"]
        starts = F.transform(ordered, lambda e, k: F.when(same(e, k - 1) | same(e, k + 1), e["at"]))
        return F.sort_array(F.filter(starts, lambda p: p.isNotNull()))

    def count(windows: Column) -> Column:
        entries = F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
        found = let(F.sort_array(entries), lambda ordered: let(repeated_starts(ordered), covered))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(found)

    by_window = let(hashes, lambda h: let(joined(h, 1), lambda h2: let(joined(h2, 2), lambda h4: joined(h4, 4))))
    n = F.size(hashes)
    windows = F.slice(by_window, F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(0)))
    return F.when(n < WINDOW, F.lit(0).cast("long")).otherwise(let(windows, count))


def measure(text: Column) -> Column:
    """The measurements of a text as one struct; null counts as empty."""
    text = text_or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))

    def of_words(w: Column) -> Column:
        return let(
            lines,
            lambda ls: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
                let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).alias("n_repeat_words"),
                F.size(ls).cast("long").alias("n_lines"),
            ),
        )

    return let(words(text), of_words)


def ledger_entry(text: Column, policy: int = CURRENT_POLICY) -> Column:
    """One struct per text: ``measures``, ``failed_rules`` (bits) and ``kept`` under the policy."""

    def judged(m: Column) -> Column:
        bits = sum((F.when(r.fails(m), F.lit(1 << i)).otherwise(F.lit(0)) for i, r in enumerate(RULES)), F.lit(0))
        return let(
            bits.cast("long"),
            lambda b: F.struct(
                m.alias("measures"), b.alias("failed_rules"), (b.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0).alias("kept")
            ),
        )

    return let(measure(text), judged)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", policy: int = CURRENT_POLICY) -> DataFrame:
    """The ledger of a document table: one row per row of ``docs``, repeated rows included.

    Columns: the id, the measurements, ``base_failed``, ``kept`` and ``failed_rules``. A null, empty or
    blank text has no words, fails ``few_words`` and is not kept. An empty table gives an empty ledger.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    entry = docs.select(F.col(id_col).alias("doc_id"), ledger_entry(F.col(text_col), policy).alias("entry"))
    return entry.select(
        "doc_id",
        "entry.measures.*",
        (F.col("entry.failed_rules").bitwiseAND(F.lit(mask(BASE_RULES))) != 0).alias("base_failed"),
        F.col("entry.kept").alias("kept"),
        F.col("entry.failed_rules").alias("failed_rules"),
    )


def apply_policy(entries: DataFrame, policy: int) -> DataFrame:
    """The ledger under another policy version; no text is read."""
    verdict = F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0
    return entries.withColumn("kept", verdict)


def ablation(entries: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents it fails, documents only it rejects, and documents kept without it.

    The ledger is first reduced to one row per combination of failed rules, of which there are at most
    two to the power of the number of rules.
    """
    whole = mask(POLICIES[policy])
    combos = entries.groupBy("failed_rules").agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask((n,))).alias("bit")) for n in POLICIES[policy]]))
    each = combos.select("failed_rules", "n", rules.alias("r")).select("failed_rules", "n", "r.*")
    within = F.col("failed_rules").bitwiseAND(F.lit(whole))
    fails = F.col("failed_rules").bitwiseAND(F.col("bit")) != 0
    zero = F.lit(0).cast("long")
    return each.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("n")).otherwise(zero)).alias("n_failed"),
        F.sum(F.when(within == F.col("bit"), F.col("n")).otherwise(zero)).alias("n_rejected_only_by_it"),
        F.sum(F.when(within.bitwiseAND(F.bitwise_not(F.col("bit"))) == 0, F.col("n")).otherwise(zero)).alias("n_kept_without_it"),
    )


def keep_good(docs: DataFrame, text_col: str = "text", policy: int = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with all their columns."""
    return docs.where(ledger_entry(F.col(text_col), policy)["kept"])
