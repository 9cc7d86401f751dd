"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as every operator here reads it: the space and the control characters tab to
# carriage return. Other Unicode spaces belong to words.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_or_empty(text: Column) -> Column:
    """The text, or the empty string where it is null."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order: the longest runs without white space."""
    return F.array_remove(F.split(text_or_empty(text), SPACE + "+"), "")


def id_bucket(doc_id: Column, n: int) -> Column:
    """A document's fold from 0 to ``n - 1``: the crc32 of its id as text, modulo ``n``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(n))
