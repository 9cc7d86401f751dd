"""Reshaping operators: wide week columns to long rows, and relaxed unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def unpivot_weeks(
    df: DataFrame,
    id_columns,
    week_columns,
    label: str = "week_label",
    value: str = "hours",
) -> DataFrame:
    """One row per input row and week column, blank cells kept, values as text.

    ``DataFrame.unpivot`` plans a single scan feeding one ``Expand``, so the
    52-way fan-out happens inside a whole-stage-codegen span and filters on
    the id columns are pushed below it.
    """
    week_columns = list(week_columns)
    if not week_columns:
        raise ValueError("no week columns to unpivot")
    casted = df.select(*id_columns, *[F.col(c).cast("string").alias(c) for c in week_columns])
    return casted.unpivot(list(id_columns), week_columns, label, value)


# Wide rows that one task handles, if that takes few enough tasks.
WIDE_ROWS_PER_TASK = 50_000

# Wide rows that one task can unpivot and sort in memory: some 500 MB of entries.
MOST_WIDE_ROWS_PER_TASK = 250_000

# Up to so many parts, a task writes each straight to its file. With more, it first sorts all its rows, and spills them.
UNSORTED_PARTS = 200


def deal_out(df: DataFrame, *keys: str, rows: int, most: int = MOST_WIDE_ROWS_PER_TASK) -> DataFrame:
    """``df``, which has about ``rows`` rows, with equal ``keys`` in one task each, and at most about ``most`` rows in a task.

    There are more than ``UNSORTED_PARTS`` parts only if ``most`` asks for them, even where the session's default is higher.
    """
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(min(UNSORTED_PARTS, max(default, rows // WIDE_ROWS_PER_TASK)), rows // most), *keys)


def pack_weeks(week_columns) -> Column:
    """The cells of a wide row that aren't blank, as a short list that :func:`unpack_weeks` reads.

    Each cell is its text after one character that stands for its column.
    """
    return F.array_compact(F.array(*[F.concat(F.lit(chr(48 + i)), F.col(c).cast("string")) for i, c in enumerate(week_columns)]))


def unpack_weeks(df: DataFrame, packed: str, week_columns, label: str = "week_label", value: str = "hours") -> DataFrame:
    """One row per cell in the column ``packed``. Rows stay in their task, so keys dealt out before needn't move again."""
    names = F.array(*[F.lit(c) for c in week_columns])
    # From an inner explode, Spark infers a filter on the packed list, and planning it takes minutes with 52 columns in it.
    cells = df.select(*[c for c in df.columns if c != packed], F.explode_outer(packed).alias("_cell")).where(F.col("_cell").isNotNull())
    column = F.get(names, F.ascii("_cell") - 48).alias(label)
    return cells.select(*[c for c in cells.columns if c != "_cell"], column, F.substring("_cell", 2, 2**31 - 1).alias(value))


def drop_superseded(df: DataFrame, packed: str, same: list[Column], landed: Column) -> DataFrame:
    """Wide rows without the cells that a row with equal ``same`` and a later ``landed`` fills as well.

    Full exports repeat the weeks before them, so most cells go before they become rows. The cells are marked in a
    number with a bit per week column; columns beyond its bits stay as they are.
    """
    bit = lambda cell: F.when(F.ascii(cell) < 48 + 63, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(cell) - 48)).otherwise(F.lit(0))
    filled = F.aggregate(packed, F.lit(0).cast("bigint"), lambda bits, cell: bits.bitwiseOR(bit(cell)))
    keys = {f"_same{i}": c for i, c in enumerate(same)}
    marked = df.withColumns(keys | {"_filled": filled, "_landed": F.coalesce(landed, F.lit("0001-01-02").cast("timestamp_ntz"))})
    later = F.expr(
        f"bit_or(_filled) over (partition by {', '.join(keys)} order by _landed desc"
        " range between unbounded preceding and interval '0.000001' second preceding)"
    )
    left = marked.withColumn("_later", F.coalesce(later, F.lit(0))).where(F.col("_filled").bitwiseAND(F.col("_later")) != F.col("_filled"))
    return left.withColumn(packed, F.filter(packed, lambda cell: bit(cell).bitwiseAND(F.col("_later")) == 0)).select(*df.columns)


# Digits that hold every value of a whole-number type.
WHOLE_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def common_type(kinds) -> DataType:
    """The type that holds the values of all ``kinds``.

    Whole numbers widen to the longest of them, decimals to one with enough digits on both sides of the point, and
    numbers with a float among them to double. Dates with timestamps become timestamps. Any other clash, such as
    text with numbers, and decimals beyond 38 digits become text, which never fails on export cells.
    """
    kinds = {t for t in kinds if not isinstance(t, NullType)}
    if len(kinds) == 1:
        return next(iter(kinds))
    if kinds and kinds <= set(WHOLE_DIGITS):
        return max(kinds, key=WHOLE_DIGITS.get)
    if kinds and all(t in WHOLE_DIGITS or isinstance(t, DecimalType) for t in kinds):
        scale = max(t.scale for t in kinds if isinstance(t, DecimalType))
        whole = max(WHOLE_DIGITS[t] if t in WHOLE_DIGITS else t.precision - t.scale for t in kinds)
        return DecimalType(whole + scale, scale) if whole + scale <= 38 else StringType()
    if kinds and all(isinstance(t, NumericType) for t in kinds):
        return DoubleType()
    moments = kinds - {DateType()}
    if moments and moments <= {TimestampType(), TimestampNTZType()}:
        return TimestampType() if TimestampType() in moments else TimestampNTZType()
    return StringType()


def union_relaxed(frames) -> DataFrame:
    """Union by column name; absent columns become null; numbers widen to a common type, other clashes to text.

    Columns are matched by name, so frames whose week columns come in a
    different order line up correctly. :func:`common_type` says what a column
    becomes whose type differs.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    types: dict[str, set] = {}
    order: list[str] = []
    for f in frames:
        for field in f.schema.fields:
            if field.name not in types:
                types[field.name] = set()
                order.append(field.name)
            types[field.name].add(field.dataType)

    aligned = []
    for f in frames:
        present = set(f.columns)
        aligned.append(
            f.select(
                *[
                    (F.col(n) if n in present else F.lit(None)).cast(common_type(types[n])).alias(n)
                    for n in order
                ]
            )
        )
    return reduce(lambda a, b: a.unionByName(b), aligned)
