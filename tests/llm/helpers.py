"""Small document tables with awkward rows, made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

LINE = "the quick brown fox jumps over the lazy dog near the old river bank today"

ROWS = [
    (1, f"{LINE} one two three four five six seven", "en"),
    (2, f"{LINE}\tone  two three four five six seven", None),
    (3, None, "en"),
    (4, "", "en"),
    (5, " \n\t ", "fr"),
    (6, "Ärger über größere Häuser 日本 語 <|endoftext|> it's 3.5%!", "de"),
    (7, f"{LINE}\n" * 12, "en"),
    (8, " ".join(f"word{i} and" for i in range(9000)), "en"),
    (9, "a\n\n\nb   c  ", "en"),
    (10, f"{LINE} one two three four five six seven", "en"),
]


def documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """The rows as documents, with further columns named like those that the operators use inside."""
    table = spark.createDataFrame(ROWS if rows is None else rows, "doc_id long, text string, lang string")
    return table.selectExpr("*", "1 as n", "'x' as digest", "2 as bits", "'y' as word", "0 as kept", "7 as row")
