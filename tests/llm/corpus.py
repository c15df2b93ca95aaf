"""Helpers for building test DataFrames. All texts are synthetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_TEXT = " ".join(f"word{i % 977}x{i % 31}," for i in range(30_000))

EDGE_CASE_DOCS = [
    (7, "It's a plain sentence, isn't it?\n\nYes:  it is."),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "Ärger im Café \U0001f600 漢字 e\u0301\u00a0ΟΔΟΣ\x00"),
    (5, LONG_TEXT),
    (6, "told twice"),
    (6, "told twice"),
    (6, "one id, another text"),
    (None, "a text without an id"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id <|endoftext|> and a special token"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key document digest rank best kept count fingerprint root first ids start length task shard content
    score share host path rule verdict node above total position number block tree label features"""


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES.split(), "dotted.name"]
        if name not in df.columns
    ]
    return df.select("*", *(F.lit(f"own {name}").alias(name) for name in names))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return with_conflicting_columns(spark.createDataFrame(rows, schema))
