"""Build training sequences from raw documents: language ID, exact dedup, near dedup, secret redaction, packing.

Every stage takes (spark, docs, sf_dir) and processes all of ``docs``. All stages except the last preserve the
input columns, including extra columns with any name. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.llm.digest_index import DigestIndex
from signalmill.llm.language_id import identify_language, train_language_model
from signalmill.llm.queries import training_sequences
from signalmill.llm.secret_scan import redact_secrets
from signalmill.llm.selection import filter_documents
from signalmill.llm.simhash import group_near_duplicates
from signalmill.operators.execution import materialize, repartition_small_scan
from signalmill.session import build_session, create_temp_dir

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that match no known language.

    A document is kept if one language is more likely than all others combined, so null, empty and letterless
    texts are dropped. Its own ``lang`` may be null. If the trained model is empty, every text containing a
    letter is kept. Duplicate rows are either all kept or all dropped.
    """
    model = train_language_model(docs)
    if model.isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        identify_language(F.col("text"), model)["score"] > MIN_LANGUAGE_SCORE
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of texts that differ only in white space keep the longest, then the smallest id; of repeated rows one.

    Null and empty texts are equal, and a null id comes last.
    """
    with DigestIndex(spark, create_temp_dir(spark).path) as index:
        decisions = index.deduplicate(docs, delivery="documents")
    return filter_documents(docs, decisions, "kept")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each SimHash group keep one row, that with the smallest id; a null id comes last.

    Null, empty and blank texts are one group.
    """
    return filter_documents(
        docs, group_near_duplicates(docs, shingle_words=4, radius=4), "is_first"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    redacted = redact_secrets(F.col("text"))
    updates = {"text": redacted}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            redacted != F.col("text"), F.length(redacted)
        ).otherwise(F.col("n_chars"))
    return docs.withColumns(updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequences with power-of-two lengths. Null or empty text yields only the end token id."""
    return training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_small_scan(docs), sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the sequences, with one subfolder per length"
    )
    options = parser.parse_args()
    run(build_session(), options.tables).write.partitionBy("length").parquet(
        options.output
    )
