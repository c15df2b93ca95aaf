"""Read directories of documents, one document per file."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.functions.file_text import BINARY_TYPES, extract_file_text
from signalmill.functions.text import is_blank
from signalmill.operators.execution import (
    materialize,
    create_small_dataframe,
    union_all,
)
from signalmill.session import SMALL_BATCH_SETTINGS, clone_session
from signalmill.sources import mounted
from signalmill.sources.location import Location

TEXT_TYPES = ("txt", "md")

# Spark's default file open cost of 4 MB results in one task and one output file per 32 documents.
# It also fetches each file's block locations, which are of no use for files this small.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.sources.ignoreDataLocality": "true",
}
_HIDDEN_FILE_PATTERN = r"\A(\.|_[^=]*\z)"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, in the schema of ``parse_documents``. Each file is opened only once.

    Spark skips files whose names begin with '_' or '.', so those are rejected as hidden. A mounted directory
    without subdirectories is listed and read on executors; any other is listed on the driver.
    """
    location = Location(spark, folder).require("Document folder")
    if not (path := location.mounted_path) or not os.path.isdir(path):
        return _scan_documents(location)
    entries = mounted.list_directory(clone_session(spark, SMALL_BATCH_SETTINGS), path)
    is_hidden = mounted.source_name_column().rlike(_HIDDEN_FILE_PATTERN)
    entry_count, subdir_count, hidden_count = entries.agg(
        F.count("*"), F.count_if("is_folder"), F.count_if(is_hidden)
    ).first()
    if subdir_count:
        return _scan_documents(location)
    documents = materialize(
        parse_documents(
            mounted.read_files(
                path, entries.filter(~is_hidden), entry_count - hidden_count
            )
        ),
        spark,
    )
    if not hidden_count:
        return documents
    rejected = entries.filter(is_hidden).select(
        mounted.source_name_column(), F.lit("hidden").alias("reject_reason")
    )
    return documents.unionByName(rejected, allowMissingColumns=True)


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse files (``source`` name and binary ``content``) into ``source``, ``text`` and ``reject_reason``.

    The reject reason is null for valid documents; otherwise it indicates an unsupported type, an
    unreadable file or blank text. Text files are decoded as UTF-8.
    """
    file_type = F.lower(F.regexp_extract("source", r"\.([^.]+)$", 1))
    decoded = F.when(
        file_type.isin(*TEXT_TYPES), F.make_valid_utf8(F.col("content").cast("string"))
    )
    extracted = files.withColumn(
        "extracted", extract_file_text(file_type, F.col("content"))
    )
    documents = extracted.withColumn("text", F.coalesce(decoded, "extracted.text"))
    reason = F.coalesce(
        F.when(~file_type.isin(*TEXT_TYPES, *BINARY_TYPES), "unsupported type"),
        "extracted.error",
        F.when(is_blank(F.col("text")), "blank"),
    )
    return documents.select("source", "text", reason.alias("reject_reason"))


def _scan_documents(folder: Location) -> DataFrame:
    """Read documents from any file system using Spark's ``binaryFile`` source."""
    spark = folder.spark
    scan = (
        clone_session(spark, _SMALL_FILE_SETTINGS | SMALL_BATCH_SETTINGS)
        .read.format("binaryFile")
        .load(folder.path)
    )
    files = scan.select(F.substring_index("path", "/", -1).alias("source"), "content")
    documents = materialize(parse_documents(files), spark)
    if documents.count() == folder.file_count():
        return documents
    empty_files = (
        _list_file_names(spark, scan)
        .join(documents, "source", "left_anti")
        .withColumn("content", F.lit(b""))
    )
    hidden_rows = (
        {"source": name, "reject_reason": "hidden"} for name in folder.glob("[_.]*")
    )
    return union_all(
        [
            documents,
            parse_documents(empty_files),
            create_small_dataframe(spark, hidden_rows, documents.schema.toDDL()),
        ]
    )


def _list_file_names(spark: SparkSession, scan: DataFrame) -> DataFrame:
    """List a scan's file names, including the zero-byte files it silently skips. The listing stays in the JVM."""
    jvm = spark._jvm
    listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        listing, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    encoded_name = F.replace(
        F.substring_index("value", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return DataFrame(uris.toDF(), spark).select(
        F.url_decode(encoded_name).alias("source")
    )
