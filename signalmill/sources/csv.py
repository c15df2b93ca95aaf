"""Read and write CSV files with a header and RFC 4180 quoting, preserving field contents exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from signalmill.sources.location import Location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark reads both a missing field and "" as null. With a null marker that never occurs in text
# (Unicode noncharacters), only the missing field is null.
_UNUSED_NULL_MARKER = chr(0xFDD0) + chr(0xFDD1)

# Spark does not split an input this small anyway.
_MIN_SPLIT_BYTES = 4 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    multiline: bool | None = None,
    check_header: bool = True,
) -> DataFrame:
    """Read a CSV file or directory. Malformed values become null.

    The header must match the schema's columns in order, unless ``check_header`` is false. Files with
    multiline fields cannot be split across tasks, so such inputs should be supplied as many files. If
    ``multiline`` is None, it is inferred by a parallel scan for lines with unbalanced quotes.
    """
    location = Location(spark, path).require("CSV input")
    if multiline is None:
        multiline = location.size() <= _MIN_SPLIT_BYTES or _has_unbalanced_quotes(
            spark.read.text(path)
        )
    target_schema = StructType.fromDDL(schema)
    # DataFrame libraries write integers as '12.0' when the column contains nulls.
    integer_types = {
        field.name: field.dataType
        for field in target_schema
        if isinstance(field.dataType, IntegralType)
    }
    read_fields = [
        StructField(field.name, StringType()) if field.name in integer_types else field
        for field in target_schema
    ]
    options = {
        "multiLine": multiline,
        "enforceSchema": not check_header,
        "nullValue": _UNUSED_NULL_MARKER,
    }
    df = (
        spark.read.options(**_CSV_OPTIONS, **options)
        .schema(StructType(read_fields))
        .csv(path)
    )
    return df.withColumns(
        {
            name: F.regexp_replace(name, r"\.0+$", "").try_cast(dtype)
            for name, dtype in integer_types.items()
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trip through ``read_csv``."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)


def _has_unbalanced_quotes(lines: DataFrame) -> bool:
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return lines.filter(quote_count % 2 == 1).limit(1).count() > 0
