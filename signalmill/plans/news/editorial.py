"""Validation checks and display fields for raw archive records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions import display
from signalmill.functions.text import is_blank
from signalmill.functions.times import strict_date
from signalmill.functions.urls import is_valid_url

MIN_ARTICLE_LENGTH = 100
MAX_ARTICLE_LENGTH = 50_000


def validate_articles(archive: DataFrame, default_date: date) -> DataFrame:
    """Validate each record's URL, title, text length and date. Unparseable dates fall back to ``default_date``."""
    published_date = strict_date(F.substring("published", 1, 10))
    checks = {
        "url_valid": is_valid_url(F.col("url")),
        "title_valid": ~is_blank(F.col("title")),
        "length_valid": F.zeroifnull(F.length("text")).between(
            MIN_ARTICLE_LENGTH, MAX_ARTICLE_LENGTH
        ),
        "date_valid": published_date.isNotNull(),
    }
    return archive.withColumns(checks).select(
        "article_id",
        *checks,
        F.least(*checks).alias("is_valid"),
        F.coalesce(published_date, F.lit(default_date)).alias("published_date"),
    )


def export_previews(archive: DataFrame) -> DataFrame:
    """Return the headline, preview, display time and file name used to export each article."""
    title, text = (F.coalesce(column, F.lit("")) for column in ("title", "text"))
    return archive.select(
        "article_id",
        display.without_numbering(title).alias("headline"),
        display.preview(text).alias("preview"),
        display.display_time(F.col("published")).alias("published_text"),
        display.safe_file_name(title, ".txt").alias("file_name"),
    )
