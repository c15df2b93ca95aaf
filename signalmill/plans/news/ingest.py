"""Ingest archive files and fetched pages into a single article table.

Source IDs are positions in a file, so they collide across sources and files. A stored article keeps its
original ID as ``source_id``. Its ``article_id`` is unique in the store and increases with every load.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.html import page_article, page_links
from signalmill.functions.times import lenient_timestamp
from signalmill.functions.urls import is_valid_url, resolve_href
from signalmill.operators.execution import add_optimizer_barrier, materialize
from signalmill.operators.joins import with_exists_flag
from signalmill.operators.ordering import first_per_group
from signalmill.sources.csv import read_csv
from signalmill.sources.store import Store
from signalmill.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

ARTICLES = "news/articles"

MIN_BODY_LENGTH = 50


def first_tag(tags: Column) -> Column:
    """Extract the first tag from a stringified list of quoted tags, or null if the format does not match."""
    pattern = r"""(?s)\A\[(['"])(.*?)\1"""
    return F.when(tags.rlike(pattern), F.regexp_extract(tags, pattern, 2))


def parse_archive_articles(archive: DataFrame) -> DataFrame:
    """Convert archive records that have a URL and tags to articles, using the first tag as the category."""
    return archive.filter((F.col("url") != "") & (F.col("tags") != "")).select(
        "article_id",
        "url",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("text", F.lit("")).alias("body"),
        first_tag(F.col("tags")).alias("category"),
    )


def deduplicate_by_url(articles: DataFrame) -> DataFrame:
    return first_per_group(articles, ["url"], ["article_id"])


def extract_page_articles(pages: DataFrame) -> DataFrame:
    """Extract articles from pages, deduplicated by URL and content hash. ``page_id`` becomes ``article_id``."""
    fetched = pages.dropna(subset=["url", "html"])
    parsed = add_optimizer_barrier(
        fetched.select("page_id", "url", page_article(F.col("html")).alias("article"))
    )
    parsed = parsed.select("page_id", "url", "article.*")
    articles = parsed.filter(
        (F.col("title") != "") & (F.length("body") >= MIN_BODY_LENGTH)
    ).select(
        F.col("page_id").alias("article_id"),
        "url",
        "title",
        "body",
        F.sha2(F.concat("title", "body"), 256).alias("content_hash"),
        lenient_timestamp(F.col("time")).alias("published_date"),
    )
    return first_per_group(
        deduplicate_by_url(articles), ["content_hash"], ["article_id"]
    )


def discover_links(pages: DataFrame) -> DataFrame:
    """Return each page's distinct valid links, flagging those that have already been fetched."""
    hrefs = pages.dropna(subset=["url", "html"]).select(
        "page_id", "url", page_links(F.col("html")).alias("hrefs")
    )
    resolved_urls = F.array_distinct(
        F.transform("hrefs", lambda href: resolve_href(href, F.col("url")))
    )
    links = hrefs.select("page_id", F.explode(resolved_urls).alias("link")).filter(
        is_valid_url(F.col("link"))
    )
    return with_exists_flag(links, "link", pages.select("url"), "already_fetched")


def load_archive(
    store: Store, csv_path: str, source: str = "archive", multiline: bool | None = None
) -> dict[str, int]:
    """Append articles with new URLs from an archive CSV. Return the read, dropped and stored row counts."""
    archive = read_csv(store.spark, csv_path, SCHEMAS["news_articles"], multiline)
    return ingest_archive(
        store, materialize(archive.drop("authors", "published")), source
    )


def ingest_archive(
    store: Store, archive: DataFrame, source: str = "archive"
) -> dict[str, int]:
    """Append archive records with new URLs. Return the read, dropped and stored row counts."""
    new_articles = store.not_stored(ARTICLES, parse_archive_articles(archive), ["url"])
    return _report_ingest_counts(
        source,
        archive,
        append_articles(store, deduplicate_by_url(new_articles), source),
    )


def ingest_pages(
    store: Store, pages: DataFrame, source: str = "pages"
) -> dict[str, int]:
    """Append articles from pages whose URL and content are both new. Pages with a stored URL are not parsed."""
    parsed = extract_page_articles(store.not_stored(ARTICLES, pages, ["url"]))
    return _report_ingest_counts(
        source,
        pages,
        append_articles(
            store, store.not_stored(ARTICLES, parsed, ["content_hash"]), source
        ),
    )


def article_key(source: str) -> Column:
    """Build a stable key for an incoming article by hashing its source, source ID and URL."""
    return F.md5(
        F.to_json(F.struct(F.lit(source).alias("source"), "article_id", "url"))
    )


def get_max_article_id(store: Store, table: str) -> int | None:
    return (
        store.read(table).agg(F.max("article_id")).first()[0]
        if store.has(table)
        else None
    )


def append_articles(store: Store, articles: DataFrame, source: str) -> DataFrame:
    """Append and return the articles, offsetting their IDs by the minimum needed to exceed all stored IDs."""
    optional_cols = {
        "category": "string",
        "content_hash": "string",
        "published_date": "timestamp_ntz",
    }
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_cols.items()
        if name not in articles.columns
    }
    batch = articles.withColumns(missing)
    id_offset = 0
    if (max_id := get_max_article_id(store, ARTICLES)) is not None:
        batch = materialize(batch)
        id_offset = batch.agg(
            F.greatest(max_id + 1 - F.min("article_id"), F.lit(0))
        ).first()[0]
    with_metadata = batch.select(
        article_key(source).alias("article_key"),
        (F.col("article_id") + id_offset).alias("article_id"),
        F.lit(source).alias("source"),
        F.col("article_id").alias("source_id"),
        *("url", "title", "body", *optional_cols),
        F.current_timestamp().alias("scraped_at"),
    )
    return store.append(ARTICLES, with_metadata)


def _report_ingest_counts(
    source: str, read: DataFrame, stored: DataFrame
) -> dict[str, int]:
    counts = {"read": read.count(), "stored": stored.count()}
    counts["dropped"] = counts["read"] - counts["stored"]
    log.info("Articles from %s: %s", source, counts)
    return counts
