"""Clean, tokenize and lemmatize articles."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.text import clean_text, extract_alpha_tokens, strip_markup
from signalmill.operators.execution import add_optimizer_barrier, repartition_small_scan
from signalmill.operators.lexicon import lemmatize_tokens
from signalmill.plans.news.categories import parse_url_category
from signalmill.plans.news.ingest import ARTICLES, get_max_article_id
from signalmill.sources.store import Store

log = logging.getLogger(__name__)

PROCESSED = "news/processed"

TOKEN_LENGTHS = (3, 20)
LANGUAGE = "en"


def preprocess_articles(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Clean the title and body and lemmatize them into ``processed_text``. Malformed text never raises an error."""
    title, body = (
        strip_markup(F.coalesce(column, F.lit(""))) for column in ("title", "body")
    )
    cleaned = articles.select(
        "article_id",
        clean_text(title, keep_punctuation=True).alias("cleaned_title"),
        clean_text(body, keep_numbers=False).alias("cleaned_body"),
        F.coalesce(
            F.nullif("category", F.lit("")), parse_url_category(F.col("url"))
        ).alias("category"),
    )
    tokens = extract_alpha_tokens(
        F.concat_ws(" ", "cleaned_title", "cleaned_body"), *TOKEN_LENGTHS
    )
    tokenized = add_optimizer_barrier(cleaned).withColumn("tokens", tokens)
    return lemmatize_tokens(tokenized, "article_id", lexicon, "stop_news").select(
        "article_id",
        "cleaned_title",
        "cleaned_body",
        "processed_text",
        "token_count",
        "category",
        F.lit(LANGUAGE).alias("language"),
    )


def process_new_articles(store: Store, lexicon: DataFrame) -> int:
    """Preprocess the stored articles that have not been processed yet and return their count.

    IDs increase with every load, so a high-water mark finds new articles without a join and skips older files.
    """
    pending = store.read(ARTICLES)
    if (max_id := get_max_article_id(store, PROCESSED)) is not None:
        pending = pending.filter(F.col("article_id") > max_id)
    processed_count = store.append(
        PROCESSED, preprocess_articles(repartition_small_scan(pending), lexicon)
    ).count()
    log.info("Processed %d articles", processed_count)
    return processed_count


def read_processed_articles(store: Store) -> DataFrame:
    """Read the processed articles joined with their URLs, sources and original text."""
    return store.read(PROCESSED).join(
        store.read(ARTICLES).drop("category"), "article_id"
    )
