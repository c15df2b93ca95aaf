"""Flag articles that are near-duplicates of an earlier article."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.near_duplicates import (
    band_shape,
    build_bucket_index,
    find_earliest_matches,
)
from signalmill.plans.news.preprocess import PROCESSED
from signalmill.plans.news.terms import VOCABULARY, load_vocabulary
from signalmill.sources.store import Store

DUPLICATE_FLAGS = "news/duplicate_flags"
DUPLICATE_INDEX = "news/duplicate_index"

SIMILARITY_THRESHOLD = 0.85


def flag_near_duplicates(
    store: Store, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Store each processed article's duplicate flag, earliest match and similarity score.

    Flags are kept in a separate narrow table, so flagging never rewrites the article text. As long as the
    vocabulary and threshold are unchanged, only new articles are checked, against a stored index. The index
    is then rebuilt only when the corpus has grown enough to need longer bucket keys.
    """
    config = {"vocabulary": store.latest(VOCABULARY).name, "threshold": threshold}
    articles = store.read(PROCESSED)
    shape = band_shape(articles.count(), threshold)

    def build_index(pending: DataFrame, _: int | None) -> DataFrame:
        documents = pending.select(
            "article_id", load_vocabulary(store).vector("processed_text")
        )
        return build_bucket_index(
            documents.toDF("id", "features"), shape
        ).withColumnRenamed("id", "article_id")

    index = _update_derived_table(
        store,
        DUPLICATE_INDEX,
        articles,
        {**config, "terms_per_key": shape[0]},
        build_index,
    )

    def build_flags(pending: DataFrame, last_checked_id: int | None) -> DataFrame:
        matches = find_earliest_matches(
            index.withColumnRenamed("article_id", "id"), threshold, last_checked_id
        )
        return pending.join(
            matches.toDF("article_id", "duplicate_of", "similarity"),
            "article_id",
            "left",
        ).select(
            "article_id",
            F.isnotnull("duplicate_of").alias("is_duplicate"),
            "duplicate_of",
            "similarity",
        )

    return _update_derived_table(store, DUPLICATE_FLAGS, articles, config, build_flags)


def read_flagged_articles(store: Store) -> DataFrame:
    """Read the processed articles with ``is_duplicate`` and ``duplicate_of``. Unchecked articles count as unique."""
    articles = store.read(PROCESSED)
    if store.has(DUPLICATE_FLAGS):
        duplicates = (
            store.read(DUPLICATE_FLAGS)
            .filter("is_duplicate")
            .select("article_id", "duplicate_of")
        )
        articles = articles.join(duplicates, "article_id", "left")
    else:
        articles = articles.withColumn("duplicate_of", F.lit(None).cast("bigint"))
    return articles.withColumn("is_duplicate", F.isnotnull("duplicate_of"))


def _update_derived_table(
    store: Store,
    table: str,
    articles: DataFrame,
    config: dict,
    transform: Callable[[DataFrame, int | None], DataFrame],
) -> DataFrame:
    """Incrementally update a table derived from articles, or rebuild it if ``config`` has changed.

    ``transform`` receives the articles above the table's high-water mark (its maximum ``article_id``) and the
    mark itself, which is None on a full rebuild.
    """
    max_id = None
    if store.has(table):
        same_config = F.struct(*config) == F.struct(
            *(F.lit(value).alias(column) for column, value in config.items())
        )
        max_id = (
            store.read(table).filter(same_config).agg(F.max("article_id")).first()[0]
        )
    pending = (
        articles if max_id is None else articles.filter(F.col("article_id") > max_id)
    )
    write = store.replace if max_id is None else store.append
    write(
        table,
        transform(pending, max_id).withColumns(
            {column: F.lit(value) for column, value in config.items()}
        ),
    )
    return store.read(table).drop(*config)
