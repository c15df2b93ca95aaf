from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from signalmill.operators.execution import create_small_dataframe
from signalmill.operators.lexicon import MAX_BROADCAST_WORDS
from signalmill.plans.hiring import expected_sql as hiring_sql
from signalmill.plans.news import expected_sql as news_sql
from signalmill.plans.news.preprocess import PROCESSED
from signalmill.plans.posts import expected_sql as posts_sql
from signalmill.plans.posts import ingest as posts
from signalmill.plans.posts import sentiment
from signalmill.plans.posts.queries import store_with_sentiment_model
from signalmill.sources.store import Store
from signalmill.sources.tables import SCHEMAS
from signalmill.streaming import expected_sql, hiring, texts, usage
from signalmill.streaming.inbox import Inbox
from tests.compare import assert_matches_sql, assert_rows_equal, run_reference_sql
from tests.odd_rows import NOW, days_ago


@pytest.fixture
def with_restart(table, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, inject a failure right after the second write, then restart the query."""

    def run(table_name: str, job) -> DataFrame:
        table(table_name).repartition(3).write.parquet(str(tmp_path / "inbox"))
        inbox = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
        original_write = Store._write
        writes = []

        def fail_after_second_write(*args, **kwargs):
            writes.append(original_write(*args, **kwargs))
            if len(writes) == 2:
                raise ConnectionError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(Store, "_write", fail_after_second_write)
            job(inbox)
        return job(inbox)

    return run


def test_stream_posts_deduplicates_by_content_hash(store, with_restart, data_dir):
    stored = with_restart("tweets", lambda inbox: texts.stream_posts(store, inbox))
    assert_matches_sql(
        stored.select("content_hash"),
        f"SELECT content_hash FROM ({posts_sql.UNIQUE_POSTS})",
        data_dir,
    )
    columns, candidate_rows = run_reference_sql(posts_sql.HASHED_POSTS, data_dir)
    assert set(map(tuple, stored.select(columns).collect())) <= set(candidate_rows)


def test_articles_are_processed_exactly_once(store, with_restart, table, data_dir):
    articles = with_restart(
        "news_articles",
        lambda inbox: texts.stream_articles(store, inbox, table("lexicon")),
    )
    archive_lines = articles.withColumn("article_id", articles.source_id).select(
        store.read(PROCESSED).columns
    )
    assert_matches_sql(archive_lines, news_sql.PROCESSED_ARCHIVE_LINES, data_dir)


def test_streamed_posts_are_deduplicated_against_existing_posts_and_visible_to_batch_jobs(
    store, table, tmp_path
):
    tweets = table("tweets")
    initial_count = posts.append_new_posts(
        store, tweets.filter("tweet_id < 120")
    ).count()
    posts.process_new_posts(store, table("lexicon"))
    tweets.filter("tweet_id >= 80").write.parquet(str(tmp_path / "in"))
    total_count = texts.stream_posts(store, Inbox(str(tmp_path / "in"))).count()
    assert total_count == posts.deduplicate_posts(tweets).count() > initial_count
    assert (
        posts.process_new_posts(store, table("lexicon"))["processed"]
        == total_count - initial_count
    )


def test_stream_articles_handles_lexicon_too_large_to_broadcast(
    spark, store, table, tmp_path, data_dir
):
    filler_words = spark.range(MAX_BROADCAST_WORDS + 1).selectExpr(
        "string(id) AS word", "'unused' AS lemma"
    )
    lexicon = table("lexicon").unionByName(filler_words, allowMissingColumns=True)
    table("news_articles").write.parquet(str(tmp_path / "in"))
    articles = texts.stream_articles(store, Inbox(str(tmp_path / "in")), lexicon)
    sql = f"SELECT article_id AS source_id, processed_text FROM ({news_sql.PROCESSED_ARCHIVE_LINES})"
    assert_matches_sql(articles.select("source_id", "processed_text"), sql, data_dir)


def test_late_and_duplicate_events_are_counted_once(store, with_restart, data_dir):
    windows = with_restart(
        "usage_events", lambda inbox: usage.stream_usage(store, inbox, NOW)
    )
    assert_matches_sql(windows, expected_sql.USAGE_WINDOWS_SQL, data_dir)
    with pytest.raises(ValueError, match="midnight"):
        usage.compute_usage_windows(
            store.read(usage.DAILY_USAGE), datetime(2026, 1, 1, 12)
        )


@pytest.mark.parametrize(("max_lateness", "counted"), [(None, 4), ("10 days", 3)])
def test_late_events_are_dropped_only_with_watermark(
    spark, store, tmp_path, caplog, max_lateness, counted
):
    for ages in ([0], [1], [5, 20]):
        events = (
            {"event_id": str(age), "customer_id": "c", "event_time": days_ago(age)}
            for age in ages
        )
        create_small_dataframe(spark, events, SCHEMAS["usage_events"]).coalesce(
            1
        ).write.parquet(str(tmp_path / "in"), "append")
    windows = usage.stream_usage(
        store, Inbox(str(tmp_path / "in"), files_per_batch=1), NOW, max_lateness
    )
    assert windows.first().usage_count_30d == counted
    assert ("ignored 1 rows" in caplog.text) == bool(max_lateness)


def test_stream_postings_keeps_latest_record_across_batches(
    store, with_restart, data_dir
):
    postings = with_restart(
        "job_postings", lambda inbox: hiring.stream_postings(store, inbox)
    )
    assert_matches_sql(
        postings.drop("posting_key"), hiring_sql.CURRENT_POSTINGS, data_dir
    )


def test_postings_are_counted_once_per_skill_and_week(
    store, with_restart, table, data_dir
):
    taxonomy = table("skill_taxonomy")
    counts = with_restart(
        "job_postings", lambda inbox: hiring.stream_skill_counts(store, inbox, taxonomy)
    )
    assert_matches_sql(counts, hiring_sql.WEEKLY_SKILL_COUNTS, data_dir)


def test_streamed_scores_equal_batch_scores(spark, with_restart, table, data_dir):
    store = store_with_sentiment_model(spark, data_dir)
    scores = with_restart(
        "tweets",
        lambda inbox: texts.stream_sentiment(
            store, inbox, table("lexicon"), threshold=0.4
        ),
    )
    batch_scores = sentiment.score_posts(
        store, table("tweets"), table("lexicon")
    ).filter("reject_reason IS NULL")
    threshold_expr = "if(confidence >= 0.4, label, 'uncertain')"
    assert_rows_equal(
        scores.drop("topic"),
        batch_scores.selectExpr("tweet_id", "label", threshold_expr, "confidence"),
    )
