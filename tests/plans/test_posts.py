import pytest
from pyspark.sql import functions as F

from signalmill.models import text
from signalmill.plans.posts import expected_sql, ingest, queries, sentiment
from signalmill.sources.tables import read_table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    parametrize_queries,
)


@parametrize_queries(
    {
        queries.tweet_class_distribution: expected_sql.SENTIMENT_DISTRIBUTION,
        queries.tweet_preprocess: expected_sql.PROCESSED_POSTS,
        queries.tweet_tfidf_transform: expected_sql.UNLABELLED_WEIGHTS,
        queries.sentiment_naive_bayes: expected_sql.NAIVE_BAYES_PROBABILITIES,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_loading_and_processing_are_idempotent(store, csv_dir, data_dir, table):
    reports = []
    for _ in range(2):
        counts = ingest.load_posts(store, f"{csv_dir}/tweets.csv")
        reports.append(ingest.process_new_posts(store, table("lexicon")))
    stored_df = store.read(ingest.POSTS)
    assert_matches_sql(
        stored_df.drop("source", "loaded_at", "metadata"),
        expected_sql.UNIQUE_POSTS,
        data_dir,
    )
    assert_matches_sql(counts, expected_sql.SENTIMENT_DISTRIBUTION, data_dir)
    assert reports == [
        {"processed": stored_df.count(), "failed": 0},
        {"processed": 0, "failed": 0},
    ]


def test_balanced_sample_has_equal_class_sizes_and_sequential_row_numbers(
    spark, data_dir
):
    class_sizes = dict(
        queries.tweet_class_distribution(spark, data_dir)
        .select("sentiment", "tweet_count")
        .collect()
    )
    sample = (
        queries.tweet_balanced_sample(spark, data_dir)
        .orderBy("sentiment", "tweet_id")
        .collect()
    )
    row_numbers = range(1, min(class_sizes.values()) + 1)
    assert [row[:3] for row in sample] == [
        (label, n, class_sizes[label])
        for label in sorted(class_sizes)
        for n in row_numbers
    ]


def test_svm_predicts_class_with_largest_margin(spark, data_dir, table):
    scores = (
        queries.sentiment_svm_probabilities(spark, data_dir)
        .groupBy("tweet_id")
        .agg(
            F.round(F.sum("probability"), 9).alias("total"),
            F.count_if("is_predicted").alias("predictions"),
            F.max_by("is_predicted", "margin").alias("greatest_is_predicted"),
            F.max_by("label", "margin").alias("label"),
        )
    )
    assert_rows_equal(
        scores.select("total", "predictions", "greatest_is_predicted").distinct(),
        [(1.0, 1, True)],
    )
    accuracy = F.avg((F.col("label") == F.col("sentiment")).cast("int"))
    assert collect_column(scores.join(table("tweets"), "tweet_id"), accuracy)[0] > 0.65


def test_training_saves_report_and_model_scores_valid_texts(
    spark, store, learning_dir, table
):
    lexicon = table("lexicon")
    ingest.append_new_posts(store, read_table(spark, learning_dir, "tweets"))
    ingest.process_new_posts(store, lexicon)

    (result,) = sentiment.train_sentiment_models(store, lexicon).collect()

    assert result.class_names == ["Irrelevant", "Negative", "Neutral", "Positive"]
    assert min(result.f1_weighted, result.cv_f1_mean) > 0.6
    assert (
        store.load_json(text.evaluation_report_path(sentiment.TASK_NAME))["overall"][
            "accuracy"
        ]
        == result.accuracy
    )
    scored_df = sentiment.score_posts(
        store, table("tweets").filter("tweet_id < 0"), lexicon
    )
    outcomes_df = scored_df.select(
        "tweet_id",
        "reject_reason",
        F.isnotnull("label"),
        F.col("confidence").between(0.25, 1),
    )
    reject_reasons = {-4: "empty", -5: "empty", -6: "too_long", -7: "empty"}
    expected = [
        (
            (n, reject_reasons[n], False, None)
            if n in reject_reasons
            else (n, None, True, True)
        )
        for n in range(-7, 0)
    ]
    assert_rows_equal(outcomes_df, expected)
    with pytest.raises(FileNotFoundError, match="models/svm"):
        sentiment.score_posts(store, table("tweets"), lexicon, "svm")
