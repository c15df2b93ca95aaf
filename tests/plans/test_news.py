from dataclasses import replace
from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from signalmill.models import text
from signalmill.models.catalog import ModelSpec
from signalmill.plans.news import (
    duplicates,
    expected_sql,
    ingest,
    preprocess,
    queries,
    refresh,
    terms,
    topics,
)
from signalmill.sources.store import Store
from signalmill.sources.tables import SCHEMAS
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    parametrize_queries,
    run_reference_sql,
)


@parametrize_queries(
    {
        queries.news_url_categories: expected_sql.URL_CATEGORIES,
        queries.news_validation: expected_sql.VALIDATION,
        queries.news_preview_export: expected_sql.PREVIEWS,
        queries.news_preprocess: expected_sql.PROCESSED_ARTICLES,
        queries.news_vocabulary: expected_sql.VOCABULARY,
        queries.news_tfidf_weights: expected_sql.TERM_WEIGHTS,
        queries.news_article_keywords: expected_sql.KEYWORDS,
        queries.news_term_report: expected_sql.TERM_REPORT,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_reloading_archive_stores_each_url_once(store, csv_dir, data_dir):
    first_run, second_run = (
        ingest.load_archive(store, f"{csv_dir}/news_articles.csv") for _ in range(2)
    )
    assert first_run["stored"] > 0 and second_run == {
        "read": 66,
        "dropped": 66,
        "stored": 0,
    }
    stored_df = store.read(ingest.ARTICLES).select(
        "article_id", "url", "title", "body", "category"
    )
    assert_matches_sql(stored_df, expected_sql.ARCHIVE_ARTICLES, data_dir)


def test_corpus_combines_archive_and_pages_with_overlapping_ids(spark, data_dir):
    corpus = queries.news_corpus_refresh(spark, data_dir)
    columns = ["processed_text", "token_count", "category"]
    archive, pages = (
        corpus.where(f"source = '{name}'").select("source_id", *columns)
        for name in ("archive", "pages")
    )
    assert_rows_equal(
        archive, queries.news_preprocess(spark, data_dir).select("article_id", *columns)
    )
    assert_rows_equal(
        pages, queries.news_page_refresh(spark, data_dir).select("page_id", *columns)
    )
    key_count, url_count, id_count = corpus.agg(
        *map(F.count_distinct, ["article_key", "url", "source_id"])
    ).first()
    assert corpus.count() == key_count == url_count > id_count


class TestPages:
    """Tests for page ingestion, using synthetic pages and URLs."""

    BODY = "Fifty characters make an article, and this is one."

    @pytest.fixture
    def pages(self, spark):
        return lambda *rows: spark.createDataFrame(rows, SCHEMAS["pages"])

    def article(self, title: str) -> str:
        return f'<h1>{title}</h1><time datetime="2025-01-02T03:00+01:00"></time><p>{self.BODY}</p>'

    def test_deduplicates_by_url_then_by_content(self, pages):
        pages_df = pages(
            (1, "http://a.example", f"<h1>Short</h1><p>{self.BODY[1:]}</p>"),
            (2, "http://a.example", self.article("One")),
            (3, "http://a.example", self.article("Two")),
            (4, "http://b.example", self.article("Two")),
            (5, "http://c.example", self.article("One")),
            (6, "http://d.example", self.article(" ")),
            (7, None, self.article("Three")),
        )
        articles_df = ingest.extract_page_articles(pages_df).select(
            "article_id", "content_hash", "published_date"
        )
        hashes = {
            2: sha256(f"One{self.BODY}".encode()),
            4: sha256(f"Two{self.BODY}".encode()),
        }
        assert_rows_equal(
            articles_df,
            [
                (article_id, digest.hexdigest(), datetime(2025, 1, 2, 2))
                for article_id, digest in hashes.items()
            ],
        )

    def test_refresh_is_incremental(self, store, pages, table):
        first_page = (1, "http://velquill.example/Arts/1", self.article("One"))
        ingest.ingest_pages(store, pages(first_page))
        next_batch = pages(
            (2, "http://moved.example", self.article("One")),
            (3, "http://b.example", self.article("Two")),
        )
        reports = [
            refresh.refresh_corpus(store, table("lexicon"), pages=next_batch)
            for _ in range(2)
        ]
        assert [
            (report["pages"]["stored"], report["processed"]) for report in reports
        ] == [(1, 2), (0, 0)]
        reused_id_batch = pages(
            (1, "http://c.example", self.article("Three")),
            (2, "http://b.example", self.article("Four")),
        )
        refresh.refresh_corpus(store, table("lexicon"), pages=reused_id_batch)
        stored_df = preprocess.read_processed_articles(store).select(
            "article_id", "source_id", "title", "category"
        )
        assert_rows_equal(
            stored_df,
            [(1, 1, "One", "arts"), (3, 3, "Two", "other"), (4, 1, "Three", "other")],
        )

    def test_skips_parsing_already_ingested_urls(self, store, pages, monkeypatch):
        pages_df = pages((1, "http://a.example", self.article("One")))
        ingest.ingest_pages(store, pages_df)
        original_parse = ingest.page_article
        monkeypatch.setattr(
            ingest,
            "page_article",
            lambda html: original_parse(F.raise_error(html).cast("string")),
        )
        assert ingest.ingest_pages(store, pages_df) == {
            "read": 1,
            "stored": 0,
            "dropped": 1,
        }

    def test_links_are_resolved_validated_and_flagged(self, pages):
        hrefs = [
            "/a",
            "/a",
            "https://a.example:8/a",
            "/b c",
            "b",
            "mailto:x",
            "http://b.example/?x=1&amp;y",
        ]
        html = "".join(f'<a href="{href}">link</a>' for href in hrefs)
        links = ingest.discover_links(
            pages(
                (1, "https://a.example:8?p=/1", html),
                (2, "https://a.example:8/a", None),
            )
        )
        assert_rows_equal(
            links,
            [(1, "https://a.example:8/a", True), (1, "http://b.example/?x=1&y", False)],
        )


@pytest.fixture(scope="module")
def lexicon(table):
    return table("lexicon")


@pytest.fixture(scope="module")
def processed(spark, learning_dir):
    return queries.news_preprocess(spark, learning_dir)


@pytest.fixture(scope="module")
def trained(spark, processed, lexicon):
    store = Store.temporary(spark)
    store.append(preprocess.PROCESSED, processed)
    options = replace(
        topics.DEFAULT_OPTIONS, models=(topics.NAIVE_BAYES, text.LOGISTIC_REGRESSION)
    )
    return store, topics.train_topic_models(store, lexicon, options)


class TestLearning:
    def test_near_duplicates_match_brute_force_and_are_excluded_from_training(
        self, store, processed, lexicon, learning_dir
    ):
        store.append(preprocess.PROCESSED, processed)
        terms.build_vocabulary(store, lexicon)
        for snapshot_df in (processed.where("article_id < 400"), processed):
            store.replace(preprocess.PROCESSED, snapshot_df)
            flags = duplicates.flag_near_duplicates(store)
        assert len(store.folders(duplicates.DUPLICATE_FLAGS)) == 2
        _, appended_dir = store.folders(duplicates.DUPLICATE_INDEX)
        assert (
            min(
                collect_column(
                    store.spark.read.parquet(appended_dir.path), "article_id"
                )
            )
            >= 400
        )
        earliest_match_columns = (
            "article_id, min(earlier_id), arg_min(similarity, earlier_id)"
        )
        _, expected = run_reference_sql(
            f"SELECT {earliest_match_columns} FROM ({expected_sql.SIMILAR_PAIRS}) GROUP BY 1",
            learning_dir,
        )
        assert expected and flags.count() == processed.count()
        assert_rows_equal(flags.where("is_duplicate").drop("is_duplicate"), expected)
        assert not {row[0] for row in expected} & set(
            collect_column(topics.read_labelled_articles(store), "id")
        )

    def test_training_split_contains_eligible_articles(self, trained, learning_dir):
        sql = f"SELECT article_id AS id, label, class_size FROM ({expected_sql.LABELLED_ARTICLES})"
        assert_matches_sql(
            topics.training_split(trained[0]).select("id", "label", "class_size"),
            sql,
            learning_dir,
        )

    def test_best_model_is_saved(self, trained):
        store, comparison = trained
        best, runner_up = comparison.orderBy("model_rank").collect()
        assert best.f1_weighted > max(runner_up.f1_weighted, 0.55)
        assert best.recall_weighted == pytest.approx(best.accuracy)
        assert (
            store.load_json(text.training_report_path(topics.TASK))["best_model"]
            == best.model_name
        )

    def test_evaluation_report_totals_are_consistent(self, trained):
        store, comparison = trained
        class_metrics = topics.evaluate_topic_model(store)
        report = store.load_json(text.evaluation_report_path(topics.TASK))
        total = comparison.first().train_rows + comparison.first().test_rows
        assert (
            sum(collect_column(class_metrics, "support"))
            == sum(collect_column(class_metrics, "predicted_count"))
            == total
        )
        assert sum(cell["row_count"] for cell in report["confusion_matrix"]) == total
        assert report["errors"][0]["error_rate"] == pytest.approx(
            1 - report["overall"]["accuracy"]
        )
        with pytest.raises(FileNotFoundError, match="Saved vocabulary"):
            topics.evaluate_topic_model(
                store, f"{store.root.path}/none", f"{store.root.path}/none"
            )

    def test_roc_endpoint_true_positives_equal_class_size(self, trained):
        endpoints = (
            topics.topic_curves(trained[0])
            .where("tpr = 1 AND fpr = 1")
            .select("label", "true_positives")
        )
        assert_rows_equal(
            endpoints,
            topics.read_labelled_articles(trained[0]).groupBy("label").count(),
        )

    def test_each_article_is_classified_once_per_model_version(
        self, trained, processed
    ):
        topics.classify_articles(trained[0])
        rows = topics.classify_articles(trained[0]).collect()
        assert len(rows) == processed.count()
        for row in rows:
            assert row.predicted_topic == (
                row.best_topic if row.confidence_score >= 0.5 else "uncertain"
            )

    def test_retrained_random_forest_reclassifies_all_articles(
        self, store, processed, lexicon
    ):
        store.append(preprocess.PROCESSED, processed)

        def train_and_score(num_trees: int) -> list[float]:
            model_spec = ModelSpec("random_forest", {"trees": num_trees, "depth": 4})
            topics.train_topic_models(
                store, lexicon, replace(topics.DEFAULT_OPTIONS, models=[model_spec])
            )
            return collect_column(
                topics.classify_articles(store).orderBy("article_id"),
                "confidence_score",
            )

        initial_scores = train_and_score(1)
        retrained_scores = train_and_score(5)
        assert (
            len(initial_scores) == len(retrained_scores) == processed.count()
            and initial_scores != retrained_scores
        )

    def test_terms_with_positive_coefficients_are_more_frequent_in_topic(self, trained):
        articles = topics.read_labelled_articles(trained[0]).toPandas()
        top_terms = topics.topic_terms(trained[0], count=5).collect()
        assert len(top_terms) == 5 * articles.label.nunique()
        for row in top_terms:
            has_term = articles.text.str.contains(rf"\b{row.term}\b")
            in_topic = articles.label == row.label
            assert (
                row.coefficient < 0
                or has_term[in_topic].mean() > has_term[~in_topic].mean()
            )

    def test_grid_search_selects_lower_smoothing_alpha(self, trained, lexicon):
        search_results = topics.tune_topic_model(
            trained[0], lexicon, grid={"alpha": (2.0, 0.1)}
        )
        assert_rows_equal(
            search_results.select("alpha", "is_best"), [(2.0, False), (0.1, True)]
        )

    def test_class_balancing_and_max_rows_downsample_training_set(self, trained):
        balanced_df = topics.training_split(
            trained[0], replace(topics.DEFAULT_OPTIONS, balance=True)
        )
        assert len(set(collect_column(balanced_df, "class_size"))) == 1
        assert (
            topics.training_split(
                trained[0], replace(topics.DEFAULT_OPTIONS, max_rows=50)
            ).count()
            == 50
        )

    def test_training_fails_when_no_class_meets_min_size(self, trained, lexicon):
        with pytest.raises(ValueError, match="no class has 5000 or more"):
            topics.train_topic_models(
                trained[0],
                lexicon,
                replace(topics.DEFAULT_OPTIONS, min_class_size=5000),
            )
