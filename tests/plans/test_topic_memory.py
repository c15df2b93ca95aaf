import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalmill.functions.batches import in_slices
from signalmill.operators import lexicon, tfidf
from signalmill.plans.news import queries
from signalmill.session import clone_session

NUM_ARTICLES = 200


@pytest.fixture
def long_articles(spark, tmp_path, monkeypatch):
    """Return a session with Spark's default batch size and a path to synthetic articles too large for one UDF batch."""

    def with_batch_size_check(func):
        def wrapper(values: pa.Array) -> pa.Array:
            if values.nbytes > 5e6:
                raise MemoryError(f"A batch of {values.nbytes} bytes")
            return in_slices(func)(values)

        return wrapper

    for module in (lexicon, tfidf):
        monkeypatch.setattr(module, "in_slices", with_batch_size_check)
    articles = [
        {
            "article_id": i,
            "url": f"https://example.com/{i}",
            "text": f"{tag} " * 2000,
            "tags": f"['{tag}']",
        }
        for i, tag in enumerate(
            ["telecommunications", "environmentalism"] * (NUM_ARTICLES // 2)
        )
    ]
    words = [{"word": "the", "lemma": "the", "stop_news": True, "stop_tfidf": True}]
    for table_name, records in {"news_articles": articles, "lexicon": words}.items():
        pq.write_table(
            pa.Table.from_pylist(records), tmp_path / f"{table_name}.parquet"
        )
    spark_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
        "spark.sql.shuffle.partitions": "1",
    }
    return clone_session(spark, spark_conf), str(tmp_path)


def test_grid_search_processes_long_articles_in_small_batches(long_articles):
    results = queries.topic_grid_search(*long_articles).collect()
    assert [(row.train_rows, row.mean_score) for row in results] == [(160, 1.0)] * 4


def test_evaluation_processes_long_articles_in_small_batches(long_articles):
    report = queries.topic_model_evaluation(*long_articles).collect()
    assert [(row.support, row.true_positives) for row in report] == [(100, 100)] * 2
