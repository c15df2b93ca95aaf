import pytest

from signalmill.llm import expected_sql, queries
from signalmill.llm.digest_index import DigestIndex
from signalmill.sources.location import Location
from tests.compare import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.llm.corpus import LONG_TEXT, create_documents_df

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def open_index(spark, tmp_path):
    return lambda buckets=3: DigestIndex(
        spark, str(tmp_path / "it's an index"), buckets
    )


def test_deduplication_keeps_longest_text_then_lowest_id(
    spark, open_index, as_if_large
):
    cases = [
        ((1, "a b"), (3, 4, False)),
        ((4, "a\t\nb"), (3, 4, False)),
        ((3, " ab\x0b"), (3, 4, True)),
        ((None, "a  b"), (3, 4, False)),
        ((5, "a\u00a0b"), (5, 1, True)),
        ((6, "A b"), (6, 1, True)),
        ((7, None), (9, 3, False)),
        ((8, ""), (9, 3, False)),
        ((9, "\r"), (9, 3, True)),
        ((10, "twice"), (10, 2, True)),
        ((10, "twice"), (10, 2, False)),
        ((None, "no id"), (None, 1, True)),
        ((11, LONG_TEXT + "x"), (11, 1, True)),
        ((12, LONG_TEXT + "y"), (12, 1, True)),
    ]
    decisions = open_index().deduplicate(
        create_documents_df(spark, [row for row, _ in cases]), "first"
    )
    assert_rows_equal(
        decisions.select(DECISION_COLUMNS),
        [(row[0], *decision) for row, decision in cases],
    )


def test_deduplication_across_batches_is_incremental_and_idempotent(
    spark, open_index, no_docs
):
    first_batch = create_documents_df(spark, [(1, "old"), (2, "also old")])
    second_batch = create_documents_df(
        spark, [(0, "o l d"), (2, "also old"), (3, "new"), (4, "new")]
    )
    expected = [(0, 1, 1, False), (2, 2, 1, False), (3, 3, 2, True), (4, 3, 2, False)]
    assert open_index().deduplicate(no_docs, "nothing").collect() == []
    with open_index() as index:
        index.deduplicate(first_batch, "first")

    reopened = open_index(buckets=7)
    assert reopened.buckets == 3
    assert_rows_equal(
        reopened.deduplicate(second_batch, "second").select(DECISION_COLUMNS), expected
    )
    assert_rows_equal(
        reopened.deduplicate(second_batch, "second").select(DECISION_COLUMNS), expected
    )
    assert_rows_equal(
        reopened.entries().drop("digest"), [(1, "first"), (2, "first"), (3, "second")]
    )


def test_uncommitted_append_is_ignored(spark, open_index, monkeypatch):
    index = open_index()
    original_write_text = Location.write_text

    def fail_on_commit_marker(location, text):
        if location.name == "_COMPLETE":
            raise InterruptedError
        original_write_text(location, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_text", fail_on_commit_marker)
        index.deduplicate(create_documents_df(spark, [(1, "text")]), "stopped")
    assert_rows_equal(
        index.deduplicate(create_documents_df(spark, [(2, "text")]), "next").select(
            DECISION_COLUMNS
        ),
        [(2, 2, 1, True)],
    )


def test_anti_join_uses_sort_merge_without_shuffling_index(
    spark, open_index, as_if_large
):
    index = open_index()
    index.deduplicate(
        spark.range(50).selectExpr("id AS doc_id", "string(id) AS text"), "first"
    )
    unseen = index.unseen(
        spark.range(60).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    )
    plan = get_executed_plan(unseen)
    assert unseen.count() == 10
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_exact_duplicates_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        expected_sql.EXACT_DUPLICATES,
        data_dir,
    )
