from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize
from signalmill.session import get_shared_dir
from signalmill.sources import store as store_module
from tests.compare import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "key int, value string")


def test_append_new_skips_existing_keys_including_nulls(store, rows):
    store.append_new("table", rows((1, "a"), (None, "b")), ["key"])
    inserted_df = store.append_new(
        "table", rows((1, "changed"), (None, "changed"), (2, "c")), ["key"]
    )
    assert_rows_equal(inserted_df, [(2, "c")])
    assert_rows_equal(store.read("table"), [(1, "a"), (None, "b"), (2, "c")])


def test_replace_can_read_from_target_table(store, rows):
    original_df = store.replace("table", rows((1, "a"), (2, "b")))
    store.replace("table", store.read("table").filter("key = 2"))
    assert_rows_equal(store.read("table"), [(2, "b")])
    assert original_df.count() == 2


def test_upserts_are_applied_in_order_and_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 3)
    expected = {}
    for batch in (
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {3: "d"},
        {1: "e"},
        {3: "f", 4: "g"},
    ):
        store.upsert("table", rows(*batch.items()), ["key"])
        expected |= batch
        assert_rows_equal(store.read("table"), expected.items())
    assert len(store.folders("table")) == 2
    with pytest.raises(ValueError, match="only upserts on key"):
        store.append("table", rows((1, "would repeat the key")))


def test_upsert_replaces_all_rows_per_key_and_deletes_cleared_keys(store, rows):
    store.upsert(
        "table",
        rows((1, "a"), (1, "b"), (2, "c"), (3, "d")),
        ["key"],
        cleared=rows((4, None)),
    )
    store.upsert(
        "table", rows((1, "e"), (1, "f")), ["key"], cleared=rows((1, None), (2, None))
    )
    assert_rows_equal(store.read("table"), [(1, "e"), (1, "f"), (3, "d")])


def test_small_upserts_keep_directory_count_bounded_without_rewriting_base_data(
    spark, store
):
    store.upsert(
        "table",
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value"),
        ["key"],
    )
    (base_dir,) = store.folders("table")
    for batch_id in range(30):
        updates_df = spark.sql(f"SELECT {batch_id % 20} AS key, '{batch_id}' AS value")
        store.upsert(
            "table",
            updates_df,
            ["key"],
            cleared=spark.sql(f"SELECT {100 + batch_id} AS key"),
        )
        assert len(store.folders("table")) <= store_module.MAX_PENDING_UPSERTS
    assert store.folders("table")[0].path == base_dir.path
    assert (
        len((store.root / "table").glob("*"))
        <= store_module.MAX_PENDING_UPSERTS + store_module.KEPT_STATES + 1
    )
    assert_rows_equal(
        store.read("table").filter("key < 20"),
        [(i % 20, str(i)) for i in range(10, 30)],
    )
    assert store.read("table").count() == 20_000 - 30


def test_cleanup_removes_only_directories_written_by_current_run(
    spark, store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "KEPT_STATES", 1)
    store.replace("table", rows((0, "earlier run")))
    next_run_store = store_module.Store(spark, store.root.path)
    for key in range(3):
        next_run_store.replace("table", rows((key, "later run")))
    assert [int(name.split("-")[0]) for name in (store.root / "table").glob("*")] == [
        1,
        3,
        4,
    ]


def test_interrupted_write_preserves_previous_version(store, rows):
    store.replace("table", rows((1, "a")))
    with pytest.raises(KeyboardInterrupt), store.publish("table") as output_dir:
        rows((9, "half written")).write.parquet(output_dir.path)
        raise KeyboardInterrupt
    assert_rows_equal(store.read("table"), [(1, "a")])
    store.append("table", rows((2, "b")))
    assert_rows_equal(store.read("table"), [(1, "a"), (2, "b")])


def test_failed_first_write_does_not_create_table(store, rows):
    with pytest.raises(Exception, match="broken row"):
        store.append(
            "table",
            rows((1, "a")).withColumn(
                "value", F.raise_error("broken row").cast("string")
            ),
        )
    with pytest.raises(FileNotFoundError, match="'table' is not in the store"):
        store.read("table")


def test_append_batch_is_idempotent_on_replay(store, rows):
    for batch_id in (0, 1, 1):
        store.append_batch("table", rows((batch_id, "a")), batch_id)
    store.compact("table")
    store.append_batch("table", rows((1, "a")), 1)
    assert_rows_equal(store.read("table"), [(0, "a"), (1, "a")])


def test_append_rejects_schema_mismatch(store, rows):
    store.append("table", rows((1, "a")))
    with pytest.raises(ValueError, match="columns"):
        store.append("table", rows((2, "b")).withColumnRenamed("value", "other"))


def test_load_json_returns_latest_version(store):
    store.save_json("reports/one", {"run": 1})
    store.save_json("reports/one", {"run": 2})
    assert store.load_json("reports/one") == {"run": 2}
    assert store.names("reports") == ["one"]


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))
