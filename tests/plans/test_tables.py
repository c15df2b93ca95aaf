import pytest

from signalmill.plans import tables
from tests.compare import assert_rows_equal

PLANS_TABLE = "shop/plans"


@pytest.fixture(autouse=True)
def plans(spark, store):
    store.append(
        PLANS_TABLE,
        spark.createDataFrame(
            [("basic", 1, 10), ("pro", 2, 30)], "name string, id int, fee int"
        ),
    )


def test_filters_counts_and_queries_rows(store):
    assert_rows_equal(
        tables.find_rows(store, PLANS_TABLE, "fee > 10", ["name"]), [("pro",)]
    )
    assert (
        tables.find_rows(store, PLANS_TABLE, limit=1).count()
        == tables.count_rows(store, PLANS_TABLE, "id = 2")
        == 1
    )
    assert_rows_equal(
        tables.run_sql(
            store,
            "SELECT id FROM {plans} WHERE name = :name",
            [PLANS_TABLE],
            {"name": "pro"},
        ),
        [(2,)],
    )


def test_update_modifies_only_matching_rows_and_specified_columns(spark, store):
    changes_df = spark.createDataFrame([(2, None), (3, 99)], "id int, fee bigint")
    updated_df = tables.update_rows(store, PLANS_TABLE, changes_df, ["id"])
    assert_rows_equal(updated_df, [("basic", 1, 10), ("pro", 2, None)])
    assert dict(updated_df.dtypes)["fee"] == "int"
    with pytest.raises(ValueError, match="more than once"):
        tables.update_rows(store, PLANS_TABLE, changes_df.union(changes_df), ["id"])
