"""Common operations on stored tables: filter, count, query and update rows."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.sources.store import Store

Parameters = Mapping[str, Any]


def find_rows(
    store: Store,
    table: str,
    where: str = "true",
    columns: Sequence[str] = ("*",),
    limit: int | None = None,
) -> DataFrame:
    """Select the given columns from rows that match a SQL predicate."""
    filtered = store.read(table).filter(where).select(*columns)
    return filtered if limit is None else filtered.limit(limit)


def count_rows(store: Store, table: str, where: str = "true") -> int:
    """Count the rows that match a SQL predicate."""
    return find_rows(store, table, where).count()


def run_sql(
    store: Store,
    query: str,
    tables: Sequence[str],
    parameters: Parameters | None = None,
) -> DataFrame:
    """Run a SQL query in which {labels} refers to a listed table such as churn/labels and :name binds a parameter."""
    tables_by_alias = {table.rpartition("/")[2]: store.read(table) for table in tables}
    if len(tables_by_alias) < len(set(tables)):
        raise ValueError("The last parts of the table names must differ")
    return store.spark.sql(query, args=dict(parameters or {}), **tables_by_alias)


def update_rows(
    store: Store, table: str, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update stored rows that match on ``key`` with the values in ``changes``, including nulls."""
    target = store.read(table)
    columns = [column for column in changes.columns if column not in key]
    if unknown_columns := set(columns) - set(target.columns):
        raise ValueError(
            f"'{table}' has no column {', '.join(sorted(unknown_columns))}"
        )
    if not changes.groupBy(*key).count().filter("count > 1").isEmpty():
        raise ValueError("The changes name a key more than once")
    joined = target.join(
        changes.select(*key, F.struct(*columns).alias("_new")), list(key), "left"
    )
    column_types = dict(target.dtypes)
    update_exprs = {
        name: F.nvl2("_new", F.col("_new")[name].cast(column_types[name]), name)
        for name in columns
    }
    return store.replace(
        table, joined.withColumns(update_exprs).select(*target.columns)
    )


def compact_table(store: Store, table: str) -> None:
    """Compact a table's accumulated small writes into a single version."""
    store.compact(table)
