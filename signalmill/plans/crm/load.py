"""Validate the six CSV extracts and load them into the CRM tables."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from signalmill.operators.execution import (
    map_concurrently,
    materialize,
    create_small_dataframe,
    run_concurrently,
    union_all,
)
from signalmill.operators.joins import dimension_join, lookup_join
from signalmill.plans.crm.tables import (
    CONSTRAINTS,
    Constraints,
    children,
    crm_table_path,
)
from signalmill.session import clone_session
from signalmill.sources.csv import read_csv
from signalmill.sources.store import Store
from signalmill.sources.tables import SCHEMAS

LOADED = "loaded"

_COUNTS_SCHEMA = "table_name string, outcome string, row_count bigint"

# Each task writes two files: loaded and rejected rows. Staying below this writer limit avoids a sort on write.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def quarantine_path(table: str) -> str:
    return f"crm/quarantine/{table}"


def load_extracts(
    store: Store, extracts_dir: str, multiline: bool | None = None
) -> DataFrame:
    """Load ``<table>.csv`` for the six CRM tables and return row counts by table and outcome.

    Rows that violate a constraint are quarantined with their outcome. Parent tables are written before child
    tables are validated, so rejections cascade. Existing keys are skipped, which makes the load idempotent.
    """
    spark = clone_session(store.spark, _CONCURRENT_WRITER_CONF)

    def read_extract(table: str) -> DataFrame:
        return read_csv(spark, f"{extracts_dir}/{table}.csv", SCHEMAS[table], multiline)

    extracts = dict(
        zip(CONSTRAINTS, map_concurrently(spark, read_extract, CONSTRAINTS))
    )

    def load_recursively(table: str, parent_count: int | None = None) -> DataFrame:
        constraints = CONSTRAINTS[table]
        target_path = crm_table_path(table)
        parent_df = (
            store.read(crm_table_path(constraints.parent))
            if constraints.parent
            else None
        )
        existing_df = store.read(target_path) if store.has(target_path) else None
        df = with_load_outcomes(
            extracts[table], constraints, parent_df, existing_df, parent_count
        )
        df = df.withColumn("is_loaded", F.col("outcome") == LOADED)
        observation = Observation()
        df = df.observe(observation, *_outcome_counts(constraints))
        checked_df = materialize(df, store.spark, partition_by=["is_loaded"])
        counts = observation.get
        valid_df = checked_df.filter("is_loaded").drop(
            "is_loaded", "outcome", "row_count"
        )
        rejected_df = checked_df.filter(~F.col("is_loaded")).drop("is_loaded")
        store.append_new(target_path, valid_df, [constraints.key])
        target_count = counts[LOADED] if existing_df is None else None
        _, child_reports = run_concurrently(
            spark,
            lambda: store.append_new(
                quarantine_path(table), rejected_df, [constraints.key, "outcome"]
            ),
            lambda: map_concurrently(
                spark,
                lambda child: load_recursively(child, target_count),
                children(table),
            ),
        )
        report_rows = (
            {"table_name": table, "outcome": name, "row_count": count}
            for name, count in counts.items()
            if count
        )
        return union_all(
            [
                create_small_dataframe(store.spark, report_rows, _COUNTS_SCHEMA),
                *child_reports,
            ]
        )

    return load_recursively("crm_accounts").coalesce(1)


def with_load_outcomes(
    extract_df: DataFrame,
    constraints: Constraints,
    parent_df: DataFrame | None,
    existing_df: DataFrame | None = None,
    parent_count: int | None = None,
) -> DataFrame:
    """Deduplicate the extract and add each row's first matching ``outcome`` and input ``row_count``.

    The outcomes are 'missing', 'invalid', 'orphan', '<unique column>_taken' and 'loaded'. A row's duplicates
    are collapsed into one extra row with the outcome 'repeated'. Empty strings are treated as null.
    Pass ``parent_count``, if known, to avoid counting the parent table.
    """
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name, data_type in extract_df.dtypes
        if data_type == "string"
    }
    df = (
        extract_df.withColumns(empty_to_null)
        .groupBy(*extract_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    violations = [
        F.when(F.isnull(name), "missing")
        for name in (constraints.key, *constraints.required)
    ]
    violations += [
        F.when(~F.col(name).isin(*values), "invalid")
        for name, values in constraints.allowed.items()
    ]
    if constraints.parent:
        foreign_key = CONSTRAINTS[constraints.parent].key
        parent_keys = parent_df.select(foreign_key, F.lit(True).alias("has_parent"))
        df = dimension_join(df, parent_keys, [foreign_key], lookup_count=parent_count)
        violations.append(
            F.when(F.isnotnull(foreign_key) & F.isnull("has_parent"), "orphan")
        )
    df = df.withColumn("outcome", F.coalesce(*violations, F.lit(LOADED)))
    first_occurrence = F.struct("outcome", F.lit(1).cast("bigint").alias("row_count"))
    duplicates = F.struct(
        F.lit("repeated").alias("outcome"), (F.col("copies") - 1).alias("row_count")
    )
    df = df.select(
        *extract_df.columns, F.inline(F.array(first_occurrence, duplicates))
    ).filter(F.col("row_count") > 0)
    return (
        _reject_unique_violations(df, constraints.unique, constraints.key, existing_df)
        if constraints.unique
        else df
    )


def _outcome_counts(constraints: Constraints) -> list[Column]:
    """Return aggregate expressions that count the input rows for each ``with_load_outcomes`` outcome."""
    outcomes = ["repeated", "missing", "invalid", "orphan", LOADED]
    if constraints.unique:
        outcomes.append(f"{constraints.unique}_taken")
    return [
        F.zeroifnull(F.sum(F.when(F.col("outcome") == name, F.col("row_count")))).alias(
            name
        )
        for name in outcomes
    ]


def _reject_unique_violations(
    df: DataFrame, column: str, key: str, existing_df: DataFrame | None
) -> DataFrame:
    """A unique value belongs to the stored row that has it, or else to the smallest id that claims it.

    Null is never taken. It is left out only after the join, because a filter on the claims would reach the scan,
    and the two sides could no longer share one reading of the extract.
    """
    is_valid = F.col("outcome") == LOADED
    candidates = df.filter(is_valid).select(column, key, F.lit(True).alias("is_new"))
    if existing_df is not None:
        candidates = candidates.union(existing_df.select(column, key, F.lit(False)))
    retained_keys = candidates.groupBy(column).agg(
        F.min(F.struct("is_new", key))[key].alias("owner")
    )
    is_conflict = is_valid & F.isnotnull(column) & (F.col("owner") != F.col(key))
    outcome = F.when(is_conflict, f"{column}_taken").otherwise(F.col("outcome"))
    return (
        lookup_join(df, retained_keys, [column], match_nulls=True)
        .withColumn("outcome", outcome)
        .drop("owner")
    )
