"""Incrementally refresh the job-market tables from batches of posting snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize, run_concurrently, union_all
from signalmill.plans.hiring import demand, postings, skills
from signalmill.sources.store import Store

# Path and control total expression for each table, used to reconcile a load.
CONTROL_TOTALS = {
    "postings": (postings.POSTINGS, "count_if(is_active)"),
    "companies": (postings.COMPANIES, "sum(sighting_count)"),
    "posting_skills": (skills.POSTING_SKILLS, "sum(frequency_mentioned)"),
    "tags": (postings.TAGS, f"count_if(tag_value != '{postings.UNKNOWN}')"),
    "trends": (demand.TRENDS, "sum(job_count)"),
}


def refresh_job_market(
    store: Store, sightings: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Update postings, companies, skills, tags and trends from one batch and return their control totals.

    Batches may overlap, arrive late or be replayed. A partially processed batch can safely be rerun.
    """
    run_concurrently(
        store.spark,
        lambda: postings.merge_sightings(store, sightings),
        lambda: postings.update_companies(store, sightings),
    )
    run_concurrently(
        store.spark,
        lambda: skills.extract_new_skills(store, taxonomy),
        lambda: postings.tag_postings(store),
    )
    demand.update_trends(store)
    return materialize(control_totals(store))


def control_totals(store: Store) -> DataFrame:
    """Return the row count and control total for each stored table."""
    return union_all(
        store.read(table).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.expr(total_expr)).alias("control_total"),
        )
        for name, (table, total_expr) in CONTROL_TOTALS.items()
    )
