from datetime import date, datetime

from pyspark.sql import functions as F

from signalmill.operators.execution import create_small_dataframe
from signalmill.plans.hiring import (
    demand,
    expected_sql,
    postings,
    queries,
    refresh,
    skills,
)
from signalmill.sources.tables import SCHEMAS
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    run_reference_sql,
)


@parametrize_queries(
    {
        queries.posting_upsert: expected_sql.CURRENT_POSTINGS,
        queries.company_directory: expected_sql.COMPANIES,
        queries.posting_tags: expected_sql.TAGS,
        queries.scrape_run_audit: expected_sql.RUN_AUDIT,
        queries.skill_category_paths: expected_sql.TAXONOMY_PATHS,
        queries.skill_trends: expected_sql.SKILL_TRENDS,
        queries.skill_category_demand: expected_sql.CATEGORY_DEMAND,
        queries.skill_cooccurrence: expected_sql.RELATED_SKILLS,
        queries.skill_hiring_profile: expected_sql.HIRING_PROFILE,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_extracted_skills_match_reference_sql_and_snippets_match_description(
    spark, data_dir, table
):
    skills_df = queries.skill_extraction(spark, data_dir)
    assert_matches_sql(
        skills_df.drop("context_snippet"), expected_sql.POSTING_SKILLS, data_dir
    )
    joined_df = skills_df.join(table("job_postings"), "sighting_id")
    assert joined_df.filter(
        ~F.col("description").contains(F.col("context_snippet"))
    ).isEmpty()


def test_skills_match_whole_names_independently(table):
    posting = postings.get_current_postings(
        table("job_postings").filter("sighting_id = -1")
    )
    skills_df = skills.posting_skills(posting, table("skill_taxonomy"))
    assert_rows_equal(
        skills_df.select("skill_name", "frequency_mentioned"),
        [("Zed", 8), ("Zed++", 4)],
    )


def test_long_alias_matches_without_extending_other_snippets(spark):
    long_name = " ".join(["very"] * 40) + " long.net"
    names = ["Go", long_name, "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}z"]
    nodes = (
        {"node_id": i, "kind": "skill", "node_name": name, "is_active": True}
        for i, name in enumerate(names)
    )
    posting = {
        "posting_key": "a",
        "sighting_id": 1,
        "description": f"  GO, {long_name.upper()} {names[2]}",
    }
    skills_df = skills.posting_skills(
        create_small_dataframe(
            spark,
            [posting],
            "posting_key string, sighting_id bigint, description string",
        ),
        create_small_dataframe(spark, nodes, SCHEMAS["skill_taxonomy"]),
    )
    expected = [
        (0, "GO," + " VERY" * skills.CONTEXT_WORDS),
        (1, f"{long_name.upper()} {names[2]}"),
        (2, names[2]),
    ]
    assert_rows_equal(skills_df.select("skill_id", "context_snippet"), expected)


def test_batch_merge_is_order_independent_and_idempotent(store, table, data_dir):
    for remainder in (2, 0, 1, 2):
        postings.merge_sightings(
            store,
            table("job_postings").filter(F.pmod("sighting_id", F.lit(3)) == remainder),
        )
    assert_matches_sql(
        store.read(postings.POSTINGS).drop("posting_key"),
        expected_sql.CURRENT_POSTINGS,
        data_dir,
    )


def test_updated_posting_is_reprocessed_and_removed_from_stale_trends(
    spark, store, table
):
    def merge_and_extract(day: int, description: str) -> int:
        posting = {
            "source": "board",
            "external_id": "1",
            "posted_at": datetime(2025, 7, 1),
            "description": description,
        }
        sighting = {**posting, "sighting_id": day, "scraped_at": datetime(2025, 7, day)}
        postings.merge_sightings(
            store, create_small_dataframe(spark, [sighting], SCHEMAS["job_postings"])
        )
        return skills.extract_new_skills(store, table("skill_taxonomy"))

    assert merge_and_extract(2, "Zed") == 1
    demand.update_trends(store)
    assert (
        merge_and_extract(1, "a late, older sighting"),
        merge_and_extract(3, "Zed++"),
    ) == (0, 1)
    monthly_df = (
        demand.update_trends(store)
        .filter("period = 'monthly'")
        .select("skill_id", "period_start", "job_count")
    )
    assert_rows_equal(monthly_df, [(-2, date(2025, 7, 1), 1)])
    assert_rows_equal(
        store.read(skills.POSTING_SKILLS).select("sighting_id", "skill_id"), [(3, -2)]
    )
    assert merge_and_extract(4, "nothing") == 1
    assert (
        store.read(skills.POSTING_SKILLS).isEmpty()
        and demand.update_trends(store).isEmpty()
    )


def test_overlapping_and_late_batches_match_full_load(store, table, data_dir):
    for batch_filter in (
        "sighting_id < 40",
        "sighting_id >= 70",
        "sighting_id BETWEEN 20 AND 80",
    ):
        totals = refresh.refresh_job_market(
            store, table("job_postings").filter(batch_filter), table("skill_taxonomy")
        )
    expected = {
        "postings": expected_sql.CURRENT_POSTINGS,
        "companies": expected_sql.COMPANIES,
        "posting_skills": expected_sql.POSTING_SKILLS,
        "tags": expected_sql.TAGS,
        "trends": expected_sql.SKILL_TRENDS,
    }
    for name, row_count, _ in totals.collect():
        columns, rows = run_reference_sql(expected.pop(name), data_dir)
        assert_rows_equal(
            store.read(refresh.CONTROL_TOTALS[name][0]).select(columns), rows
        )
        assert row_count == len(rows)
    assert not expected
