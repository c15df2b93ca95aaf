"""Job-market queries that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalmill.operators.execution import repartition_small_scan
from signalmill.plans.hiring import demand, postings, skills
from signalmill.sources.store import Store
from signalmill.sources.tables import read_table


def posting_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting table after upserting all snapshots."""
    return (
        _store_with_postings(spark, data_dir)
        .read(postings.POSTINGS)
        .drop("posting_key")
    )


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per company, with its size band."""
    return postings.update_companies(
        Store.temporary(spark), _read_job_postings(spark, data_dir)
    )


def posting_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seniority, domain and work mode tags for each posting."""
    return postings.tag_postings(_store_with_postings(spark, data_dir))


def scrape_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and job counts for each scraper run."""
    return postings.write_run_log(
        Store.temporary(spark), _read_job_postings(spark, data_dir)
    )


def skill_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root, depth and path of each taxonomy node."""
    return skills.taxonomy_paths(_read_taxonomy(spark, data_dir))


def skill_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the skills mentioned in each posting."""
    store = _store_with_postings(spark, data_dir)
    skills.extract_new_skills(store, _read_taxonomy(spark, data_dir))
    return store.read(skills.POSTING_SKILLS).drop("posting_key")


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly demand, growth and average salaries per skill."""
    return demand.update_trends(_store_with_skills(spark, data_dir)).drop("computed_at")


def skill_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up skill demand through the category hierarchy."""
    return demand.category_demand(
        skills.demanded_skills(_store_with_skills(spark, data_dir)),
        _read_taxonomy(spark, data_dir),
    )


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top co-occurring skills per skill and month."""
    return demand.update_partners(_store_with_skills(spark, data_dir)).select(
        "skill_id", "month_start", F.inline("partners")
    )


def skill_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hiring companies and country distribution per skill and month."""
    return demand.hiring_profile(
        skills.demanded_skills(_store_with_skills(spark, data_dir))
    )


def _read_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_postings")


def _read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_taxonomy")


def _store_with_postings(spark: SparkSession, data_dir: str) -> Store:
    store = Store.temporary(spark)
    postings.merge_sightings(store, _read_job_postings(spark, data_dir))
    return store


def _store_with_skills(spark: SparkSession, data_dir: str) -> Store:
    store = _store_with_postings(spark, data_dir)
    posting_skills = skills.posting_skills(
        repartition_small_scan(store.read(postings.POSTINGS)),
        _read_taxonomy(spark, data_dir),
    )
    store.append(skills.POSTING_SKILLS, posting_skills)
    return store
