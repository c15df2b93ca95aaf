"""Build the posting, company, tag and scraper run tables from scraped snapshots.

A snapshot (a row of ``sightings``) is one scrape of a posting. Rows with the same ``sighting_id`` are duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import bucket_at_least
from signalmill.functions.text import LOWER_ALPHANUMERIC, collapse_spaces
from signalmill.functions.times import elapsed_seconds
from signalmill.operators.execution import add_optimizer_barrier, materialize
from signalmill.operators.ordering import with_lag
from signalmill.sources.store import Store

POSTINGS = "hiring/postings"
COMPANIES = "hiring/companies"
COMPANY_SNAPSHOTS = "hiring/company_sightings"
TAGS = "hiring/tags"
RUN_LOG = "hiring/scrape_runs"

UNKNOWN = "unknown"

POSTING_COLUMNS = (
    "sighting_id",
    "source",
    "external_id",
    "url",
    "title",
    "description",
    "company_name",
    "job_location",
    "salary_min",
    "salary_max",
    "salary_currency",
    "is_active",
    "posted_at",
    "scraped_at",
)

COMPANY_FIELDS = ("company_name", "website", "industry", "employees")

# A posting counts as updated when any of these columns changes.
TRACKED_COLUMNS = (
    "title",
    "description",
    "job_location",
    "salary_min",
    "salary_max",
    "is_active",
)

# Minimum employee count for each size band.
SIZE_BANDS = {
    "5000+": 5001,
    "1001-5000": 1001,
    "201-1000": 201,
    "51-200": 51,
    "11-50": 11,
    "1-10": 1,
}

# Keywords for each tag type. Work modes map to a normalized tag value; other keywords are used as is.
SENIORITIES = (
    "intern",
    "junior",
    "mid",
    "senior",
    "lead",
    "principal",
    "manager",
    "director",
    "vp",
    "executive",
)
DOMAINS = ("backend", "ml", "devops")
WORK_MODES = {
    "remote": "remote",
    "hybrid": "hybrid",
    "on-site": "on_site",
    "onsite": "on_site",
}


def posting_key() -> Column:
    """Build the key that identifies a posting. Each snapshot without an external ID is a separate posting."""
    fallback_id = F.when(F.isnull("external_id"), F.col("sighting_id").cast("string"))
    return F.to_json(F.array("source", "external_id", fallback_id))


def normalize_company_name(name: Column) -> Column:
    """Lowercase a company name, strip ASCII punctuation and collapse whitespace."""
    return collapse_spaces(F.regexp_replace(F.lower(name), r"\p{Punct}", ""))


def get_current_postings(sightings: DataFrame) -> DataFrame:
    """Return the latest snapshot of each posting, with the time it was first scraped."""
    versions = sightings.withColumn("company_name", F.col("company.name")).select(
        posting_key().alias("posting_key"),
        *POSTING_COLUMNS,
        F.col("scraped_at").alias("first_scraped_at"),
    )
    return _get_latest_versions(versions)


def merge_sightings(store: Store, sightings: DataFrame) -> None:
    """Upsert a batch into the posting table. The merge is idempotent and independent of batch order."""
    merged = get_current_postings(sightings)
    if store.has(POSTINGS):
        merged = _get_latest_versions(
            merged.unionByName(
                store.read(POSTINGS).join(merged, "posting_key", "left_semi")
            )
        )
    store.upsert(POSTINGS, merged, ["posting_key"])


def update_companies(store: Store, sightings: DataFrame) -> DataFrame:
    """Upsert a batch into the company table. Out-of-order, overlapping and replayed batches give the same result.

    Companies are keyed by normalized name. Each field takes its latest non-null value, and the stored row
    records the source snapshot. Snapshot counts come from a log of snapshot IDs to avoid double counting.
    """
    deduplicated = sightings.select("sighting_id", "scraped_at", "company.*").distinct()
    normalized = deduplicated.withColumns(
        {
            "normalized_name": normalize_company_name(F.col("name")),
            "company_name": F.col("name"),
        }
    )
    version_columns = {
        f"{field}_from": F.when(F.isnotnull(field), _recency_key())
        for field in COMPANY_FIELDS
    }
    batch = materialize(
        add_optimizer_barrier(normalized)
        .filter(F.col("normalized_name") != "")
        .withColumns(version_columns)
    )
    store.append_new(
        COMPANY_SNAPSHOTS,
        batch.select("sighting_id", "normalized_name"),
        ["sighting_id"],
    )

    def get_latest_non_null(versions: DataFrame) -> DataFrame:
        return versions.groupBy("normalized_name").agg(
            *(
                F.max_by(field, version).alias(field)
                for field, version in zip(COMPANY_FIELDS, version_columns)
            ),
            *(F.max(version).alias(version) for version in version_columns),
        )

    merged = get_latest_non_null(batch)
    if store.has(COMPANIES):
        existing = store.read(COMPANIES).join(merged, "normalized_name", "left_semi")
        merged = get_latest_non_null(
            merged.unionByName(existing.select(merged.columns))
        )
    counts = (
        store.read(COMPANY_SNAPSHOTS)
        .groupBy("normalized_name")
        .agg(F.count("*").alias("sighting_count"))
    )
    with_size_band = merged.withColumn(
        "size_band", bucket_at_least("employees", SIZE_BANDS, UNKNOWN)
    )
    store.upsert(
        COMPANIES, with_size_band.join(counts, "normalized_name"), ["normalized_name"]
    )
    return store.read(COMPANIES).drop(*version_columns)


def extract_posting_tags(postings: DataFrame) -> DataFrame:
    """Extract seniority, domain and work mode tags by keyword, defaulting to 'unknown' when none matches."""
    tag_columns = {
        "seniority": _extract_tag_values(
            F.col("title"), {keyword: keyword for keyword in SENIORITIES}
        ),
        "domain": _extract_tag_values(
            F.col("title"), {keyword: keyword for keyword in DOMAINS}
        ),
        "remote": _extract_tag_values(
            F.concat_ws("\n", "title", "job_location"), WORK_MODES
        ),
    }
    id_columns = ["posting_key", "sighting_id"]
    unpivoted = postings.withColumns(tag_columns).unpivot(
        id_columns, list(tag_columns), "tag_type", "values"
    )
    return unpivoted.select(
        *id_columns, "tag_type", F.explode_outer("values").alias("tag_value")
    ).fillna(UNKNOWN, "tag_value")


def tag_postings(store: Store) -> DataFrame:
    """Tag new or changed postings in the store, replacing their existing tags, and return all tags."""
    pending = store.not_stored(TAGS, store.read(POSTINGS), ["sighting_id"])
    store.upsert(TAGS, extract_posting_tags(pending), ["posting_key"])
    return store.read(TAGS).drop("posting_key")


def summarize_scrape_runs(sightings: DataFrame) -> DataFrame:
    """Compute each scraper run's duration and its counts of new, updated and unchanged snapshots."""
    snapshots = sightings.select(
        *(
            "sighting_id",
            "scraped_at",
            "scrape_run_id",
            "run_started_at",
            "run_finished_at",
        ),
        posting_key().alias("posting_key"),
        F.unhex(F.sha2(F.to_json(F.struct(*TRACKED_COLUMNS)), 256)).alias("content"),
    )
    with_previous_hash = with_lag(
        snapshots.distinct(),
        "content",
        ["scraped_at", "sighting_id"],
        ["posting_key"],
        "before",
    )
    started_at = F.min("run_started_at")
    finished_at = F.max("run_finished_at")
    return (
        with_previous_hash.filter(F.isnotnull("scrape_run_id"))
        .groupBy("scrape_run_id")
        .agg(
            started_at.alias("started_at"),
            finished_at.alias("finished_at"),
            elapsed_seconds(started_at, finished_at).alias("duration_seconds"),
            F.when(finished_at.isNull(), "running")
            .otherwise("success")
            .alias("status"),
            F.count("*").alias("jobs_found"),
            F.count_if(F.isnull("before")).alias("jobs_new"),
            F.count_if(F.col("before") != F.col("content")).alias("jobs_updated"),
            F.count_if(F.col("before") == F.col("content")).alias("jobs_skipped"),
        )
    )


def write_run_log(store: Store, sightings: DataFrame) -> DataFrame:
    """Overwrite the scraper run log with run summaries computed from all snapshots."""
    return store.replace(RUN_LOG, summarize_scrape_runs(sightings))


def _recency_key() -> Column:
    return F.struct("scraped_at", "sighting_id")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    postings = versions.groupBy("posting_key").agg(
        F.max_by(F.struct(*POSTING_COLUMNS), _recency_key()).alias("newest"),
        F.min("first_scraped_at").alias("first_scraped_at"),
    )
    return postings.select("posting_key", "newest.*", "first_scraped_at")


def _extract_tag_values(text: Column, keyword_to_tag: Mapping[str, str]) -> Column:
    pattern = f"(?<![{LOWER_ALPHANUMERIC}])(?:{'|'.join(keyword_to_tag)})(?![{LOWER_ALPHANUMERIC}])"
    keywords = F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
    tag_lookup = F.map_from_arrays(
        F.lit(list(keyword_to_tag)), F.lit(list(keyword_to_tag.values()))
    )
    return F.array_distinct(F.transform(keywords, lambda keyword: tag_lookup[keyword]))
