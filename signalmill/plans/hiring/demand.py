"""Skill demand aggregations: trends, category rollups, co-occurrence, and company and country breakdowns.

``demanded`` has one row per posting and skill, and includes the posting columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.arrays import collect_ordered_list
from signalmill.functions.times import period_start
from signalmill.operators.cooccurrence import pair_counts
from signalmill.operators.hierarchy import resolve_ancestors
from signalmill.operators.ordering import top_k
from signalmill.plans.hiring.postings import UNKNOWN, normalize_company_name
from signalmill.plans.hiring.skills import demanded_skills
from signalmill.sources.store import Store

TRENDS = "hiring/skill_trends"
RELATED_SKILLS = "hiring/skill_partners"

TOP_RELATED_SKILLS = 5
TOP_COMPANIES = 5

_SKILL_MONTH_KEYS = ["skill_id", "month_start"]


def skill_trends(demanded: DataFrame) -> DataFrame:
    """Compute weekly and monthly posting counts, average salaries, demand scores and growth rates per skill."""
    period_starts = F.create_map(
        F.lit("weekly"),
        period_start("posted_at", "week"),
        F.lit("monthly"),
        period_start("posted_at", "month"),
    )
    with_periods = demanded.filter(F.isnotnull("posted_at")).select(
        "*", F.explode(period_starts).alias("period", "period_start")
    )
    period_end = F.when(
        F.col("period") == "weekly", F.date_add("period_start", 7)
    ).otherwise(F.add_months("period_start", 1))
    period_stats = with_periods.groupBy(
        "skill_id", "period", "period_start", period_end.alias("period_end")
    ).agg(
        F.count("*").alias("job_count"),
        *(
            F.avg(F.col(column).cast("double")).alias(f"avg_{column}")
            for column in ("salary_min", "salary_max")
        ),
    )
    job_count = F.col("job_count")
    window = Window.partitionBy("skill_id", "period").orderBy("period_start")
    previous_count = F.when(
        F.lag("period_end").over(window) == F.col("period_start"),
        F.lag(job_count).over(window),
    )
    return period_stats.withColumns(
        {
            "demand_score": 100
            * job_count
            / F.max(job_count).over(Window.partitionBy("period", "period_start")),
            "growth_rate": 100 * (job_count - previous_count) / previous_count,
        }
    )


def update_trends(store: Store) -> DataFrame:
    """Upsert the trends by skill, period and period start, adding a ``computed_at`` timestamp.

    Rows for periods that have no postings left after a posting update are deleted.
    """
    merge_keys = ["skill_id", "period", "period_start"]
    trends = skill_trends(demanded_skills(store)).withColumn(
        "computed_at", F.current_timestamp()
    )
    store.upsert(
        TRENDS,
        trends,
        merge_keys,
        cleared=store.read(TRENDS) if store.has(TRENDS) else None,
    )
    return store.read(TRENDS)


def category_demand(demanded: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count distinct skills, distinct postings and mentions per category, including all descendants."""
    skill_ancestors = (
        resolve_ancestors(taxonomy)
        .select("node_id", F.explode("ancestor_ids"))
        .toDF("skill_id", "category_id")
    )
    counts = (
        demanded.join(skill_ancestors, "skill_id")
        .groupBy("category_id")
        .agg(
            F.count_distinct("skill_id").alias("skill_count"),
            F.count_distinct("sighting_id").alias("posting_count"),
            F.sum("frequency_mentioned").alias("mention_count"),
        )
    )
    categories = taxonomy.filter(F.col("kind") == "category").select(
        "node_id", "node_name"
    )
    joined = categories.toDF("category_id", "category_name").join(
        counts, "category_id", "left"
    )
    return joined.fillna(0, counts.columns[1:])


def top_cooccurring_skills(
    demanded: DataFrame, count: int = TOP_RELATED_SKILLS
) -> DataFrame:
    """Return the top ``count`` co-occurring skills per skill and month, ranked by shared postings."""
    baskets = (
        _with_month_start(demanded)
        .groupBy("month_start", "sighting_id")
        .agg(F.collect_list("skill_id").alias("items"))
    )
    pairs = pair_counts(baskets, "month_start").toDF(
        "month_start", "skill_id", "other_skill_id", "job_count"
    )
    ranked = top_k(
        pairs,
        _SKILL_MONTH_KEYS,
        [F.desc("job_count"), "other_skill_id"],
        count,
        "partner_rank",
    )
    return ranked.select(
        *_SKILL_MONTH_KEYS, "partner_rank", "other_skill_id", "job_count"
    )


def update_partners(store: Store, count: int = TOP_RELATED_SKILLS) -> DataFrame:
    """Overwrite the related skills table with a rank-ordered ``partners`` array per skill and month."""
    related_skill = F.struct("partner_rank", "other_skill_id", "job_count")
    ranked = top_cooccurring_skills(demanded_skills(store), count)
    aggregated = ranked.groupBy(_SKILL_MONTH_KEYS).agg(
        collect_ordered_list(related_skill, "partner_rank").alias("partners")
    )
    return store.replace(RELATED_SKILLS, aggregated)


def hiring_profile(demanded: DataFrame, companies: int = TOP_COMPANIES) -> DataFrame:
    """Return the top hiring companies and posting counts by country for each skill and month."""
    location_suffix = F.upper(F.trim(F.substring_index("job_location", ",", -1)))
    country = F.when(
        F.col("job_location").contains(",") & (location_suffix != ""), location_suffix
    ).otherwise(UNKNOWN)
    monthly = _with_month_start(demanded)
    by_country = monthly.groupBy(*_SKILL_MONTH_KEYS, country.alias("country")).agg(
        F.count("*").alias("job_count")
    )
    geo_distribution = by_country.groupBy(_SKILL_MONTH_KEYS).agg(
        F.sum("job_count").alias("job_count"),
        collect_ordered_list(F.struct("country", "job_count"), "country").alias(
            "geo_distribution"
        ),
    )
    by_company = monthly.groupBy(
        *_SKILL_MONTH_KEYS,
        normalize_company_name(F.col("company_name")).alias("company"),
    ).count()
    top_companies = top_k(
        by_company.filter(F.col("company") != ""),
        _SKILL_MONTH_KEYS,
        [F.desc("count"), "company"],
        companies,
    )
    top_companies = top_companies.groupBy(_SKILL_MONTH_KEYS).agg(
        collect_ordered_list("company", "rank").alias("leaders")
    )
    return geo_distribution.join(top_companies, _SKILL_MONTH_KEYS, "left").select(
        *_SKILL_MONTH_KEYS,
        "job_count",
        F.coalesce("leaders", F.array()).alias("top_companies"),
        "geo_distribution",
    )


def _with_month_start(demanded: DataFrame) -> DataFrame:
    return demanded.filter(F.isnotnull("posted_at")).withColumn(
        "month_start", period_start("posted_at", "month")
    )
