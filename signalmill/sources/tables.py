"""Parquet read/write helpers and raw table schemas. Timestamps are timezone-naive UTC."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Snapshot time of the raw tables. Queries on them treat it as the current time.
SNAPSHOT_TIME = datetime(2026, 1, 1)

# A row group is the smallest unit a task can read, so small row groups improve read parallelism.
ROW_GROUP_BYTES = 16 << 20

SCHEMAS = {
    "crm_accounts": """
        account_id string, company_name string, industry string, company_size int,
        contract_type string, account_tier string, created_at timestamp_ntz""",
    "crm_customers": """
        customer_id string, account_id string, first_name string, last_name string, email string,
        country string, signup_date timestamp_ntz, acquisition_channel string, customer_segment string""",
    "subscriptions": """
        subscription_id string, account_id string, plan_name string, monthlyfee double,
        start_date timestamp_ntz, end_date timestamp_ntz, status string""",
    "usage_events": """
        event_id string, customer_id string, event_type string, device_type string,
        event_time timestamp_ntz""",
    "billing_invoices": """
        invoice_id string, account_id string, invoice_date timestamp_ntz, paid boolean, days_late int""",
    "support_tickets": """
        ticket_id string, customer_id string, created_at timestamp_ntz, issue_type string,
        priority string, resolution_time_hours double, satisfaction_score double""",
    "property_listings": """
        listing_id bigint, brokered_by double, status string, price double, bed double, bath double,
        acre_lot double, street double, city string, state string, zip_code string, house_size double,
        prev_sold_date string""",
    "news_articles": """
        article_id bigint, title string, text string, url string, authors string, published string,
        tags string""",
    "pages": "page_id bigint, url string, html string",
    "tweets": "tweet_id bigint, user_id bigint, topic string, sentiment string, text string",
    "lexicon": "word string, lemma string, stop_news boolean, stop_tweet boolean, stop_tfidf boolean",
    "job_postings": """
        sighting_id bigint, source string, external_id string, url string, title string,
        description string, company struct<name: string, website: string, industry: string, employees: int>,
        job_location string, salary_min decimal(12,2), salary_max decimal(12,2), salary_currency string,
        is_active boolean, posted_at timestamp_ntz, scraped_at timestamp_ntz, scrape_run_id bigint,
        run_started_at timestamp_ntz, run_finished_at timestamp_ntz""",
    "skill_taxonomy": """
        node_id bigint, kind string, node_name string, parent_id bigint, aliases array<string>,
        is_active boolean""",
    "strategy_documents": "strategy_id bigint, source string, doc_type string, segment string, content string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (file or directory), using its declared schema to skip inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new directory and read it back. The ``partition_by`` columns come last."""
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
