"""Account queries: search, pagination, service metrics and items that need attention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import ratio_or_zero
from signalmill.operators.joins import lookup_join
from signalmill.operators.ordering import top_k, with_row_number
from signalmill.plans.crm.tables import CrmTables

PAGE_SIZE = 100


def search_accounts(
    crm: CrmTables, text: str, page_size: int = PAGE_SIZE, page: int | None = None
) -> DataFrame:
    """Return customers whose company name contains ``text`` (case-insensitive), paginated oldest account first."""
    if page_size < 1:
        raise ValueError("The page size must be positive")
    matched_accounts = crm.accounts.filter(
        F.lower("company_name").contains(F.lower(F.lit(text)))
    )
    customers = crm.customers.join(matched_accounts, "account_id").select(
        "customer_id", "account_id", "company_name", "created_at"
    )
    numbered = with_row_number(
        customers,
        [F.asc_nulls_last("created_at"), "account_id", "customer_id"],
        name="row_no",
    )
    paginated = numbered.drop("created_at").withColumn(
        "page_no", F.ceil(F.col("row_no") / page_size)
    )
    return paginated if page is None else paginated.filter(F.col("page_no") == page)


def newest_accounts(
    crm: CrmTables, limit: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of accounts, ranked by creation time descending."""
    top_accounts = top_k(
        crm.accounts,
        [],
        [F.desc_nulls_last("created_at"), "account_id"],
        offset + limit,
        "row_no",
    )
    return top_accounts.filter(F.col("row_no") > offset).select(
        "account_id",
        F.col("row_no").cast("bigint"),
        "company_name",
        "account_tier",
        "created_at",
    )


def service_summary(crm: CrmTables) -> DataFrame:
    """Return customer, event, ticket and invoice counts and the average ticket resolution time per account."""
    events = crm.events.select("event_id", "customer_id").distinct()
    events = events.groupBy("customer_id").agg(F.count("*").alias("events"))
    tickets = crm.tickets.select(
        "ticket_id", "customer_id", "resolution_time_hours"
    ).distinct()
    tickets = tickets.groupBy("customer_id").agg(
        F.count("*").alias("tickets"),
        F.count("resolution_time_hours").alias("resolved"),
        F.sum("resolution_time_hours").alias("hours"),
    )
    customers = crm.customers.join(events, "customer_id", "left").join(
        tickets, "customer_id", "left"
    )
    service_metrics = customers.groupBy("account_id").agg(
        F.count("*").alias("customer_count"),
        F.sum("events").alias("event_count"),
        F.sum("tickets").alias("ticket_count"),
        ratio_or_zero(F.sum("hours"), F.sum("resolved")).alias("avg_resolution_hours"),
    )
    invoices = crm.invoices.select("invoice_id", "account_id", "paid").distinct()
    billing_metrics = invoices.groupBy("account_id").agg(
        F.count_if("paid").alias("paid_invoices"),
        F.count_if(~F.col("paid")).alias("unpaid_invoices"),
    )
    summary = (
        crm.accounts.select("account_id")
        .join(service_metrics, "account_id", "left")
        .join(billing_metrics, "account_id", "left")
    )
    return summary.withColumns(
        {metric: F.zeroifnull(metric) for metric in summary.columns[1:]}
    )


def accounts_with_active_subscription(crm: CrmTables) -> DataFrame:
    return (
        crm.subscriptions.filter(F.col("status") == "active")
        .select("account_id")
        .distinct()
    )


def attention_list(crm: CrmTables) -> DataFrame:
    """Return unpaid invoices and high-priority tickets for accounts with an active subscription."""
    invoices = (
        crm.invoices.filter(~F.col("paid"))
        .select("invoice_id", "account_id", "invoice_date")
        .distinct()
    )
    tickets = crm.tickets.filter(F.col("priority") == "high").select(
        "ticket_id", "customer_id", "created_at"
    )
    ticket_items = (
        tickets.distinct()
        .join(crm.customers, "customer_id")
        .select(
            F.lit("high_ticket").alias("item_type"),
            F.col("ticket_id").alias("item_id"),
            "account_id",
            "customer_id",
            F.col("created_at").alias("item_time"),
        )
    )
    invoice_items = invoices.toDF("item_id", "account_id", "item_time").withColumn(
        "item_type", F.lit("unpaid_invoice")
    )
    items = ticket_items.unionByName(invoice_items, allowMissingColumns=True)
    return lookup_join(
        items, accounts_with_active_subscription(crm), ["account_id"], "inner"
    )
