"""Independent DuckDB reference queries for the expected churn results."""

from signalmill.plans.churn.features import CATEGORICAL_FEATURES, FEATURES
from signalmill.plans.crm.expected_sql import CHECKED_EXTRACTS, CHECKED_CTE_NAMES

_AS_OF = "TIMESTAMP '2026-01-01'"


def _days_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


CUSTOMER_FEATURES = f"""
WITH activity AS (
    SELECT customer_id, max(event_time) AS last_time,
           count(DISTINCT event_id) FILTER (event_time >= {_AS_OF} - INTERVAL 30 DAY) AS d30,
           count(DISTINCT event_id) FILTER (event_time >= {_AS_OF} - INTERVAL 60 DAY) AS d60,
           count(DISTINCT event_id) FILTER (event_time >= {_AS_OF} - INTERVAL 90 DAY) AS d90
    FROM usage_events GROUP BY ALL),
support AS (
    SELECT customer_id, count(*) FILTER (created_at >= {_AS_OF} - INTERVAL 30 DAY) AS recent,
           count(*) FILTER (priority = 'high') AS urgent,
           avg(resolution_time_hours) AS resolution, avg(satisfaction_score) AS satisfaction
    FROM (SELECT DISTINCT * FROM support_tickets) WHERE created_at >= {_AS_OF} - INTERVAL 90 DAY GROUP BY ALL),
billing AS (
    SELECT account_id, count(*) FILTER (NOT paid) AS unpaid, avg(days_late) FILTER (days_late > 0) AS late
    FROM (SELECT DISTINCT * FROM billing_invoices) GROUP BY ALL),
current_term AS (
    SELECT * FROM subscriptions WHERE status = 'active'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_date DESC NULLS LAST, subscription_id) = 1)
SELECT customer_id, account_tier, contract_type, customer_segment, company_size, acquisition_channel,
    {_days_between("signup_date", _AS_OF)} AS days_since_signup,
    {_days_between("created_at", _AS_OF)} AS account_age_days,
    plan_name,
    if(subscription_id IS NULL, 0, monthlyfee) AS monthly_fee,
    greatest(coalesce({_days_between(_AS_OF, "end_date")}, 0), 0) AS days_until_renewal,
    if(subscription_id IS NULL, 0, {_days_between("start_date", "end_date")}) AS contract_length_days,
    coalesce(d30, 0) AS usage_count_30d, coalesce(d60, 0) AS usage_count_60d, coalesce(d90, 0) AS usage_count_90d,
    if(d60 > 0, (d60 - d30) / d60, 0) AS usage_decline_30d_vs_60d,
    coalesce({_days_between("last_time", _AS_OF)}, 999) AS days_since_last_activity,
    coalesce(recent, 0) AS support_tickets_30d, coalesce(urgent, 0) AS high_priority_tickets_90d,
    coalesce(resolution, 0) AS avg_resolution_time_hours, coalesce(satisfaction, 0) AS avg_satisfaction_score,
    coalesce(unpaid, 0) AS unpaid_invoices, coalesce(late, 0) AS avg_days_late
FROM crm_customers
LEFT JOIN crm_accounts USING (account_id) LEFT JOIN current_term USING (account_id)
LEFT JOIN billing USING (account_id) LEFT JOIN activity USING (customer_id) LEFT JOIN support USING (customer_id)"""

CHURNED_ACCOUNTS = f"""
SELECT account_id, max(end_date) AS churn_date
FROM subscriptions ANTI JOIN (FROM subscriptions WHERE status = 'active' AND end_date >= {_AS_OF}) USING (account_id)
WHERE account_id IS NOT NULL GROUP BY account_id"""

CUSTOMER_LABELS = f"""
SELECT customer_id, true AS churned, max(end_date) AS churn_date, 'Account subscription ended' AS churn_reason
FROM crm_customers JOIN subscriptions s USING (account_id)
WHERE NOT EXISTS (
    FROM subscriptions r WHERE r.account_id = s.account_id AND r.status = 'active' AND r.end_date >= {_AS_OF})
GROUP BY customer_id"""

TRAINING_TABLE = f"""
SELECT f.*, coalesce(churned, false) AS churned, churn_date, split
FROM ({CUSTOMER_FEATURES}) f
LEFT JOIN ({CUSTOMER_LABELS}) USING (customer_id)
JOIN (SELECT customer_id, row_number() OVER (ORDER BY signup_date NULLS LAST, customer_id) AS place,
             count(*) OVER () AS n,
             CASE WHEN place <= 70 * n // 100 THEN 'train' WHEN place <= 85 * n // 100 THEN 'validation'
                  ELSE 'test' END AS split
      FROM crm_customers) USING (customer_id)"""

CHURN_RATES = f"""
SELECT coalesce(split, 'all') AS split, count(*) AS customer_count, avg(churned::INT) AS churn_rate
FROM ({TRAINING_TABLE}) GROUP BY ROLLUP (split) HAVING count(*) > 0"""

_LOADED_CTES = ", ".join(
    f"{table} AS (SELECT * EXCLUDE (outcome) FROM {cte_name} WHERE outcome = 'loaded')"
    for table, cte_name in CHECKED_CTE_NAMES.items()
)

TRAINING_TABLE_OF_LOADED_ROWS = (
    f"WITH {CHECKED_EXTRACTS} SELECT * FROM (WITH {_LOADED_CTES} {TRAINING_TABLE})"
)

_ENCODED_FEATURES = ", ".join(
    (
        f"dense_rank() OVER (ORDER BY coalesce({name}, 'None')) - 1 AS {name}"
        if name in CATEGORICAL_FEATURES
        else f"""coalesce(if(isfinite({name}::DOUBLE), {name}, NULL),
                      median({name}::DOUBLE) FILTER (isfinite({name}::DOUBLE)) OVER (), 0) AS {name}"""
    )
    for name in FEATURES
)
_STANDARDISED_FEATURES = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
           ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""
    for name in FEATURES
)

FEATURE_MATRIX = f"""
WITH numbers AS MATERIALIZED (SELECT customer_id, {_ENCODED_FEATURES}, churned, split FROM ({TRAINING_TABLE}))
SELECT customer_id, {_STANDARDISED_FEATURES}, churned, split,
    if(split = 'train', count(*) OVER (PARTITION BY split) / count(DISTINCT churned) OVER (PARTITION BY split)
                        / count(*) OVER (PARTITION BY split, churned), NULL) AS class_weight
FROM numbers"""

POINT_IN_TIME_FEATURES = f"""
WITH versions AS (SELECT unnest(generate_series(TIMESTAMP '2025-10-01', {_AS_OF}, INTERVAL 1 MONTH)) AS t),
activity AS (
    SELECT t, c.customer_id, c.account_id, signup_date, max(event_time) AS last_time,
           count(DISTINCT event_id) FILTER (event_time >= t - INTERVAL 30 DAY) AS d30,
           count(DISTINCT event_id) FILTER (event_time >= t - INTERVAL 60 DAY) AS d60,
           count(DISTINCT event_id) FILTER (event_time >= t - INTERVAL 90 DAY) AS d90
    FROM versions JOIN crm_customers c ON signup_date <= t
    LEFT JOIN usage_events e ON e.customer_id = c.customer_id AND event_time <= t
    GROUP BY ALL)
SELECT t::DATE AS feature_version, customer_id, {_days_between("signup_date", "t")} AS days_since_signup,
    d30 AS usage_count_30d, d60 AS usage_count_60d, d90 AS usage_count_90d,
    if(d60 > 0, (d60 - d30) / d60, 0) AS usage_decline_30d_vs_60d,
    coalesce({_days_between("last_time", "t")}, 999) AS days_since_last_activity,
    (SELECT count(DISTINCT ticket_id) FROM support_tickets
     WHERE customer_id = a.customer_id AND created_at BETWEEN t - INTERVAL 30 DAY AND t) AS support_tickets_30d,
    (SELECT count(DISTINCT invoice_id) FROM billing_invoices
     WHERE account_id = a.account_id AND NOT paid AND invoice_date <= t) AS unpaid_invoices
FROM activity a"""
