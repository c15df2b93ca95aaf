"""Independent DuckDB reference queries for the expected CRM results."""

_MISSING_ACCOUNT_CASE = """WHEN nullif(account_id, '') IS NOT NULL
    AND account_id NOT IN (SELECT account_id FROM checked_accounts WHERE outcome = 'loaded') THEN 'orphan'"""
_MISSING_CUSTOMER_CASE = """WHEN nullif(customer_id, '') IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM checked_customers WHERE outcome = 'loaded') THEN 'orphan'"""

CHECKED_EXTRACTS = f"""
checked_accounts AS (
    SELECT *, CASE
        WHEN coalesce(contract_type, '') = '' OR coalesce(account_tier, '') = '' OR created_at IS NULL THEN 'missing'
        WHEN contract_type NOT IN ('monthly', 'annual') OR account_tier NOT IN ('bronze', 'silver', 'gold')
            THEN 'invalid'
        ELSE 'loaded' END AS outcome
    FROM crm_accounts),
checked_customers AS (
    SELECT * EXCLUDE (fault) REPLACE (
            nullif(account_id, '') AS account_id,
            nullif(acquisition_channel, '') AS acquisition_channel,
            nullif(customer_segment, '') AS customer_segment),
        coalesce(fault, if(row_number() OVER (PARTITION BY email, fault ORDER BY customer_id) = 1,
                           'loaded', 'email_taken')) AS outcome
    FROM (SELECT *, CASE
            WHEN coalesce(email, '') = '' OR signup_date IS NULL THEN 'missing'
            WHEN acquisition_channel NOT IN ('', 'ads', 'referral', 'sales', 'organic')
                OR customer_segment NOT IN ('', 'SMB', 'Midmarket', 'Enterprise') THEN 'invalid'
            {_MISSING_ACCOUNT_CASE} END AS fault
          FROM crm_customers)),
checked_subscriptions AS (
    SELECT *, CASE
        WHEN coalesce(plan_name, '') = '' OR coalesce(status, '') = '' OR monthlyfee IS NULL
            OR start_date IS NULL OR end_date IS NULL THEN 'missing'
        WHEN plan_name NOT IN ('basic', 'pro', 'enterprise') OR status NOT IN ('active', 'cancelled', 'paused')
            THEN 'invalid'
        {_MISSING_ACCOUNT_CASE} ELSE 'loaded' END AS outcome
    FROM subscriptions),
checked_events AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY event_id) > 1 THEN 'repeated'
        WHEN coalesce(event_type, '') = '' OR event_time IS NULL THEN 'missing'
        WHEN event_type NOT IN ('login', 'apicall', 'upload', 'export') THEN 'invalid'
        {_MISSING_CUSTOMER_CASE} ELSE 'loaded' END AS outcome
    FROM usage_events),
checked_invoices AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY invoice_id) > 1 THEN 'repeated'
        WHEN invoice_date IS NULL THEN 'missing'
        {_MISSING_ACCOUNT_CASE} ELSE 'loaded' END AS outcome
    FROM billing_invoices),
checked_tickets AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY ticket_id) > 1 THEN 'repeated'
        WHEN created_at IS NULL OR coalesce(issue_type, '') = '' OR coalesce(priority, '') = ''
            OR resolution_time_hours IS NULL OR satisfaction_score IS NULL THEN 'missing'
        WHEN issue_type NOT IN ('bug', 'billing', 'onboarding') OR priority NOT IN ('high', 'medium', 'low')
            THEN 'invalid'
        {_MISSING_CUSTOMER_CASE} ELSE 'loaded' END AS outcome
    FROM support_tickets)"""

CHECKED_CTE_NAMES = {
    "crm_accounts": "checked_accounts",
    "crm_customers": "checked_customers",
    "subscriptions": "checked_subscriptions",
    "usage_events": "checked_events",
    "billing_invoices": "checked_invoices",
    "support_tickets": "checked_tickets",
}

LOAD_OUTCOMES = f"WITH {CHECKED_EXTRACTS}\n" + "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, outcome, count(*) AS row_count FROM {cte_name} GROUP BY outcome"
    for table, cte_name in CHECKED_CTE_NAMES.items()
)

_MISSING_ACCOUNT_COUNT = (
    "count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM crm_accounts))"
)
_MISSING_CUSTOMER_COUNT = "count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM crm_customers))"
_CHECKS = (
    ("crm_customers", "email", "unique", "count(v) - count(DISTINCT v)"),
    ("usage_events", "event_id", "unique", "count(v) - count(DISTINCT v)"),
    ("billing_invoices", "invoice_id", "unique", "count(v) - count(DISTINCT v)"),
    ("support_tickets", "ticket_id", "unique", "count(v) - count(DISTINCT v)"),
    ("crm_customers", "account_id", "reference", _MISSING_ACCOUNT_COUNT),
    ("subscriptions", "account_id", "reference", _MISSING_ACCOUNT_COUNT),
    ("billing_invoices", "account_id", "reference", _MISSING_ACCOUNT_COUNT),
    ("usage_events", "customer_id", "reference", _MISSING_CUSTOMER_COUNT),
    ("support_tickets", "customer_id", "reference", _MISSING_CUSTOMER_COUNT),
    ("crm_accounts", "company_size", "range", "count(*) FILTER (v < 1)"),
    ("subscriptions", "monthlyfee", "range", "count(*) FILTER (v < 0 OR isnan(v))"),
    ("billing_invoices", "days_late", "range", "count(*) FILTER (v < 0)"),
    (
        "support_tickets",
        "resolution_time_hours",
        "range",
        "count(*) FILTER (v < 0 OR isnan(v))",
    ),
    (
        "support_tickets",
        "satisfaction_score",
        "range",
        "count(*) FILTER (v NOT BETWEEN 1 AND 5)",
    ),
    (
        "usage_events",
        "event_time",
        "range",
        "count(*) FILTER (v > TIMESTAMP '2026-01-01')",
    ),
)

QUALITY_REPORT = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(v) AS checked_rows,
        {violations} AS violations FROM (SELECT *, {column} AS v FROM {table})"""
    for table, column, rule, violations in _CHECKS
)

ACCOUNT_SEARCH = """
SELECT *, (row_no + 99) // 100 AS page_no FROM (
    SELECT customer_id, account_id, company_name,
           row_number() OVER (ORDER BY created_at NULLS LAST, account_id, customer_id) AS row_no
    FROM crm_customers JOIN crm_accounts USING (account_id) WHERE company_name ILIKE '%labs%')"""

NEWEST_ACCOUNTS = """
SELECT account_id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, account_id) AS row_no,
       company_name, account_tier, created_at
FROM crm_accounts QUALIFY row_no <= 100"""

SERVICE_SUMMARY = """
WITH events AS (SELECT DISTINCT event_id, account_id FROM usage_events JOIN crm_customers USING (customer_id)),
tickets AS (
    SELECT DISTINCT ticket_id, account_id, resolution_time_hours
    FROM support_tickets JOIN crm_customers USING (customer_id)),
invoices AS (SELECT DISTINCT * FROM billing_invoices)
SELECT account_id,
    (SELECT count(*) FROM crm_customers WHERE account_id = a.account_id) AS customer_count,
    (SELECT count(*) FROM events WHERE account_id = a.account_id) AS event_count,
    (SELECT count(*) FROM tickets WHERE account_id = a.account_id) AS ticket_count,
    coalesce((SELECT avg(resolution_time_hours) FROM tickets WHERE account_id = a.account_id), 0)
        AS avg_resolution_hours,
    (SELECT count(*) FROM invoices WHERE account_id = a.account_id AND paid) AS paid_invoices,
    (SELECT count(*) FROM invoices WHERE account_id = a.account_id AND NOT paid) AS unpaid_invoices
FROM crm_accounts a"""

ATTENTION_LIST = """
SELECT * FROM (
    SELECT 'unpaid_invoice' AS item_type, invoice_id AS item_id, account_id, NULL::VARCHAR AS customer_id,
           invoice_date AS item_time
    FROM billing_invoices WHERE NOT paid
    UNION
    SELECT 'high_ticket', ticket_id, account_id, customer_id, created_at
    FROM support_tickets JOIN crm_customers USING (customer_id) WHERE priority = 'high')
WHERE account_id IN (SELECT account_id FROM subscriptions WHERE status = 'active')"""

TIER_CHANGES = """
WITH sized AS (
    SELECT *, 1 + (company_size > 200)::INT + (company_size > 1000)::INT AS size_class
    FROM crm_accounts WHERE company_size IS NOT NULL)
SELECT * FROM (
    SELECT 'crm_accounts' AS table_name, account_id AS row_id, account_tier AS old_value,
           ['bronze', 'silver', 'gold'][size_class] AS new_value
    FROM sized
    UNION ALL
    SELECT 'crm_customers', customer_id, customer_segment, ['SMB', 'Midmarket', 'Enterprise'][size_class]
    FROM crm_customers JOIN sized USING (account_id))
WHERE old_value IS DISTINCT FROM new_value"""

MASKED_CUSTOMERS = "SELECT * REPLACE (sha256(email) AS email) FROM crm_customers"
