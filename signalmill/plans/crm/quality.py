"""Data quality checks on the raw extracts, run before loading."""

from datetime import datetime

from pyspark.sql import DataFrame

from signalmill.functions.times import timestamp_literal
from signalmill.operators.checks import check_foreign_key, check_range, check_unique
from signalmill.operators.execution import union_all
from signalmill.plans.crm.tables import CONSTRAINTS, CrmTables

UNIQUE_COLUMNS = {
    "crm_customers": "email",
    "usage_events": "event_id",
    "billing_invoices": "invoice_id",
    "support_tickets": "ticket_id",
}


def quality_report(crm: CrmTables, as_of: datetime) -> DataFrame:
    """Count uniqueness, foreign key and range violations, returning one row per check."""
    tables = crm.by_name()
    range_checks = [
        ("crm_accounts", "company_size", 1, None),
        ("subscriptions", "monthlyfee", 0, None),
        ("usage_events", "event_time", None, timestamp_literal(as_of)),
        ("billing_invoices", "days_late", 0, None),
        ("support_tickets", "resolution_time_hours", 0, None),
        ("support_tickets", "satisfaction_score", 1, 5),
    ]
    parent_tables = {
        name: constraints.parent
        for name, constraints in CONSTRAINTS.items()
        if constraints.parent
    }
    return union_all(
        [
            *(
                check_unique(name, tables[name], column)
                for name, column in UNIQUE_COLUMNS.items()
            ),
            *(
                check_foreign_key(
                    name, tables[name], CONSTRAINTS[parent].key, tables[parent]
                )
                for name, parent in parent_tables.items()
            ),
            *(
                check_range(name, tables[name], column, low, high)
                for name, column, low, high in range_checks
            ),
        ]
    )
