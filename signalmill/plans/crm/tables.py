"""The six CRM tables and their constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from signalmill.sources.store import Store
from signalmill.sources.tables import read_table


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. A child table's foreign key has the same name as its parent's primary key."""

    key: str
    required: tuple[str, ...]
    parent: str | None = None
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    unique: str | None = None


CONSTRAINTS = {
    "crm_accounts": Constraints(
        key="account_id",
        required=("contract_type", "account_tier", "created_at"),
        allowed={
            "contract_type": ("monthly", "annual"),
            "account_tier": ("bronze", "silver", "gold"),
        },
    ),
    "crm_customers": Constraints(
        key="customer_id",
        parent="crm_accounts",
        required=("email", "signup_date"),
        allowed={
            "acquisition_channel": ("ads", "referral", "sales", "organic"),
            "customer_segment": ("SMB", "Midmarket", "Enterprise"),
        },
        unique="email",
    ),
    "subscriptions": Constraints(
        key="subscription_id",
        parent="crm_accounts",
        required=("plan_name", "monthlyfee", "start_date", "end_date", "status"),
        allowed={
            "plan_name": ("basic", "pro", "enterprise"),
            "status": ("active", "cancelled", "paused"),
        },
    ),
    "usage_events": Constraints(
        key="event_id",
        parent="crm_customers",
        required=("event_type", "event_time"),
        allowed={"event_type": ("login", "apicall", "upload", "export")},
    ),
    "billing_invoices": Constraints(
        key="invoice_id", parent="crm_accounts", required=("invoice_date",)
    ),
    "support_tickets": Constraints(
        key="ticket_id",
        parent="crm_customers",
        required=(
            "created_at",
            "issue_type",
            "priority",
            "resolution_time_hours",
            "satisfaction_score",
        ),
        allowed={
            "issue_type": ("bug", "billing", "onboarding"),
            "priority": ("high", "medium", "low"),
        },
    ),
}


def children(table: str) -> list[str]:
    return [
        name for name, constraints in CONSTRAINTS.items() if constraints.parent == table
    ]


def crm_table_path(table: str) -> str:
    return f"crm/{table}"


class CrmTables(NamedTuple):
    """The six CRM tables, in ``CONSTRAINTS`` order. Rows that share a primary key are exact duplicates."""

    accounts: DataFrame
    customers: DataFrame
    subscriptions: DataFrame
    events: DataFrame
    invoices: DataFrame
    tickets: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "CrmTables":
        """Read the raw Parquet tables without validation."""
        return cls(*(read_table(spark, data_dir, table) for table in CONSTRAINTS))

    @classmethod
    def from_store(cls, store: Store) -> "CrmTables":
        """Read the stored tables, which contain the rows that passed validation on load."""
        return cls(*(store.read(crm_table_path(table)) for table in CONSTRAINTS))

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(CONSTRAINTS, self))
