"""Explicit schemas for the input tables. Schema inference is never used."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSchema:
    """An input table's columns and their types.

    ``core`` columns are required by the daily run. ``extra`` columns are required only by the jobs that
    request them.
    """

    name: str
    core: dict[str, str]
    extra: dict[str, str] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        """The name of the table's file or directory within the input directory."""
        return f"{self.name}.parquet"

    def columns(self, *extra: str) -> dict[str, str]:
        """Return the core columns and the requested extra columns, mapped to their types."""
        return self.core | {name: self.extra[name] for name in extra}


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats spaces, dots and backticks literally."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


# Account snapshot as of the report date. application_no is unique and never null.
LOAN_ACCOUNTS = TableSchema(
    "loan_accounts",
    core={
        "application_no": "string",
        "nbfc": "string",
        "dpd_bucket": "int",
        "opening_pos": "double",
        "paid_emi_count": "int",
        "city": "string",
        "state_name": "string",
        "zone_name": "string",
    },
    extra={
        "opening_pos_prev_month": "double",
        "last_payment_date": "date",
        "nach_mode": "string",
        "bounce_status": "string",
        "dsa_code": "string",
        "category": "string",
        "mob": "int",
        "mob_slab": "string",
        "collector_name": "string",
        "collector_emp_id": "string",
        "collector_mobile_no": "string",
        "collector_designation": "string",
        "unnamed_20": "string",
    },
)

# Calls and visits. contact_id and received_at are never null; rows with the same contact_id are duplicates.
CONTACT_LOG = TableSchema(
    "contact_log",
    core={
        "contact_id": "bigint",
        "application_id": "string",
        "customer_name": "string",
        "contact_date": "string",
        "contact_time": "string",
        "feedback_type": "string",
        "disposition": "string",
        "ptp_date": "string",
    },
    extra={"agent_emp_id": "string", "remarks": "string", "received_at": "timestamp"},
)

# Account-to-officer assignments. Here and in the tables below, row_no is unique and never null.
ALLOCATIONS = TableSchema(
    "allocations",
    core={
        "row_no": "bigint",
        "application_no": "string",
        "officer_name": "string",
        "officer_mobile": "string",
        "officer_emp_id": "string",
        "cluster_name": "string",
        "allocation_logic": "string",
        "allocation_status": "string",
    },
)

# Free-form risk codes from an external scoring run.
RISK_SCRUB = TableSchema(
    "risk_scrub",
    core={"row_no": "bigint", "loan_acc_no": "string", "prediction": "string"},
)

# Collections staff and their managers.
STAFF_ROSTER = TableSchema(
    "staff_roster",
    core={
        "row_no": "bigint",
        "employee_id": "string",
        "job_role": "string",
        "reports_to": "string",
    },
    extra={"employee_name": "string", "reports_to_id": "string"},
)

# Overdue instalments by account, from a separate report.
DELINQUENCY_BASE = TableSchema(
    "delinquency_base",
    core={"application_no": "string", "pending_emi_count": "int"},
    extra={
        "customer_name": "string",
        "nbfc": "string",
        "emi_amount": "double",
        "overdue_amount": "double",
        "address": "string",
    },
)

# Account updates from later daily exports, as raw strings. file_name ends with the export date.
ACCOUNT_UPDATES = TableSchema(
    "account_updates",
    core={
        "row_no": "bigint",
        "file_name": "string",
        "application_no": "string",
        "nbfc": "string",
        "dpd_bucket": "string",
        "opening_pos": "string",
        "paid_emi_count": "string",
        "city": "string",
        "state_name": "string",
        "zone_name": "string",
    },
)

# Receipts and reversals. payment_id is never null; rows that share one are duplicates. Reversals have a reverses_id.
PAYMENTS = TableSchema(
    "payments",
    core={
        "payment_id": "bigint",
        "application_no": "string",
        "paid_on": "date",
        "amount": "double",
        "pay_mode": "string",
        "reverses_id": "bigint",
    },
)

# A past randomized trial that assigned unvisited accounts to a first visit or no visit, with baseline attributes.
VISIT_TRIAL = TableSchema(
    "visit_trial",
    core={
        "row_no": "bigint",
        "application_no": "string",
        "assigned_on": "date",
        "arm": "string",
        "visited_on": "date",
        "dpd_bucket": "int",
        "bounce_status": "string",
        "category": "string",
        "mob": "int",
    },
    extra={"opening_pos": "double"},
)
