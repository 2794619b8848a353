"""Audit the inputs' join keys. Run this before relying on the account table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.functions.text import ascii_lower
from fieldreach.jobs import job
from fieldreach.operators.frames import union_all
from fieldreach.sources import schemas
from fieldreach.sources.schemas import TableSchema
from fieldreach.sources.tables import read_table

# The table and column that define each set of reference keys.
REFERENCE_KEYS = {
    "known_accounts": (schemas.LOAN_ACCOUNTS, "application_no"),
    "known_officers": (schemas.ALLOCATIONS, "officer_emp_id"),
}

# Each audited table, its key column, and the reference keys that it is checked against.
FOREIGN_KEY_CHECKS = (
    (schemas.CONTACT_LOG, "application_id", "known_accounts"),
    (schemas.ALLOCATIONS, "application_no", "known_accounts"),
    (schemas.RISK_SCRUB, "loan_acc_no", "known_accounts"),
    (schemas.DELINQUENCY_BASE, "application_no", "known_accounts"),
    (schemas.STAFF_ROSTER, "employee_id", "known_officers"),
)


def _key_audit_metrics(source: str, reference: str) -> Column:
    """Aggregate audit metrics over one row per key, where ``source`` and ``reference`` name its row count columns."""
    row_count = F.col(source)
    in_reference = F.col(reference) > 0
    has_key = F.col("key").isNotNull()
    zero = F.lit(0)
    return F.struct(
        F.lit(source).alias("source_name"),
        F.coalesce(F.sum(row_count), zero).alias("row_count"),
        F.coalesce(F.sum(F.when(~has_key, row_count)), zero).alias("null_keys"),
        F.count_if(has_key & (row_count > 0)).alias("distinct_keys"),
        F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        F.coalesce(F.max(F.when(has_key, row_count)), zero).alias("max_rows_per_key"),
        F.count_if(has_key & (row_count > 0) & ~in_reference).alias("unknown_keys"),
        F.count_if(has_key & (row_count == 0) & in_reference).alias("missing_keys"),
    )


def _union_key_columns(
    spark: SparkSession,
    input_dir: str,
    key_columns: Mapping[str, tuple[TableSchema, str]],
) -> DataFrame:
    """Union the tables' key columns as ``key``, with ``origin`` set to each table's label in ``key_columns``."""
    return union_all(
        read_table(spark, input_dir, table).select(
            F.col(key).alias("key"), F.lit(origin).alias("origin")
        )
        for origin, (table, key) in key_columns.items()
    )


@job
def source_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null, duplicate, unknown and missing keys in each of the five tables that are joined to the accounts.

    All key columns are unioned and counted with conditional aggregates, so the audit takes one shuffle and no join.
    """
    key_columns = REFERENCE_KEYS | {
        table.name: (table, key) for table, key, _ in FOREIGN_KEY_CHECKS
    }
    key_counts = (
        _union_key_columns(spark, input_dir, key_columns)
        .groupBy("key")
        .agg(
            *(
                F.count_if(F.col("origin") == origin).alias(origin)
                for origin in key_columns
            )
        )
    )
    metrics = F.array(
        *(
            _key_audit_metrics(table.name, reference)
            for table, _, reference in FOREIGN_KEY_CHECKS
        )
    )
    return key_counts.agg(metrics.alias("findings")).select(F.inline("findings"))


@job
def mistyped_account_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find account numbers that have no exact match, but match exactly one account once trimmed and lowercased.

    The reports join on exact keys, so they exclude these rows until the source is corrected.
    """

    def normalize_key(name: str) -> Column:
        return ascii_lower(F.trim(name)).alias("tidied")

    key_columns = {
        table.name: (table, key)
        for table, key, reference in FOREIGN_KEY_CHECKS
        if reference == "known_accounts"
    }
    source_keys = (
        _union_key_columns(spark, input_dir, key_columns)
        .groupBy("origin", "key")
        .agg(F.count("*").alias("row_count"))
    )
    unambiguous_accounts = (
        read_table(spark, input_dir, schemas.LOAN_ACCOUNTS)
        .groupBy(normalize_key("application_no"))
        .agg(
            F.min("application_no").alias("application_no"),
            F.count("*").alias("accounts"),
        )
        .filter(F.col("accounts") == 1)
    )
    return (
        source_keys.select("*", normalize_key("key"))
        .join(unambiguous_accounts, "tidied")
        .filter(F.col("key") != F.col("application_no"))
        .select(
            F.col("origin").alias("source_name"),
            F.col("key").alias("entered_as"),
            "application_no",
            "row_count",
        )
    )
