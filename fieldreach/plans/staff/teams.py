"""Management hierarchy built from a manually maintained roster that may contain missing managers and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.jobs import job
from fieldreach.operators.hierarchy import CYCLE, DANGLING, ROOT, walk_to_roots
from fieldreach.operators.keyed import first_per_key
from fieldreach.plans.accounts.table import read_open_accounts
from fieldreach.plans.reports.lines import COVERAGES, aggregate_measures
from fieldreach.sources.schemas import STAFF_ROSTER
from fieldreach.sources.tables import read_table

_CHAIN_END_LABELS = {ROOT: "top", DANGLING: "missing_manager", CYCLE: "cycle"}


def _resolve_reporting_lines(roster: DataFrame) -> DataFrame:
    return walk_to_roots(
        first_per_key(roster, "employee_id"), "employee_id", "reports_to_id"
    )


def list_superiors(roster: DataFrame) -> DataFrame:
    """Return one row per employee and ancestor in their reporting line, including the employee at distance 0."""
    return (
        _resolve_reporting_lines(roster)
        .replace(_CHAIN_END_LABELS, subset=["end"])
        .select("*", F.posexplode("path").alias("distance", "superior_id"))
        .select(
            "employee_id", "superior_id", "distance", F.col("end").alias("chain_end")
        )
    )


def roll_up_teams(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate coverage over each employee's own accounts and those of their direct and indirect reports.

    Accounts are pre-aggregated per officer, and the rollup is partially aggregated within each task, so the
    root of the hierarchy does not become a hot key.
    """
    officer_totals = aggregate_measures(accounts, "officer_emp_id").withColumnRenamed(
        "officer_emp_id", "employee_id"
    )
    return (
        _resolve_reporting_lines(roster)
        .join(officer_totals, "employee_id", "left")
        .fillna(0)
        .select("*", F.posexplode("path").alias("distance", "leader"))
        .groupBy(F.col("leader").alias("employee_id"))
        .agg(
            F.count("*").alias("team_size"),
            F.sum(F.when(F.col("distance") == 0, F.col("accounts"))).alias(
                "own_accounts"
            ),
            *(F.sum(name).alias(name) for name in ("accounts", *COVERAGES)),
            F.try_divide(F.sum("total_intensity"), F.sum("accounts")).alias(
                "mean_intensity"
            ),
        )
    )


@job
def management_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each employee's full reporting line and whether it ends at the top, a missing manager or a cycle."""
    return list_superiors(read_table(spark, input_dir, STAFF_ROSTER, "reports_to_id"))


@job
def team_coverage_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up open account coverage through the management hierarchy to get team totals for each leader."""
    roster = read_table(spark, input_dir, STAFF_ROSTER, "reports_to_id")
    return roll_up_teams(read_open_accounts(spark, input_dir), roster)
