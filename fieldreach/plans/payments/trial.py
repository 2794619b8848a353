"""Analyze the visit trial, which randomly assigned unvisited accounts to a first visit or a control group."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.operators.frames import append_null_row
from fieldreach.operators.keyed import first_per_key
from fieldreach.plans.payments.ledger import read_payments
from fieldreach.sources.schemas import VISIT_TRIAL
from fieldreach.sources.tables import read_table

# Officers were sent to accounts in the visit (treatment) arm, but not to those in the control arm.
VISIT_ARM, CONTROL_ARM = "Visit", "Control"
# A participant counts as paid if it made a payment between one and this many days after assignment.
FOLLOW_UP_DAYS = 14
COVARIATES = ("dpd_bucket", "bounce_status", "category")


def read_participants(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each account's first assignment, if it has a valid arm and date, and whether it ``paid`` in follow-up."""
    assignments = first_per_key(
        read_table(spark, input_dir, VISIT_TRIAL), "application_no"
    )
    participants = assignments.filter(
        F.col("arm").isin(VISIT_ARM, CONTROL_ARM) & F.col("assigned_on").isNotNull()
    )
    # collect_set holds at most one value per day, so it stays small even for accounts with many payments.
    payments = read_payments(spark, input_dir, report_date)
    payment_dates = payments.groupBy("application_no").agg(
        F.collect_set("paid_on").alias("paydays")
    )
    has_paid = F.exists(
        "paydays", lambda day: F.datediff(day, "assigned_on").between(1, FOLLOW_UP_DAYS)
    )
    joined = participants.join(payment_dates, "application_no", "left")
    return joined.withColumn("paid", F.coalesce(has_paid, F.lit(False))).drop("paydays")


def compare_arms(participants: DataFrame) -> DataFrame:
    """Compute per-arm counts and the difference in payment rates, overall and for each covariate value.

    This is an intention-to-treat analysis: accounts count in their assigned arm, because actual visits are not random.
    """

    def build_subgroup(covariate: str, value: Column) -> Column:
        return F.struct(
            F.lit(covariate).alias("trait"), value.cast("string").alias("trait_value")
        )

    def build_arm_counts(arm: str) -> list[Column]:
        conditions = {
            "accounts": F.lit(True),
            "paid": F.col("paid"),
            "visited": F.col("visited_on").isNotNull(),
        }
        return [
            F.count_if((F.col("arm") == arm) & condition).alias(
                f"{arm.lower()}_{metric}"
            )
            for metric, condition in conditions.items()
        ]

    def payment_rate(arm: str) -> Column:
        return F.try_divide(f"{arm}_paid", f"{arm}_accounts")

    def variance(arm: str) -> Column:
        return F.try_divide(
            payment_rate(arm) * (1 - payment_rate(arm)), f"{arm}_accounts"
        )

    overall = build_subgroup("all", F.lit(None))
    subgroups = F.array(
        overall,
        *(build_subgroup(covariate, F.col(covariate)) for covariate in COVARIATES),
    )
    return (
        append_null_row(participants)
        .select(
            "*",
            F.inline(
                F.when(F.col("arm").isNull(), F.array(overall)).otherwise(subgroups)
            ),
        )
        .groupBy("trait", "trait_value")
        .agg(*build_arm_counts(VISIT_ARM), *build_arm_counts(CONTROL_ARM))
        .withColumn("effect", payment_rate("visit") - payment_rate("control"))
        .withColumn("std_error", F.sqrt(variance("visit") + variance("control")))
    )


@job
def visit_trial_effect(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate the effect of sending an officer on the payment rate, overall and by account subgroup."""
    return compare_arms(read_participants(spark, input_dir, report_date))
