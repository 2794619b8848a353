"""Last-touch attribution of payments to calls and visits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.cycle import CYCLE_START, REPORT_DATE
from fieldreach.jobs import job
from fieldreach.operators.keyed import left_join_lookup
from fieldreach.plans.contacts.log import (
    is_call_or_visit,
    newest,
    read_contacts,
    filter_valid_times,
)
from fieldreach.plans.payments.ledger import read_payments
from fieldreach.storage.scratch import checkpoint

# A payment can be attributed to a contact made on the same day or up to this many days earlier.
ATTRIBUTION_WINDOW_DAYS = 7


def _aggregate_daily_contacts(contacts: DataFrame) -> DataFrame:
    """Return the deduplicated contact count (``candidates``) and the latest ``contact`` per account and day.

    Nearly every row goes through both shuffles, so each carries the ID only once: as a key, then as ``tie_break``.
    """
    detail_columns = ("feedback_type", "agent_emp_id")
    return (
        contacts.groupBy(
            F.col("application_id").alias("application_no"), "contact_day", "contact_id"
        )
        .agg(F.max(F.struct("contact_second", *detail_columns)).alias("entry"))
        .select("application_no", "contact_day", "contact_id", "entry.*")
        .groupBy("application_no", "contact_day")
        .agg(
            F.count("contact_id").alias("candidates"),
            newest(*detail_columns).alias("contact"),
        )
    )


def attribute_payments(payments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Attribute each payment to the latest non-missed call or visit in its window, and count the ``candidates``.

    Contacts and payments are both reduced to one row per account and day before the join. This limits skew: an
    account's join output is bounded by the number of days rather than by its payments times its contacts.
    """
    eligible_contacts = contacts.filter(
        is_call_or_visit() & ~F.col("disposition").eqNullSafe(labels.MISSED)
    )
    join_key = F.struct("application_no", "paid_on").alias("payday")
    payments = checkpoint(payments.select("payment_id", join_key, "amount"))
    days_before = F.explode(F.sequence(F.lit(0), F.lit(ATTRIBUTION_WINDOW_DAYS))).alias(
        "days_before"
    )
    attributions = (
        payments.select("payday.*")
        .distinct()
        .select("application_no", "paid_on", days_before)
        .select(
            "application_no",
            F.date_sub("paid_on", F.col("days_before")).alias("contact_day"),
            "days_before",
        )
        .join(
            _aggregate_daily_contacts(eligible_contacts),
            ["application_no", "contact_day"],
        )
        .groupBy(
            "application_no",
            F.date_add("contact_day", F.col("days_before")).alias("paid_on"),
        )
        .agg(F.sum("candidates").alias("candidates"), F.max("contact").alias("contact"))
        .select(join_key, "candidates", "contact")
    )
    return left_join_lookup(payments, attributions, "payday").select(
        "payment_id",
        "payday.*",
        "amount",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.bitwise_not("contact.tie_break").alias("contact_id"),
        "contact.feedback_type",
        "contact.agent_emp_id",
        F.datediff("payday.paid_on", "contact.contact_day").alias("days_to_pay"),
    )


@job
def payment_attribution(
    spark: SparkSession,
    input_dir: str,
    cycle_start: date = CYCLE_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Attribute each payment in the cycle to the latest call or visit within the attribution window."""
    contacts = filter_valid_times(
        read_contacts(spark, input_dir, "agent_emp_id"), "contact_day"
    )
    recent_contacts = contacts.filter(
        F.col("contact_day").between(
            cycle_start - timedelta(days=ATTRIBUTION_WINDOW_DAYS), report_date
        )
    )
    return attribute_payments(
        read_payments(spark, input_dir, report_date, since=cycle_start), recent_contacts
    )


@job
def agent_collections(
    spark: SparkSession,
    input_dir: str,
    cycle_start: date = CYCLE_START,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Aggregate attributed payments, amount collected and mean days to pay by agent and channel.

    Unattributed payments are grouped under a null agent and channel, so the rows add up to the cycle's total.
    """
    attributed_payments = payment_attribution(
        spark, input_dir, cycle_start, report_date
    )
    return attributed_payments.groupBy("agent_emp_id", "feedback_type").agg(
        F.count("*").alias("payments"),
        F.count_distinct("application_no").alias("paying_accounts"),
        F.sum("amount").alias("collected"),
        F.avg("days_to_pay").alias("mean_days_to_pay"),
    )
