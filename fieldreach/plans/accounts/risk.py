"""Risk tier and sub-segment parsed from a free-form risk code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.jobs import job
from fieldreach.operators.keyed import first_per_key
from fieldreach.sources.schemas import LOAN_ACCOUNTS, RISK_SCRUB
from fieldreach.sources.tables import read_table

# A sub-segment is a tier letter followed by a digit, such as M2.
SUB_SEGMENT_PATTERN = "[LMH][0-9]"


def with_risk(accounts: DataFrame, risk_scrub: DataFrame) -> DataFrame:
    """Add the tier ``risk_segment_1`` and the sub-segment ``risk_segment_2`` from the account's first risk code.

    The tier is the lowest one whose letter appears anywhere in the code, while the sub-segment is the leftmost
    match, so the two can disagree: ``ML H3`` gives Low and H3.
    """
    codes = first_per_key(risk_scrub, "loan_acc_no").withColumnRenamed(
        "loan_acc_no", "application_no"
    )
    code = F.col("prediction")
    tiers = [
        F.when(code.contains(letter), tier)
        for letter, tier in labels.RISK_TIERS.items()
    ]
    return (
        accounts.join(codes, "application_no", "left")
        .withColumns(
            {
                "risk_segment_1": F.coalesce(*tiers, F.lit(labels.NO_RISK_TIER)),
                "risk_segment_2": F.regexp_substr(code, F.lit(SUB_SEGMENT_PATTERN)),
            }
        )
        .drop("prediction")
    )


@job
def risk_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's risk tier and sub-segment."""
    accounts = read_table(spark, input_dir, LOAN_ACCOUNTS)
    return with_risk(accounts, read_table(spark, input_dir, RISK_SCRUB)).select(
        "application_no", "risk_segment_1", "risk_segment_2"
    )
