"""Risk tier imputation for accounts that have no tier in the risk scrub."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.jobs import job
from fieldreach.models.classifier import is_holdout, train_classifier
from fieldreach.models.traits import BASE_EXTRAS, LOAN_FEATURES, with_loan_features
from fieldreach.plans.accounts.risk import with_risk
from fieldreach.sources.schemas import LOAN_ACCOUNTS, RISK_SCRUB
from fieldreach.sources.tables import read_table
from fieldreach.storage.scratch import checkpoint


def impute_tiers(accounts: DataFrame) -> DataFrame:
    """Predict each account's tier from its loan features alone. Default to Medium if no tiers are known."""
    known_tier = F.nullif("risk_segment_1", F.lit(labels.NO_RISK_TIER)).alias(
        "known_tier"
    )
    dataset = checkpoint(
        with_loan_features(accounts, "dpd_bucket").select(
            "application_no", known_tier, *LOAN_FEATURES
        )
    )
    dataset = dataset.withColumn(
        "is_holdout", is_holdout("application_no", "known_tier")
    )
    model = train_classifier(
        dataset.filter(~F.col("is_holdout")), LOAN_FEATURES, "known_tier"
    )
    return (
        model.with_prediction(dataset, "predicted_tier")
        .fillna({"predicted_tier": labels.RISK_TIERS["M"]})
        .select("application_no", "known_tier", "is_holdout", "predicted_tier")
        .withColumn("final_tier", F.coalesce("known_tier", "predicted_tier"))
    )


@job
def risk_tier_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a risk tier classifier on account attributes and impute the missing tiers."""
    accounts = read_table(spark, input_dir, LOAN_ACCOUNTS, *BASE_EXTRAS)
    return impute_tiers(with_risk(accounts, read_table(spark, input_dir, RISK_SCRUB)))
