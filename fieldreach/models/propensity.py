"""Models for in-cycle payment propensity and the uplift from a field visit."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.cycle import REPORT_DATE
from fieldreach.functions.numbers import finite_or_null
from fieldreach.jobs import job
from fieldreach.models.classifier import is_holdout, train_classifier
from fieldreach.models.traits import (
    BASE_EXTRAS,
    LOAN_FEATURES,
    RISK_FEATURES,
    log2_bucket,
    with_loan_features,
)
from fieldreach.operators.ordering import number_rows
from fieldreach.plans.accounts.activity import with_activity
from fieldreach.plans.accounts.risk import with_risk
from fieldreach.plans.accounts.table import (
    is_in_field,
    is_open,
    is_unpaid,
    read_held_accounts,
)
from fieldreach.plans.contacts.log import read_contacts
from fieldreach.plans.payments.trial import CONTROL_ARM, VISIT_ARM, read_participants
from fieldreach.sources.schemas import LOAN_ACCOUNTS, RISK_SCRUB
from fieldreach.sources.tables import read_table
from fieldreach.storage.scratch import checkpoint

# Payments, dispositions and remarks are excluded to avoid target leakage.
_COVARIATES = (*LOAN_FEATURES, *RISK_FEATURES, "calls")
_INTERACTION_SCALE = 0.1
_VISIT_LEVELS = (1, 2, 3)
_OUTPUT_COLUMNS = ("application_no", "zone_name", "officer_emp_id", "opening_pos")


def score_payment(accounts: DataFrame) -> DataFrame:
    """Predict each account's payment probability from its loan features, risk segments and contact counts."""
    dataset = checkpoint(
        with_loan_features(accounts, "dpd_bucket")
        .withColumns(
            {
                "calls": log2_bucket(F.col("call_intensity")),
                "visits": log2_bucket(F.col("visit_intensity")),
                "paid": (F.col("paid_emi_count") != 0).cast("int"),
            }
        )
        .select("application_no", *_COVARIATES, "visits", "paid")
    ).withColumn("is_holdout", is_holdout("application_no", "paid"))
    model = train_classifier(
        dataset.filter(~F.col("is_holdout")), [*_COVARIATES, "visits"], "paid"
    )
    return model.with_chance(dataset, "pay_probability", of=1).select(
        "application_no", "paid", "is_holdout", "pay_probability"
    )


def _build_visit_features(visit_count: Column) -> dict[str, Column]:
    """Build an indicator for each visit level (1, 2-3 and 4+ visits) and its interaction with each risk tier.

    Separate levels keep the effect and targeting of repeat visits from influencing the first-visit estimate. The
    interaction terms are scaled down so they are regularised more strongly: effects differ by tier only where
    enough accounts support a difference.
    """
    visit_level = F.least(log2_bucket(visit_count), F.lit(_VISIT_LEVELS[-1]))
    features = {}
    for level in _VISIT_LEVELS:
        features[f"visit_level_{level}"] = F.when(visit_level == level, 1.0)
        for tier in labels.RISK_TIERS.values():
            in_tier = (visit_level == level) & (F.col("risk_segment_1") == tier)
            features[f"visit_level_{level}_if_{tier.lower()}"] = F.when(
                in_tier, _INTERACTION_SCALE
            )
    return features


def score_first_visit(field_accounts: DataFrame) -> DataFrame:
    """Predict the payment probability of each unpaid, unvisited account with and without a first visit.

    A single model (an S-learner) is trained on the covariates and visit features, then scores each candidate
    under both scenarios. ``priority_no`` ranks the candidates by ``principal_uplift``, the uplift
    times the principal.

    Visits are not randomly assigned. The estimate controls for loan features, risk and calls, but not for
    confounders known only to officers, and it is biased upward where visits stop after the first because the
    account paid. Use it as a guide for prioritisation; ``score_from_trial`` has neither bias.
    """
    dataset = checkpoint(
        with_loan_features(field_accounts, "opening_bucket")
        .withColumns(
            {
                "calls": log2_bucket(F.col("call_intensity")),
                "paid": (~is_unpaid()).cast("int"),
            }
        )
        .select(*_OUTPUT_COLUMNS, *_COVARIATES, "visit_intensity", "paid")
    )
    visit_features = _build_visit_features(F.col("visit_intensity"))
    model = train_classifier(
        dataset.withColumns(visit_features), [*_COVARIATES, *visit_features], "paid"
    )

    candidates = dataset.filter((F.col("paid") == 0) & (F.col("visit_intensity") == 0))
    for output_col, visits in (("chance_unvisited", 0), ("chance_visited", 1)):
        candidates = model.with_chance(
            candidates.withColumns(_build_visit_features(F.lit(visits))),
            output_col,
            of=1,
        )
    return _rank_by_uplift(candidates)


def score_from_trial(candidates: DataFrame, participants: DataFrame) -> DataFrame:
    """Score uplift like ``score_first_visit``, but train one model per trial arm on loan features (a T-learner).

    The arms were randomised, so the uplift is the causal effect of sending an officer on payment within two weeks.
    """
    dataset = with_loan_features(participants, "dpd_bucket").select(
        "arm", *LOAN_FEATURES, F.col("paid").cast("int")
    )
    dataset = checkpoint(dataset)
    candidates = checkpoint(
        with_loan_features(candidates, "opening_bucket").select(
            *_OUTPUT_COLUMNS, *LOAN_FEATURES
        )
    )
    for output_col, arm in (
        ("chance_unvisited", CONTROL_ARM),
        ("chance_visited", VISIT_ARM),
    ):
        model = train_classifier(
            dataset.filter(F.col("arm") == arm), LOAN_FEATURES, "paid"
        )
        candidates = model.with_chance(candidates, output_col, of=1)
    return _rank_by_uplift(candidates)


def _rank_by_uplift(candidates: DataFrame) -> DataFrame:
    principal = F.greatest(finite_or_null(F.col("opening_pos")), F.lit(0.0))
    scored = (
        candidates.select(*_OUTPUT_COLUMNS, "chance_unvisited", "chance_visited")
        .withColumn("uplift", F.col("chance_visited") - F.col("chance_unvisited"))
        .withColumn("principal_uplift", F.col("uplift") * principal)
    )
    return number_rows(
        scored,
        [F.desc("principal_uplift"), F.desc("uplift"), "application_no"],
        "priority_no",
    )


def _with_risk_and_activity(accounts: DataFrame, input_dir: str) -> DataFrame:
    spark = accounts.sparkSession
    accounts = with_risk(accounts, read_table(spark, input_dir, RISK_SCRUB))
    return with_activity(accounts, read_contacts(spark, input_dir), REPORT_DATE)


@job
def payment_propensity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train an in-cycle payment model and score every account, holding out a fifth for evaluation."""
    accounts = read_table(spark, input_dir, LOAN_ACCOUNTS, *BASE_EXTRAS)
    return score_payment(_with_risk_and_activity(accounts, input_dir))


@job
def visit_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the payment uplift from a first visit for each unvisited open account, and rank by priority."""
    accounts = read_held_accounts(spark, input_dir, *BASE_EXTRAS).filter(is_in_field())
    return score_first_visit(_with_risk_and_activity(accounts, input_dir))


@job
def trial_visit_uplift(
    spark: SparkSession, input_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate visit uplift for each unvisited open account from the randomised trial, and rank by priority."""
    accounts = read_held_accounts(spark, input_dir, *BASE_EXTRAS).filter(is_open())
    account_activity = with_activity(
        accounts, read_contacts(spark, input_dir), report_date
    )
    participants = read_participants(spark, input_dir, report_date)
    return score_from_trial(
        account_activity.filter(F.col("visit_intensity") == 0), participants
    )
