import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldreach.models import propensity, remarks, risk_tier, work_styles
from fieldreach.models.classifier import train_classifier
from fieldreach.statements import statement
from tests.support import (
    make_df_from_columns,
    make_input_df,
    run_sql,
    collect_sorted_tuples,
)


def as_pandas(df):
    return df.toArrow().to_pandas()


def held_out(scored_pdf, label_col):
    """Return the holdout rows, asserting that all are labelled and make up about 20% of the labelled data."""
    assert not scored_pdf.is_holdout[scored_pdf[label_col].isna()].any()
    assert 0.15 <= scored_pdf.is_holdout[scored_pdf[label_col].notna()].mean() <= 0.25
    return scored_pdf[scored_pdf.is_holdout]


def test_payment_propensity_auc_and_calibration_on_holdout(spark, sample_dir):
    holdout_pdf = held_out(
        as_pandas(propensity.payment_propensity(spark, sample_dir)), "paid"
    )
    positive_scores, negative_scores = (
        holdout_pdf.pay_probability[holdout_pdf.paid == label].to_numpy()
        for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.68
    assert holdout_pdf.pay_probability.mean() == pytest.approx(
        holdout_pdf.paid.mean(), abs=0.08
    )


def test_tier_imputation_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    scored_pdf = as_pandas(risk_tier.risk_tier_imputation(spark, sample_dir))
    holdout_pdf = held_out(scored_pdf, "known_tier")
    baseline = holdout_pdf.known_tier.value_counts(normalize=True).max()
    assert (
        holdout_pdf.predicted_tier == holdout_pdf.known_tier
    ).mean() >= baseline + 0.12
    assert scored_pdf.final_tier.equals(
        scored_pdf.known_tier.fillna(scored_pdf.predicted_tier)
    )


def test_disposition_classifier_accuracy_on_holdout(spark, sample_dir):
    holdout_pdf = held_out(
        as_pandas(remarks.disposition_from_remarks(spark, sample_dir)), "disposition"
    )
    assert (holdout_pdf.predicted_disposition == holdout_pdf.disposition).mean() >= 0.7


def test_models_score_all_accounts_despite_missing_and_extreme_values(spark, messy_dir):
    application_nos = sorted(
        run_sql("SELECT application_no FROM loan_accounts", messy_dir)[0].to_pylist()
    )
    propensity_pdf = as_pandas(propensity.payment_propensity(spark, messy_dir))
    assert (
        sorted(propensity_pdf.application_no) == application_nos
        and propensity_pdf.pay_probability.between(0, 1).all()
    )
    tiers_pdf = as_pandas(risk_tier.risk_tier_imputation(spark, messy_dir))
    assert (
        sorted(tiers_pdf.application_no) == application_nos
        and tiers_pdf.predicted_tier.isin(["Low", "Medium", "High"]).all()
    )


def test_disposition_classifier_uses_full_text_ignores_case_and_deduplicates(spark):
    # These remarks are synthetic test data.
    labelled_rows = [{"remarks": "will pay", "disposition": "Promise"}] * 30
    labelled_rows += [{"remarks": "locked", "disposition": "Away"}] * 10
    unlabelled_remarks = [
        "LOCKED",
        "12 \n" * 5000 + "locked",
        "Will Pay",
        "???",
        " ",
        "",
        None,
    ]
    contacts = (
        labelled_rows
        + [
            {"contact_id": 100 + i, "remarks": remark}
            for i, remark in enumerate(unlabelled_remarks)
        ]
        * 2
    )
    predictions_df = remarks.suggest_dispositions(
        make_input_df(spark, "contact_log", contacts)
    ).where("contact_id >= 100")
    assert collect_sorted_tuples(
        predictions_df, "contact_id", "predicted_disposition"
    ) == [
        (100, "Away"),
        (101, "Away"),
        (102, "Promise"),
        (103, "Promise"),
    ]


def test_disposition_classifier_supports_high_cardinality_labels(spark):
    contacts = [
        {"remarks": "x" * i, "disposition": f"label {i}"} for i in range(1, 101)
    ] * 10
    holdout_pdf = held_out(
        as_pandas(
            remarks.suggest_dispositions(make_input_df(spark, "contact_log", contacts))
        ),
        "disposition",
    )
    assert (
        holdout_pdf.predicted_disposition.equals(holdout_pdf.disposition)
        and holdout_pdf.disposition.nunique() > 64
    )


def test_holdout_labels_do_not_leak_into_training(spark):
    contacts = [{"remarks": "x" * i, "disposition": f"label {i}"} for i in range(1, 41)]
    scored_pdf = as_pandas(
        remarks.suggest_dispositions(make_input_df(spark, "contact_log", contacts))
    )
    assert scored_pdf.is_holdout.any()
    assert (
        (scored_pdf.predicted_disposition == scored_pdf.disposition)
        == ~scored_pdf.is_holdout
    ).all()


@pytest.mark.parametrize(
    ("taught", "label", "chance"),
    [("false", None, 0.5), ("y = 0", "0", 0), ("y = 1", "1", 1)],
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    spark, taught, label, chance
):
    df = make_df_from_columns(spark, x=["a", "b"], y=[0, 1])
    model = train_classifier(df.where(taught), ["x"], "y")
    predictions_df = model.with_chance(
        model.with_prediction(df, "answer"), "chance", of=1
    )
    assert (
        collect_sorted_tuples(predictions_df, "answer", "chance")
        == [(label, chance)] * 2
    )


def make_field_accounts_df(spark, high_risk, visits, paid):
    return make_df_from_columns(
        spark,
        application_no=np.arange(len(paid)).astype(str),
        risk_segment_1=np.where(high_risk, "High", "Low"),
        visit_intensity=visits.astype(int),
        status=np.where(paid, "Paid", "Unpaid"),
    ).selectExpr(
        "*",
        "risk_segment_1 AS zone_name",
        "1000D AS opening_pos",
        *(f"0 AS {column}" for column in ("opening_bucket", "mob", "call_intensity")),
        *(
            f"'' AS {column}"
            for column in (
                "officer_emp_id",
                "bounce_status",
                "category",
                "risk_segment_2",
            )
        ),
    )


def test_uplift_recovers_treatment_effect_despite_confounding(spark):
    """High-risk accounts are visited more and pay less often. A visit adds 15 points to their payment rate only."""
    rng, num_rows = np.random.default_rng(0), 60_000
    high_risk = rng.random(num_rows) < 0.5
    visited = rng.random(num_rows) < np.where(high_risk, 0.8, 0.2)
    paid = rng.random(num_rows) < np.where(high_risk, 0.2 + 0.15 * visited, 0.7)
    assert paid[visited].mean() < paid[~visited].mean()

    scored_pdf = as_pandas(
        propensity.score_first_visit(
            make_field_accounts_df(spark, high_risk, visited, paid)
        )
    )
    uplift = scored_pdf.groupby("zone_name").uplift.mean()
    assert uplift["High"] == pytest.approx(0.15, abs=0.03)
    assert uplift["Low"] == pytest.approx(0.0, abs=0.03)


@pytest.mark.parametrize(
    "per_later_visit", [0.0, -0.05], ids=["adding nothing", "going to non-payers"]
)
def test_uplift_isolates_first_visit_effect_from_later_visits(spark, per_later_visit):
    rng, num_rows = np.random.default_rng(1), 60_000
    visits = rng.integers(0, 9, num_rows)
    paid = rng.random(num_rows) < 0.3 + 0.15 * (
        visits > 0
    ) + per_later_visit * np.maximum(visits - 1, 0)
    scored_pdf = as_pandas(
        propensity.score_first_visit(
            make_field_accounts_df(spark, rng.random(num_rows) < 0.5, visits, paid)
        )
    )
    assert scored_pdf.uplift.mean() == pytest.approx(0.15, abs=0.03)


def test_trial_uplift_estimates_treatment_effect_per_segment(spark):
    rng, num_rows = np.random.default_rng(2), 40_000
    high_risk, treated = rng.random((2, num_rows)) < 0.5
    paid = rng.random(num_rows) < np.where(high_risk, 0.2 + 0.15 * treated, 0.6)
    accounts_df = make_field_accounts_df(spark, high_risk, treated, paid).withColumn(
        "category", F.col("zone_name")
    )
    participants_df = accounts_df.selectExpr(
        "*",
        "0 AS dpd_bucket",
        "if(visit_intensity = 1, 'Visit', 'Control') AS arm",
        "status = 'Paid' AS paid",
    )
    uplift = (
        as_pandas(propensity.score_from_trial(accounts_df.limit(50), participants_df))
        .groupby("zone_name")
        .uplift.mean()
    )
    assert uplift.to_dict() == pytest.approx({"High": 0.15, "Low": 0.0}, abs=0.02)


@pytest.mark.parametrize(
    "model", [propensity.visit_uplift, propensity.trial_visit_uplift]
)
def test_ranks_all_unvisited_open_accounts_by_principal_uplift(spark, input_dir, model):
    unvisited_pdf = (
        run_sql(statement("open_field_accounts"), input_dir)
        .to_pandas()
        .query("visit_intensity == 0")
    )
    ranked_pdf = as_pandas(model(spark, input_dir)).sort_values("priority_no")
    assert sorted(ranked_pdf.application_no) == sorted(unvisited_pdf.application_no)
    assert ranked_pdf.priority_no.tolist() == list(range(1, len(ranked_pdf) + 1))
    assert (
        ranked_pdf.uplift.between(-1, 1).all()
        and ranked_pdf.principal_uplift.is_monotonic_decreasing
    )


def test_four_officer_segments_explain_at_least_half_of_variance(spark, sample_dir):
    officers_pdf = (
        as_pandas(work_styles.officer_work_segments(spark, sample_dir))
        .set_index("officer_emp_id")
        .sort_index()
    )
    accounts_pdf = run_sql(statement("open_field_accounts"), sample_dir).to_pandas()
    flags = accounts_pdf[["call_coverage", "visit_coverage"]].assign(
        repeated=accounts_pdf.total_intensity > 1
    )
    rates = officers_pdf[list(work_styles.RATE_COLUMNS)]
    assert np.allclose(rates, flags.groupby(accounts_pdf.officer_emp_id).mean())

    by_segment = rates.groupby(officers_pdf.segment_no)
    assert list(by_segment.groups) == [0, 1, 2, 3]
    assert by_segment.mean().sum(axis=1).is_monotonic_increasing
    assert ((rates - by_segment.transform("mean")) ** 2).sum().sum() <= (
        (rates - rates.mean()) ** 2
    ).sum().sum() / 2


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    calls = [0, 0, 1]
    accounts_df = make_df_from_columns(
        spark,
        officer_emp_id=list("ABC"),
        call_coverage=calls,
        visit_coverage=[0] * 3,
        total_intensity=calls,
    )
    assert collect_sorted_tuples(
        work_styles.segment_officers(accounts_df), "segment_no"
    ) == [(0,), (0,), (1,)]
    assert collect_sorted_tuples(
        work_styles.segment_officers(accounts_df.where("call_coverage = 1")),
        "segment_no",
    ) == [(0,)]
    assert (
        collect_sorted_tuples(work_styles.segment_officers(accounts_df.where("false")))
        == []
    )
