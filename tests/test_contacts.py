from datetime import date

import pytest

from fieldreach.plans.contacts import (
    dialer,
    log,
    profile,
    promises,
    quality,
    reach,
    sequences,
)
from fieldreach.statements import statement
from tests.support import (
    assert_matches_sql,
    contact,
    make_input_df,
    open_account,
    run_sql,
    settings,
    collect_sorted_tuples,
)

REPORT_DATE = date(2025, 2, 5)


@pytest.mark.parametrize(
    "query",
    [
        log.lenient_dates,
        profile.latest_contact,
        quality.late_contact_restatement,
        quality.repeated_contacts,
        dialer.dialer_connect_by_hour,
        dialer.missed_call_followup,
        sequences.contact_gaps,
        sequences.disposition_transitions,
        promises.ptp_outcomes,
    ],
)
def test_matches_sql_in_non_utc_time_zone(spark, query, input_dir):
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(query(spark, input_dir), query.__name__, input_dir)


def make_contacts_df(spark, rows):
    return log.with_parsed_times(make_input_df(spark, "contact_log", rows))


def test_duplicate_detection_uses_null_safe_equality_on_raw_values(spark):
    redelivered_row = contact("A", contact_id=0)
    blank_row = contact("", None, None, "Visit")
    overrides = {
        "contact_date": "01-Feb-2025",
        "contact_time": "10:00:00",
        "disposition": "",
        "agent_emp_id": "",
    }
    distinct_rows = [
        contact("A", channel="Visit"),
        *(contact("A") | {column: value} for column, value in overrides.items()),
    ]
    ignored_rows = [
        contact(None),
        contact("A", channel=None),
        contact("A", channel="call"),
    ] * 2
    rows = [
        redelivered_row,
        redelivered_row,
        redelivered_row,
        contact("A"),
        *distinct_rows,
        blank_row,
        blank_row,
        contact("B"),
        *ignored_rows,
    ]
    assert collect_sorted_tuples(
        quality.find_duplicate_contacts(make_contacts_df(spark, rows))
    ) == [("", 2, 1, 0, 1), ("A", 9, 6, 2, 1)]
    assert (
        collect_sorted_tuples(
            quality.find_duplicate_contacts(make_contacts_df(spark, []))
        )
        == []
    )


def test_followup_window_includes_three_day_boundary_and_excludes_same_second(spark):
    rows = [
        contact("A", "2025-02-01", "09:59:59", disposition="Missed"),
        contact("A", "2025-02-01", "10:00:00", disposition="Missed"),
        contact("A", "2025-02-04", "10:00:00", "Visit", disposition="Missed"),
        contact("A", "2025-02-04", "10:00:00", disposition="Connected"),
    ]
    followups_df = dialer.find_missed_call_followups(make_contacts_df(spark, rows))
    assert collect_sorted_tuples(
        followups_df, "contact_id", "followup_id", "wait_seconds"
    ) == [
        (1, None, None),
        (2, 3, 72 * 3600),
        (3, None, None),
    ]


def test_gaps_and_streaks_count_days_not_contacts(spark):
    days = [
        "2025-01-20",
        "2025-01-30",
        "2025-01-31",
        "2025-01-31",
        "2025-02-01",
        "2025-02-03",
        "2025-02-06",
    ]
    accounts_df = make_input_df(
        spark, "loan_accounts", [open_account("A"), open_account("B")]
    )
    gaps_df = sequences.measure_gaps(
        accounts_df,
        make_contacts_df(spark, [contact("A", day) for day in days]),
        REPORT_DATE,
    )
    assert collect_sorted_tuples(gaps_df) == [
        ("A", 5, date(2025, 1, 20), date(2025, 2, 3), 2, 10, 3),
        ("B", 0, None, None, None, None, 0),
    ]


def test_each_promise_gets_first_matching_outcome(spark):
    expected_outcomes = {
        ("2025-01-06", "2025-01-08"): "kept",
        ("2025-01-10", "2025-01-12"): "renewed",
        ("2025-01-12", "2025-01-15"): "broken",
        ("2025-01-12", "2025-01-18"): "broken",
        ("2025-01-19", "2025-02-05"): "open",
    }
    rows = [
        contact("A", contact_date, ptp_date=due_date)
        for contact_date, due_date in [*expected_outcomes, ("2025-01-20", "2025-01-19")]
    ]
    accounts_df = make_input_df(
        spark, "loan_accounts", [open_account("A", last_payment_date=date(2025, 1, 8))]
    )
    outcomes_df = promises.resolve_promise_outcomes(
        accounts_df, make_contacts_df(spark, rows), REPORT_DATE
    )
    assert {
        (str(row.contact_day), str(row.ptp_day)): row.outcome
        for row in outcomes_df.collect()
    } == expected_outcomes


def test_reach_is_estimated_within_five_percent(spark, input_dir):
    exact_rows = run_sql(statement("exact_accounts_reached"), input_dir).to_pylist()
    estimates = {
        row[:2]: row
        for row in reach.approx_accounts_reached(spark, input_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["contact_day"], expected["channel"]]
        for column in ("day_accounts", "accounts_to_date"):
            assert estimate[column] >= 1 and abs(
                estimate[column] - expected[column]
            ) <= max(0.05 * expected[column], 2)


def test_reach_counts_empty_string_account_id(spark):
    estimates_df = reach.estimate_reach(make_contacts_df(spark, [contact("")]))
    assert collect_sorted_tuples(
        estimates_df, "channel", "day_accounts", "accounts_to_date"
    ) == [("Any", 1, 1), ("Call", 1, 1)]


def test_finds_all_overcontacted_accounts_with_counts_within_error_bound(
    spark, data_dir, messy_dir, empty_dir
):
    exact_sql = """
        SELECT application_id, count(*) AS contacts FROM contact_log
        WHERE application_id IS NOT NULL AND feedback_type IN ('Call', 'Visit') GROUP BY ALL
    """
    for input_dir in (str(data_dir / "sf0.1"), messy_dir, empty_dir):
        exact_counts = dict(zip(*run_sql(exact_sql, input_dir).to_pydict().values()))
        total = sum(exact_counts.values())
        heavy_hitters = collect_sorted_tuples(
            reach.approx_overcontacted_accounts(spark, input_dir)
        )
        assert {
            key for key, count in exact_counts.items() if count > total / 10_000
        } <= {key for key, _, _ in heavy_hitters}
        for key, estimate, reported_total in heavy_hitters:
            assert (
                exact_counts[key] >= total / 20_000 >= abs(estimate - exact_counts[key])
                and reported_total == total
            )
