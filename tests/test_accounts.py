from datetime import date

import pytest

from fieldreach.plans.accounts import activity, allocation, history, risk, status, table
from fieldreach.plans.contacts.log import with_parsed_times
from tests.support import (
    assert_matches_sql,
    contact,
    make_input_df,
    held,
    open_account,
    collect_sorted_tuples,
    list_visible_names,
    write_inputs,
)


@pytest.mark.parametrize(
    "query",
    [
        table.account_table,
        table.open_field_accounts,
        activity.contact_coverage,
        activity.dialer_stats,
        activity.ftd_counts,
        activity.latest_disposition,
        activity.ptp_classes,
        allocation.officer_allocation,
        risk.risk_segments,
        status.payment_status_update,
        history.payment_status_history,
    ],
)
def test_matches_sql(spark, query, input_dir):
    assert_matches_sql(query(spark, input_dir), query.__name__, input_dir)


def compute_activity(spark, account_ids, contacts, report_date=date(2025, 2, 5)):
    accounts_df = make_input_df(
        spark, "loan_accounts", [open_account(account_id) for account_id in account_ids]
    )
    return activity.with_activity(
        accounts_df,
        with_parsed_times(make_input_df(spark, "contact_log", contacts)),
        report_date,
    )


def test_uses_latest_disposition_even_when_null(spark):
    contacts = [
        contact("A", "01-Feb-2025", disposition="Dispute"),
        contact("A", "2025-01-31", disposition="Call Back"),
        contact("A", "2025-02-03", disposition="Missed"),
        contact("B", "2025-02-01", disposition="Dispute"),
        contact("B", "2025-02-02", disposition=None),
        contact("C", "soon", "23:00", disposition="no day"),
        contact("C", time="noon", disposition="no time"),
        contact("C", disposition="lower id"),
        contact("C", disposition="higher id"),
    ]
    assert collect_sorted_tuples(
        compute_activity(spark, "ABCD", contacts), "application_no", "disposition"
    ) == [
        ("A", "Dispute"),
        ("B", "No Feedback"),
        ("C", "lower id"),
        ("D", "No Feedback"),
    ]


def test_ftd_counts_day_before_report_date_in_all_date_formats(spark):
    date_strings = [
        "2024-02-29",
        " 2024-02-29 10:00:00",
        "29-FEB-2024",
        "02/29/2024",
        "29/02/2024",
    ]
    contacts = [
        contact("A", day) for day in [*date_strings, "2024-01-29", "2024-03-01", "29"]
    ]
    activity_df = compute_activity(spark, "A", contacts, report_date=date(2024, 3, 1))
    assert collect_sorted_tuples(activity_df, "total_ftd_calls", "call_intensity") == [
        (5, 8)
    ]


def test_classifies_promises_relative_to_report_date(spark):
    ptp_dates = {
        "A": "2025-02-04",
        "B": "2025-02-05",
        "C": "2025-02-06",
        "D": "1970-01-01",
        "E": "soon",
    }
    activity_df = compute_activity(
        spark,
        ptp_dates,
        [contact(account_id, ptp_date=day) for account_id, day in ptp_dates.items()],
    )
    ptp_types = [
        ptp_type
        for _, ptp_type in collect_sorted_tuples(
            activity_df, "application_no", "ptp_type"
        )
    ]
    assert ptp_types == ["Broken PTP", "Today’s PTP", "Future PTP", "NA", "NA"]


def test_duplicate_keys_do_not_fan_out_and_later_run_reports_broken_promise(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "in",
        loan_accounts=[open_account("A")],
        contact_log=[contact("A", ptp_date="2025-02-02", customer_name="ann o'neil")]
        * 2,
        allocations=[
            held("A", officer_emp_id="E1", allocation_status="Pending"),
            held("A", officer_emp_id="E2"),
        ],
        risk_scrub=[
            {"loan_acc_no": "A", "prediction": code} for code in ("ML H3", "H1")
        ],
        staff_roster=[
            {"employee_id": "E1", "job_role": role}
            for role in ("Area Manager", "Field Officer")
        ],
        delinquency_base=[
            {"application_no": "A", "pending_emi_count": count} for count in (2, 0, 0)
        ],
    )
    output_dir = tmp_path / "out"
    table.account_table(spark, input_dir, date(2025, 2, 1), str(output_dir))
    stored_df = table.account_table(spark, input_dir, date(2025, 2, 5), str(output_dir))
    columns = (
        "customer_name",
        "status",
        "ptp_type",
        "allocation_status",
        "risk_segment_1",
        "risk_segment_2",
    )
    assert collect_sorted_tuples(stored_df, *columns) == [
        ("Ann O'Neil", "Paid", "Broken PTP", "Managers Allocation", "Low", "H3")
    ]
    assert list_visible_names(output_dir) == ["account_table"]


def test_history_merges_consecutive_equal_statuses_and_uses_last_update_per_day(spark):
    paid_counts = [
        ("06", "0"),
        ("07", "0"),
        ("07", "1"),
        ("09", "2"),
        ("12", "0"),
        ("13", None),
    ]
    updates = [
        {
            "file_name": f"Export {day}-Feb-2025",
            "application_no": "A",
            "paid_emi_count": count,
        }
        for day, count in paid_counts
    ]
    accounts_df = make_input_df(spark, "loan_accounts", [open_account("A")])
    assert collect_sorted_tuples(
        history.build_status_history(
            accounts_df,
            make_input_df(spark, "account_updates", updates),
            date(2025, 2, 5),
        )
    ) == [
        ("A", date(2025, 2, 5), date(2025, 2, 7), "Unpaid"),
        ("A", date(2025, 2, 7), date(2025, 2, 12), "Paid"),
        ("A", date(2025, 2, 12), None, "Unpaid"),
    ]
