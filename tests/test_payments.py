import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from fieldreach.plans.payments import attribution, collection, ledger, trial
from fieldreach.storage.files import Files
from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    contact,
    append_input_file,
    open_account,
    outage,
    collect_sorted_tuples,
    list_visible_names,
    write_inputs,
)


def make_payment(application_no, day=1, amount=100.0, **overrides):
    return {
        "application_no": application_no,
        "paid_on": date(2025, 2, day),
        "amount": amount,
        **overrides,
    }


@pytest.mark.parametrize(
    "query",
    [
        ledger.load_payments,
        collection.daily_collection_run,
        attribution.payment_attribution,
        attribution.agent_collections,
        trial.visit_trial_effect,
    ],
)
def test_matches_sql(spark, query, input_dir):
    assert_matches_sql(query(spark, input_dir), query.__name__, input_dir)


def test_ledger_handles_out_of_order_payments_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "IDS_PER_RANGE", 300)
    payments = generate_messy_tables(seed=2)["payments"]
    random.Random(0).shuffle(payments)
    input_dir = write_inputs(tmp_path / "in", payments=payments[0::2])
    ledger.load_payments(spark, input_dir, output_dir=str(tmp_path))
    append_input_file(input_dir, "payments", payments[1::2])
    with outage(Files, "rename"):
        ledger.load_payments(spark, input_dir, output_dir=str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            ledger.load_payments(spark, input_dir, output_dir=str(tmp_path)),
            "load_payments",
            input_dir,
        )
    assert len(list_visible_names(tmp_path / "ledger/commits")) == 2


def test_reversals_and_later_report_date_rewrite_only_affected_id_ranges(
    spark, tmp_path, monkeypatch
):
    def load_accepted_payments(day):
        ledger.load_payments(spark, input_dir, date(2025, 2, day), str(tmp_path))
        return ledger.read_accepted_payments(spark, str(tmp_path))

    monkeypatch.setattr(ledger, "IDS_PER_RANGE", 10)
    initial_payments = [
        make_payment("A", payment_id=1),
        make_payment("B", payment_id=11),
        make_payment("C", day=6, payment_id=21),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        payments=[*initial_payments, make_payment("D", payment_id=31, reverses_id=41)],
    )
    before_df = load_accepted_payments(5)
    assert collect_sorted_tuples(before_df, "payment_id") == [(1,), (11,)]
    append_input_file(
        input_dir,
        "payments",
        [
            make_payment("D", payment_id=41),
            make_payment(None, payment_id=42, reverses_id=11),
        ],
    )
    assert collect_sorted_tuples(load_accepted_payments(5), "payment_id") == [(1,)]
    after_df = load_accepted_payments(6)
    assert collect_sorted_tuples(after_df, "payment_id") == [(1,), (21,)]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_collection_run_reports_status_conflicts_and_unmatched_payments_and_overwrites_only_target_month(
    spark, tmp_path
):
    accounts = [
        open_account("A"),
        open_account("B"),
        *(open_account(application_no, paid_emi_count=1) for application_no in "CD"),
    ]
    payments = [
        make_payment("A", 4, 1.0),
        make_payment("A", 2, 2.0),
        make_payment("B", 1),
        make_payment("D", 3),
        make_payment("stray", 3),
    ]
    input_dir = write_inputs(tmp_path / "in", loan_accounts=accounts, payments=payments)
    (tmp_path / "out" / "Collections Jan-2025" / "earlier").mkdir(parents=True)
    for start_day in (1, 2):
        collection.daily_collection_run(
            spark, input_dir, date(2025, 2, start_day), output_dir=str(tmp_path / "out")
        )

    def read_output(table_name, *columns):
        table = pq.read_table(
            tmp_path / "out" / "Collections Feb-2025" / table_name,
            columns=["application_no", *columns],
        )
        return sorted(zip(*table.to_pydict().values()))

    assert read_output("accounts", "collected") == [
        ("A", 3.0),
        ("B", 0.0),
        ("C", 0.0),
        ("D", 100.0),
    ]
    assert read_output("contradicted_accounts", "status") == [
        ("A", "Unpaid"),
        ("C", "Paid"),
    ]
    assert read_output("unmatched_payments") == [("stray",)]
    assert list_visible_names(tmp_path / "out" / "Collections Jan-2025") == ["earlier"]


def test_attributes_payment_to_latest_successful_contact_within_seven_days(
    spark, tmp_path
):
    contacts = [contact("A", day) for day in ("2025-01-27", "2025-01-28", "2025-02-05")]
    contacts += [
        contact("A", "2025-02-04", disposition="Missed"),
        contact("A", "2025-01-28", time=None),
    ]
    input_dir = write_inputs(
        tmp_path,
        contact_log=contacts,
        payments=[make_payment("A", 4), make_payment("B", 4)],
    )
    attribution_rows = collect_sorted_tuples(
        attribution.payment_attribution(spark, input_dir),
        "candidates",
        "contact_id",
        "days_to_pay",
    )
    assert attribution_rows == [(0, None, None), (2, 2, 7)]


def test_attribution_deduplicates_contacts_and_preserves_ids_and_nulls(spark, tmp_path):
    min_long, max_long = -(2**63), 2**63 - 1
    duplicate_contact = contact("A", time=None, channel="Visit", contact_id=min_long)
    contacts = [
        duplicate_contact,
        duplicate_contact,
        contact("A", time=None, agent_emp_id="E1"),
        contact("A", None),
        contact(None),
    ]
    contacts += [
        contact("B", contact_id=max_long, agent_emp_id=""),
        contact("C", contact_id=None),
    ]
    payments = [
        make_payment("A", 1),
        make_payment("A", 1),
        make_payment("A", 3),
        make_payment("B", 2),
        make_payment("C", 1),
        make_payment(None),
    ]
    input_dir = write_inputs(tmp_path, contact_log=contacts, payments=payments)
    assert collect_sorted_tuples(
        attribution.payment_attribution(spark, input_dir).drop(
            "application_no", "paid_on", "amount"
        )
    ) == [
        (1, 2, min_long, "Visit", None, 0),
        (2, 2, min_long, "Visit", None, 0),
        (3, 2, min_long, "Visit", None, 2),
        (4, 1, max_long, "Call", "", 1),
        (5, 0, None, "Call", None, 0),
    ]


def test_payments_are_unattributed_when_contact_log_is_empty(spark, tmp_path):
    attribution_df = attribution.payment_attribution(
        spark, write_inputs(tmp_path, payments=[make_payment("A")])
    )
    assert collect_sorted_tuples(
        attribution_df, "payment_id", "candidates", "contact_id"
    ) == [(1, 0, None)]


def test_trial_without_participants_returns_only_overall_row(spark, empty_dir):
    assert collect_sorted_tuples(trial.visit_trial_effect(spark, empty_dir)) == [
        ("all", None, *[0] * 6, None, None)
    ]
