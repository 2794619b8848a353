import os
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from time import monotonic, sleep

import pytest

from fieldreach.cycle import REPORT_DATE
from fieldreach.plans.contacts.log import with_parsed_times
from fieldreach.plans.reports.coverage import report_zone
from fieldreach.storage.files import Files
from fieldreach.streaming import (
    bursts,
    contacts,
    counts,
    ingest,
    payments,
    sinks,
    zones,
)
from fieldreach.streaming.sinks import StreamConfig
from tests.messy import generate_messy_tables
from tests.support import (
    InjectedFailure,
    assert_same_tables,
    contact,
    append_input_file,
    make_input_df,
    held,
    open_account,
    outage,
    corrupt_table_files,
    collect_sorted_tuples,
    utc,
    write_inputs,
)

# (streaming job, source table, name of the reference SQL query for its final result)
STREAMS = [
    (ingest.stream_contact_ingest, "contact_log", "distinct_contacts"),
    (contacts.stream_contact_profile, "contact_log", "contact_counts"),
    (contacts.stream_latest_disposition, "contact_log", "latest_feedback"),
    (zones.stream_daily_zone_activity, "contact_log", "daily_zone_activity"),
    (zones.stream_zone_coverage, "contact_log", "report_zone"),
    (bursts.stream_call_bursts, "contact_log", "call_bursts"),
    (payments.stream_payment_status, "account_updates", "current_payment_status"),
]
ONE_FILE_PER_BATCH = StreamConfig(files_per_batch=1, rewrite_every=2)

# For reading each stream's output from another session: (reader function, *arguments after the output directory).
READERS = {
    ingest.stream_contact_ingest: (ingest.read_live_contacts,),
    contacts.stream_contact_profile: (contacts.read_live_profiles, REPORT_DATE),
    contacts.stream_latest_disposition: (contacts.read_live_feedback,),
    zones.stream_daily_zone_activity: (zones.read_live_zone_activity,),
    zones.stream_zone_coverage: (zones.read_live_zone_report, REPORT_DATE),
    bursts.stream_call_bursts: (bursts.read_live_bursts,),
    payments.stream_payment_status: (payments.read_live_statuses,),
}


def inject_failure_before_commit(monkeypatch, failing_batch_id):
    """Inject a failure after a micro-batch is written but before Spark commits it, forcing a replay on restart."""
    run_batches = sinks.run_batches

    def run_batches_with_failure(stream, handle, folder, pace):
        def process_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InjectedFailure("stopped by the test")

        run_batches(stream, process_then_fail, folder, pace)

    monkeypatch.setattr(sinks, "run_batches", run_batches_with_failure)
    monkeypatch.setattr(ingest, "run_batches", run_batches_with_failure)


def test_replays_batch_after_failed_commit(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", contact_log=[contact("A")])
    with outage(Files, "rename"):
        contacts.stream_contact_profile(spark, input_dir, output_dir=str(tmp_path))
    profile = contacts.stream_contact_profile(
        spark, input_dir, output_dir=str(tmp_path)
    )
    assert collect_sorted_tuples(profile, "application_id", "call_intensity") == [
        ("A", 1)
    ]


def test_ingest_resumes_without_duplicates_after_failure_between_date_partitions(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "in",
        contact_log=[contact("A", received_at=utc(2025, 2, day)) for day in (1, 2)],
    )
    with outage(Files, "rename", on_call=2):
        ingest.stream_contact_ingest(spark, input_dir, str(tmp_path))
    assert collect_sorted_tuples(
        ingest.read_live_contacts(spark, str(tmp_path)), "contact_id"
    ) == [(1,)]
    assert collect_sorted_tuples(
        ingest.stream_contact_ingest(spark, input_dir, str(tmp_path)), "contact_id"
    ) == [(1,), (2,)]


def test_ingest_ignores_uncommitted_files_from_killed_run(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", contact_log=[contact("A")])
    ingest.stream_contact_ingest(spark, input_dir, str(tmp_path / "clean"))
    orphaned_task_dir = (
        tmp_path / "killed/landed_contacts/table/_temporary/0/task_1_0000_m_000000"
    )
    shutil.copytree(tmp_path / "clean/landed_contacts/table", orphaned_task_dir)
    assert collect_sorted_tuples(
        ingest.stream_contact_ingest(spark, input_dir, str(tmp_path / "killed")),
        "contact_id",
    ) == [(1,)]


def test_restart_without_new_contacts_picks_up_new_accounts(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", loan_accounts=[open_account("A")], contact_log=[contact("A")]
    )
    assert collect_sorted_tuples(
        zones.stream_zone_coverage(spark, input_dir, output_dir=str(tmp_path)),
        "call_coverage",
    ) == [(0,)]
    append_input_file(input_dir, "allocations", [held("A")])
    assert collect_sorted_tuples(
        zones.stream_zone_coverage(spark, input_dir, output_dir=str(tmp_path)),
        "call_coverage",
    ) == [(1,), (1,)]


def test_ingests_late_file_with_old_modification_time(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", contact_log=[contact("A")])
    ingest.stream_contact_ingest(spark, input_dir, str(tmp_path))
    append_input_file(input_dir, "contact_log", [contact("B", contact_id=2)])
    late_file = tmp_path / "in/contact_log.parquet/part-001.parquet"
    month_old_mtime = late_file.stat().st_mtime - 30 * 24 * 3600
    os.utime(late_file, (month_old_mtime, month_old_mtime))
    assert collect_sorted_tuples(
        ingest.stream_contact_ingest(spark, input_dir, str(tmp_path)), "application_id"
    ) == [("A",), ("B",)]


def test_running_stream_output_is_readable_as_files_arrive(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", contact_log=[contact("A", disposition="Call Back")]
    )

    def wait_for(disposition):
        deadline = monotonic() + 120
        while collect_sorted_tuples(
            contacts.read_live_feedback(spark, str(tmp_path)), "disposition"
        ) != [(disposition,)]:
            assert monotonic() < deadline and not stream_future.done()
            sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            contacts.stream_latest_disposition,
            spark,
            input_dir,
            str(tmp_path),
            StreamConfig(every="1 second"),
        )
        try:
            wait_for("Call Back")
            append_input_file(
                input_dir,
                "contact_log",
                [contact("A", "2025-02-02", contact_id=2, disposition="Dispute")],
            )
            wait_for("Dispute")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_tuples(stream_future.result(), "disposition") == [
        ("Dispute",)
    ]


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "contact_log.parquet").mkdir()
    assert contacts.stream_latest_disposition(spark, str(tmp_path)).count() == 0
    assert ingest.stream_contact_ingest(spark, str(tmp_path)).count() == 0


def test_late_arriving_call_merges_two_bursts(spark, tmp_path):
    first_day_calls = [
        contact("A", "2025-02-01", time) for time in ("23:00", "23:10", "23:30")
    ]
    second_day_calls = [
        contact("A", "2025-02-02", time)
        for time in ("00:30", "00:30", "00:31", "01:01:01")
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        contact_log=[*first_day_calls, *second_day_calls, contact("A", "2031-01-01")],
    )
    assert collect_sorted_tuples(
        bursts.stream_call_bursts(spark, input_dir, str(tmp_path)), "calls"
    ) == [(3,), (3,)]

    append_input_file(
        input_dir,
        "contact_log",
        [contact("A", "2025-02-02", "00:00", contact_id=99, disposition="Connected")],
    )
    assert collect_sorted_tuples(
        bursts.stream_call_bursts(spark, input_dir, str(tmp_path)), "calls", "connected"
    ) == [(7, 1)]


def test_reversal_reopens_account_and_stale_export_is_ignored(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", loan_accounts=[open_account("A")])
    for row_no, (day, paid_emi_count, expected_status) in enumerate(
        [("06", "1", "Paid"), ("09", "0", "Unpaid"), ("07", "2", "Unpaid")]
    ):
        export_row = {
            "row_no": row_no,
            "file_name": f"Export {day}-Feb-2025",
            "application_no": "A",
        }
        append_input_file(
            input_dir,
            "account_updates",
            [export_row | {"paid_emi_count": paid_emi_count}],
        )
        assert collect_sorted_tuples(
            payments.stream_payment_status(spark, input_dir, str(tmp_path)), "status"
        ) == [(expected_status,)]


def test_account_with_no_pending_emis_appears_as_paid_after_first_export(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "in",
        delinquency_base=[{"application_no": "A", "pending_emi_count": 0}],
    )
    assert (
        collect_sorted_tuples(
            payments.stream_payment_status(spark, input_dir, str(tmp_path))
        )
        == []
    )
    export_row = {
        "file_name": "Export 06-Feb-2025",
        "application_no": "A",
        "paid_emi_count": "0",
    }
    append_input_file(input_dir, "account_updates", [export_row])
    assert collect_sorted_tuples(
        payments.stream_payment_status(spark, input_dir, str(tmp_path)), "status"
    ) == [("Paid",)]


@pytest.mark.parametrize(
    ("stream", "batch_job"),
    [
        (zones.stream_zone_coverage, report_zone),
        (contacts.stream_contact_profile, contacts.stream_contact_profile),
    ],
)
def test_changing_report_date_does_not_reread_contact_log(
    spark, tmp_path, stream, batch_job
):
    input_dir = write_inputs(tmp_path / "in", **generate_messy_tables(seed=4))
    new_report_date = date(2025, 2, 6)
    expected = batch_job(spark, input_dir, new_report_date).toArrow()
    stream(spark, input_dir, REPORT_DATE, str(tmp_path))
    corrupt_table_files(input_dir, "contact_log")
    assert_same_tables(
        stream(spark, input_dir, new_report_date, str(tmp_path)).toArrow(), expected
    )


def test_each_account_has_one_cycle_total_row_regardless_of_contact_dates(spark):
    def collect_daily_counts(rows):
        return collect_sorted_tuples(
            counts.count_by_day(
                counts.select_count_inputs(
                    with_parsed_times(make_input_df(spark, "contact_log", rows))
                )
            )
        )

    duplicate_contact = contact("A", disposition="Connected", contact_id=0)
    edge_cases = [
        contact("A", None, channel="Visit"),
        contact("", None),
        contact("B", channel=None),
        contact(None),
    ]
    assert collect_daily_counts(
        [duplicate_contact, duplicate_contact, *edge_cases]
    ) == [
        ("", None, 1, 0, 0, 0, 0, 0, 0),
        ("A", None, 2, 1, 2, 2, 0, 0, 0),
        ("A", date(2025, 2, 1), 0, 0, 0, 0, 2, 2, 0),
        ("B", None, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert collect_daily_counts([]) == []


def test_later_batches_increment_daily_zone_counts_without_double_counting_coverage(
    spark, tmp_path
):
    duplicate_contact = contact("A", "2025-02-04", contact_id=0)
    account_tables = {
        "loan_accounts": [open_account("A"), open_account("B", zone_name=None)],
        "allocations": map(held, "AB"),
    }
    input_dir = write_inputs(
        tmp_path / "in",
        **account_tables,
        contact_log=[contact("A", None), contact("B"), contact(None)],
    )
    append_input_file(input_dir, "contact_log", [duplicate_contact])
    append_input_file(input_dir, "contact_log", [])
    append_input_file(input_dir, "contact_log", [duplicate_contact])
    report = zones.stream_zone_coverage(
        spark, input_dir, output_dir=str(tmp_path), pace=ONE_FILE_PER_BATCH
    )
    assert (
        collect_sorted_tuples(
            report, "accounts", "call_coverage", "total_ftd_calls", "call_intensity"
        )
        == [(1, 1, 2, 3.0)] * 2
    )


def test_single_day_batch_writes_only_its_partition_and_read_skips_slot_files(
    spark, tmp_path
):
    times = "10:00", "10:10", "10:20", "15:00"
    calls = [
        contact("A", f"2025-02-0{day}", time) for day in (1, 2, 3) for time in times
    ]
    input_dir = write_inputs(tmp_path / "in", contact_log=calls)
    bursts.stream_call_bursts(spark, input_dir, str(tmp_path))
    append_input_file(
        input_dir, "contact_log", [contact("A", "2025-02-02", "10:50", contact_id=99)]
    )
    with outage(Files, "rename", on_call=2):
        bursts.stream_call_bursts(spark, input_dir, str(tmp_path))
    bursts_df = bursts.stream_call_bursts(spark, input_dir, str(tmp_path))
    assert collect_sorted_tuples(bursts_df, "calls") == [(3,), (3,), (4,)]
    assert {
        partition_dir.name
        for partition_dir in tmp_path.glob("live_call_*/parts/000000001-*/section=*")
    } == {"section=2025-02-02"}
    assert all("live_call_runs" in file for file in bursts_df.inputFiles())


def test_merges_base_table_changes_with_exports_taking_precedence(spark, tmp_path):
    export_row = {
        "file_name": "Export 06-Feb-2025",
        "application_no": "B",
        "paid_emi_count": "1",
    }
    input_dir = write_inputs(
        tmp_path / "in", loan_accounts=[open_account("A")], account_updates=[export_row]
    )
    assert collect_sorted_tuples(
        payments.stream_payment_status(spark, input_dir, str(tmp_path)), "status"
    ) == [("Paid",), ("Unpaid",)]
    append_input_file(
        input_dir, "loan_accounts", [open_account("B"), open_account("C")]
    )
    append_input_file(
        input_dir, "delinquency_base", [{"application_no": "A", "pending_emi_count": 0}]
    )
    statuses = collect_sorted_tuples(
        payments.stream_payment_status(spark, input_dir, str(tmp_path)),
        "application_no",
        "status",
    )
    assert statuses == [("A", "Paid"), ("B", "Paid"), ("C", "Unpaid")]
