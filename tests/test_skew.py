"""Check that no job sends all rows of a hot key to one task, using skewed samples and Spark's event log."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldreach.jobs import all_jobs
from fieldreach.plans.staff.officers import rank_officers
from fieldreach.plans.staff.reallocation import plan_reallocations
from tests.support import TABLES, settings

# Make Spark plan as it would for large tables: disable auto-broadcast, and scale the thresholds for coalescing
# and splitting partitions down to the sample size.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
NUM_FILES = 8


def write_skewed_sample(sample_dir, output_dir, **transforms):
    """Copy the sample, applying a transform to each named table's rows, and return those tables' row counts."""
    row_counts = {}
    for name in TABLES:
        source = Path(sample_dir) / f"{name}.parquet"
        target = output_dir / f"{name}.parquet"
        if name not in transforms:
            shutil.copyfile(source, target)
            continue
        sample = pq.read_table(source)
        rows = transforms[name](sample.to_pylist())
        target.mkdir()
        for part in range(NUM_FILES):
            pq.write_table(
                pa.Table.from_pylist(rows[part::NUM_FILES], sample.schema),
                target / f"{part}.parquet",
            )
        row_counts[name] = len(rows)
    return row_counts


def override_every_third_row(**overrides):
    return lambda rows: [
        row | overrides if i % 3 == 0 else row for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def busy_account(sample_dir, tmp_path_factory):
    """Write a sample where one account has a third of the contacts and another third duplicate one missed call."""
    hot_account_id = pq.read_table(f"{sample_dir}/loan_accounts.parquet")[
        "application_no"
    ][0].as_py()

    def skew_contacts(rows):
        rows = override_every_third_row(
            application_id=hot_account_id, agent_emp_id="dialer", remarks="no answer"
        )(rows)
        duplicate_row = rows[0] | {
            "contact_id": -1,
            "feedback_type": "Call",
            "disposition": "Missed",
        }
        return [duplicate_row if i % 3 == 1 else row for i, row in enumerate(rows)]

    skewed_dir = tmp_path_factory.mktemp("busy_account")
    return (
        str(skewed_dir),
        write_skewed_sample(sample_dir, skewed_dir, contact_log=skew_contacts)[
            "contact_log"
        ]
        // 3,
    )


@pytest.fixture(scope="module")
def busy_officer(sample_dir, tmp_path_factory):
    """Write a sample of open, uncontacted accounts with one lender and zone, a third allocated to one officer."""
    skewed_dir = tmp_path_factory.mktemp("busy_officer")
    assign_to_one_officer = override_every_third_row(
        officer_emp_id="E1", officer_name="One"
    )
    row_counts = write_skewed_sample(
        sample_dir,
        skewed_dir,
        loan_accounts=lambda rows: [
            row | {"paid_emi_count": 0, "nbfc": "One", "zone_name": "East"}
            for row in rows
        ],
        allocations=lambda rows: assign_to_one_officer(
            [row | {"allocation_logic": "Field "} for row in rows]
        ),
        contact_log=lambda rows: [],
        delinquency_base=lambda rows: [],
    )
    return str(skewed_dir), row_counts["loan_accounts"] // 3


@pytest.fixture
def busiest_task(spark, event_log_dir):
    """Return a function that runs a query and reports the maximum number of shuffle records read by any task."""
    (event_log,) = event_log_dir.glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def measure_max_shuffle_read(query, input_dir):
        listener_bus.waitUntilEmpty()
        with event_log.open("rb") as log_file, settings(spark, LARGE_DATA_SETTINGS):
            log_file.seek(event_log.stat().st_size)
            query(spark, input_dir).write.format("noop").mode("append").save()
            listener_bus.waitUntilEmpty()
            tasks = [
                json.loads(line)
                for line in log_file
                if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            ]
        successful_tasks = [
            task for task in tasks if task["Task End Reason"]["Reason"] == "Success"
        ]
        return max(
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            for task in successful_tasks
        )

    return measure_max_shuffle_read


def test_shuffle_read_metric_detects_skew_from_repartitioning_by_account(
    busiest_task, busy_account
):
    def repartition_by_account(spark, input_dir):
        return spark.read.parquet(f"{input_dir}/contact_log.parquet").repartition(
            "application_id"
        )

    input_dir, hot_row_count = busy_account
    assert busiest_task(repartition_by_account, input_dir) >= hot_row_count


@pytest.mark.parametrize(
    "name",
    [
        "account_table",
        "agent_daily_activity",
        "contact_gaps",
        "disposition_from_remarks",
        "disposition_transitions",
        "missed_call_followup",
        "ptp_outcomes",
        "repeated_contacts",
        "stream_call_bursts",
        "stream_contact_ingest",
        "stream_daily_zone_activity",
    ],
)
def test_avoids_skew_from_hot_account_and_duplicate_rows(
    busiest_task, busy_account, name
):
    input_dir, hot_row_count = busy_account
    assert busiest_task(all_jobs()[name], input_dir) < hot_row_count / 2


@pytest.mark.parametrize(
    "name",
    ["lender_packs", "officer_worklist", "report_manager", "unattended_accounts"],
)
def test_avoids_skew_from_hot_officer_and_lender_keys(busiest_task, busy_officer, name):
    input_dir, hot_row_count = busy_officer
    assert busiest_task(all_jobs()[name], input_dir) < hot_row_count / 2


@pytest.mark.parametrize(
    "name", ["daily_collection_run", "payment_attribution", "visit_trial_effect"]
)
def test_avoids_skew_from_payments_concentrated_on_one_account_day(
    busiest_task, sample_dir, tmp_path, name
):
    skew_payments = override_every_third_row(
        application_no="fallback", paid_on=date(2025, 2, 1)
    )
    row_counts = write_skewed_sample(
        sample_dir,
        tmp_path,
        payments=skew_payments,
        contact_log=override_every_third_row(application_id="fallback"),
    )
    assert (
        busiest_task(all_jobs()[name], str(tmp_path)) < row_counts["payments"] / 3 / 2
    )


def test_avoids_skew_from_contacts_concentrated_on_day_before_payment(
    busiest_task, sample_dir, tmp_path
):
    skew_contacts = override_every_third_row(
        application_id="fallback",
        contact_date="2025-01-31",
        feedback_type="Call",
        disposition=None,
    )
    payment = {
        "payment_id": -1,
        "application_no": "fallback",
        "paid_on": date(2025, 2, 1),
        "amount": 1.0,
    }
    row_counts = write_skewed_sample(
        sample_dir,
        tmp_path,
        payments=lambda rows: [*rows, payment],
        contact_log=skew_contacts,
    )
    assert (
        busiest_task(all_jobs()["payment_attribution"], str(tmp_path))
        < row_counts["contact_log"] / 3 / 2
    )


def test_reallocation_avoids_skew_when_all_accounts_share_one_cluster(busiest_task):
    num_accounts = 12_000

    def build_reallocations(spark, input_dir):
        ids = spark.range(num_accounts, numPartitions=NUM_FILES)
        officer_expr = "CAST(if(id % 2 = 0, -1, id % 40) AS string)"
        officer_columns = [
            f"{officer_expr} AS officer_{suffix}"
            for suffix in ("emp_id", "name", "mobile")
        ]
        roster = spark.range(40).selectExpr("CAST(id AS string) AS employee_id")
        return plan_reallocations(
            ids.selectExpr(
                "id AS application_no", "'One' AS cluster_name", *officer_columns
            ),
            roster,
        )

    assert busiest_task(build_reallocations, None) < num_accounts / 4


@pytest.mark.parametrize("name", ["management_chain", "team_coverage_rollup"])
def test_avoids_skew_when_most_staff_share_one_manager(
    busiest_task, sample_dir, tmp_path, name
):
    managers = [
        {"employee_id": "deputy", "reports_to_id": "head"},
        {"employee_id": "head"},
    ]
    staff = [{"employee_id": f"E{i}", "reports_to_id": "deputy"} for i in range(12_000)]
    roster = [row | {"row_no": i} for i, row in enumerate(managers + staff)]
    write_skewed_sample(sample_dir, tmp_path, staff_roster=lambda rows: roster)
    assert busiest_task(all_jobs()[name], str(tmp_path)) < len(staff) / 2


def test_ranking_avoids_skew_from_tied_officers_in_one_zone(busiest_task):
    num_officers = 12_000

    def build_ranking(spark, input_dir):
        ids = spark.range(num_officers, numPartitions=NUM_FILES)
        return rank_officers(
            ids.selectExpr(
                "'East' AS zone_name",
                "id AS officer_emp_id",
                "id % 2 AS visit_coverage",
            )
        )

    assert busiest_task(build_ranking, None) < num_officers / 4
