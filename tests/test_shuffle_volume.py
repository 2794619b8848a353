"""Check job shuffle volume on sample and synthetic inputs, using metrics from Spark's event log."""

import json
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from fieldreach.plans.contacts.log import is_call_or_visit, read_contacts
from fieldreach.plans.contacts.profile import aggregate_by_account
from fieldreach.plans.contacts.quality import repeated_contacts
from fieldreach.plans.payments.attribution import payment_attribution
from fieldreach.streaming.zones import stream_zone_coverage
from tests.support import contact, held, open_account, settings, write_inputs

ACCOUNTS = [f"A{i}" for i in range(100)]
DAYS = [f"2025-01-{day:02d}" for day in range(1, 32)]


class ShuffleVolume(NamedTuple):
    rows: int
    size: int


@pytest.fixture
def shuffled(spark, event_log_dir):
    """Return a function that runs a query with auto-broadcast disabled and reports shuffle rows and bytes written."""
    (event_log,) = event_log_dir.glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def measure_shuffle_write(query, input_dir):
        listener_bus.waitUntilEmpty()
        with event_log.open("rb") as log_file, settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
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
        write_metrics = [
            task["Task Metrics"]["Shuffle Write Metrics"] for task in successful_tasks
        ]
        return ShuffleVolume(
            rows=sum(metrics["Shuffle Records Written"] for metrics in write_metrics),
            size=sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics),
        )

    return measure_shuffle_write


def test_zone_stream_shuffles_fewer_than_five_rows_per_account_day(shuffled, tmp_path):
    contact_rows = [contact(account_id, day) for account_id in ACCOUNTS for day in DAYS]
    account_tables = {
        "loan_accounts": map(open_account, ACCOUNTS),
        "allocations": map(held, ACCOUNTS),
    }
    input_dir = write_inputs(tmp_path, **account_tables, contact_log=contact_rows)
    assert shuffled(stream_zone_coverage, input_dir).rows < 5 * len(contact_rows)


def test_repeated_contacts_shuffles_fewer_bytes_than_grouping_by_raw_columns(
    shuffled, sample_dir
):
    def group_by_raw_columns(spark, input_dir):
        contact_counts = (
            read_contacts(spark, input_dir, "agent_emp_id")
            .filter(is_call_or_visit())
            .groupBy(
                "application_id",
                "contact_date",
                "contact_time",
                "feedback_type",
                "disposition",
                "agent_emp_id",
            )
            .agg(
                F.count("*").alias("rows"), F.count_distinct("contact_id").alias("ids")
            )
        )
        return aggregate_by_account(
            contact_counts, F.sum("rows"), F.count("*"), F.sum("ids")
        )

    assert (
        shuffled(repeated_contacts, sample_dir).size
        < 0.95 * shuffled(group_by_raw_columns, sample_dir).size
    )


def test_attribution_shuffle_size_is_bounded_relative_to_one_contact_shuffle(
    shuffled, sample_dir
):
    def shuffle_contacts_once(spark, input_dir):
        required_columns = (
            "application_id",
            "contact_day",
            "contact_id",
            "contact_second",
            "feedback_type",
            "agent_emp_id",
        )
        return (
            read_contacts(spark, input_dir, "agent_emp_id")
            .select(*required_columns)
            .distinct()
        )

    assert (
        shuffled(payment_attribution, sample_dir).size
        < 2.5 * shuffled(shuffle_contacts_once, sample_dir).size
    )
