"""Test the physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest

from fieldreach.plans.accounts.table import build_account_table
from fieldreach.plans.contacts.dialer import missed_call_followup
from fieldreach.plans.contacts.log import read_contacts
from fieldreach.plans.contacts.promises import find_promises
from fieldreach.plans.contacts.quality import repeated_contacts
from fieldreach.plans.contacts.sequences import contact_gaps
from fieldreach.plans.loads.key_audit import source_key_audit
from fieldreach.plans.reports.coverage import report_bucket_zone, report_pool_30
from fieldreach.plans.staff.officers import officer_worklist
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, sample_dir):
    """Return a function that gets a query's physical plan with auto-broadcast disabled, to simulate large tables."""

    def get_plan(query):
        spark_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with settings(spark, spark_conf):
            return physical_plan(query(spark, sample_dir))

    return get_plan


def extract_scanned_columns(plan):
    """Return a (table, columns) pair for each Parquet scan in the plan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*?/(\w+)\.parquet", plan)
    return [
        (table, re.sub(r"#\w+", "", columns).split(",")) for columns, table in scans
    ]


def test_account_table_scans_and_shuffles_each_account_input_once(plan_of):
    plan = plan_of(build_account_table)
    tables = [table for table, _ in extract_scanned_columns(plan)]
    assert len(tables) == len(set(tables)) == 6
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((application_no|application_id|loan_acc_no)",
                plan,
            )
        )
        == 5
    )
    assert not re.search("Window|Python|Broadcast|SinglePartition", plan)


def test_report_prunes_unused_columns(plan_of):
    assert dict(extract_scanned_columns(plan_of(report_bucket_zone))) == {
        "loan_accounts": [
            "application_no",
            "dpd_bucket",
            "paid_emi_count",
            "zone_name",
        ],
        "delinquency_base": ["application_no", "pending_emi_count"],
        "allocations": [
            "row_no",
            "application_no",
            "allocation_logic",
            "allocation_status",
        ],
        "contact_log": ["application_id", "feedback_type"],
    }


def test_count_report_avoids_sort_aggregate(plan_of):
    assert "SortAggregate" not in plan_of(report_bucket_zone)


def promises(spark, input_dir):
    return find_promises(read_contacts(spark, input_dir))


@pytest.mark.parametrize("query", [contact_gaps, promises, missed_call_followup])
def test_filters_do_not_reparse_dates(plan_of, query):
    filters = re.findall(r"Filter .*", plan_of(query))
    assert filters and not any("RLIKE" in condition for condition in filters)


def test_repeated_contacts_uses_single_scan(plan_of):
    assert [
        table for table, _ in extract_scanned_columns(plan_of(repeated_contacts))
    ] == ["contact_log"]


def test_pool_report_pushes_down_filters(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: \[(.*?)\]", plan_of(report_pool_30))
    )
    for condition in (
        "EqualTo(dpd_bucket,30)",
        "EqualNullSafe(paid_emi_count,0)",
        "EqualTo(pending_emi_count,0)",
    ):
        assert condition in pushed_filters


def test_worklist_applies_window_group_limit_before_shuffle(plan_of):
    limit_before_shuffle_pattern = (
        r"Exchange hashpartitioning\(officer_emp_id.*\n.*WindowGroupLimit.*Partial"
    )
    assert re.search(limit_before_shuffle_pattern, plan_of(officer_worklist))


def test_missed_call_followup_never_partitions_by_account_alone(plan_of):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", plan_of(missed_call_followup)
    )
    assert shuffle_keys and all(
        "second" in keys or "block" in keys for keys in shuffle_keys
    )


def test_key_audit_uses_single_hash_shuffle_and_no_join(plan_of):
    plan = plan_of(source_key_audit)
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
