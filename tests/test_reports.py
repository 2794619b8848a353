from dataclasses import replace

import pyarrow as pa
import pytest

from fieldreach.plans.reports import coverage, disposition, summary
from fieldreach.plans.reports.lines import (
    MEASURES,
    build_coverage_report,
    build_report_from_aggregates,
    aggregate_measures,
)
from tests.support import (
    assert_same_rows,
    make_df_from_columns,
    settings,
    collect_sorted_tuples,
)


def make_accounts_df(spark, rows):
    defaults = dict.fromkeys(MEASURES, 0) | {"zone_name": "East", "opening_bucket": 0}
    return spark.createDataFrame(pa.Table.from_pylist([defaults | row for row in rows]))


def make_zone_bucket_accounts_df(spark, *zone_buckets):
    return make_accounts_df(
        spark,
        [
            {"zone_name": zone, "opening_bucket": bucket}
            for zone, bucket in zone_buckets
        ],
    )


def test_subtotals_follow_detail_rows_and_smaller_groups_sort_first(spark):
    accounts = make_zone_bucket_accounts_df(
        spark,
        ("East", 120),
        ("East", 30),
        ("East", 30),
        ("West", 0),
        ("West", None),
        (None, 0),
    )
    report = build_coverage_report(accounts, coverage.ZONE_BUCKET)
    assert collect_sorted_tuples(
        report, "line_no", "zone_name", "opening_bucket", "accounts"
    ) == [
        (1, "West", "0", 1),
        (2, "West Total", "", 1),
        (3, "East", "30", 2),
        (4, "East", "120", 1),
        (5, "East Total", "", 3),
        (6, "Grand Total", "", 4),
    ]


def test_null_zone_accounts_count_in_bucket_subtotal_but_not_grand_total(spark):
    report = build_coverage_report(
        make_zone_bucket_accounts_df(
            spark, ("East", 0), (None, 0), (None, 30), ("East", None)
        ),
        coverage.BUCKET_ZONE,
    )
    lines = collect_sorted_tuples(report, "line_no", "opening_bucket", "accounts")
    assert lines == [(1, "0", 1), (2, "0 Total", 2), (3, "Grand Total", 1)]


def test_grand_total_is_unweighted_mean_of_report_lines(spark):
    rows = [{"call_intensity": calls} for calls in (1, 0, 0, 0)] + [
        {"zone_name": "West", "call_intensity": 9}
    ]
    report = build_coverage_report(make_accounts_df(spark, rows), coverage.ZONE)
    assert collect_sorted_tuples(report, "line_no", "call_intensity") == [
        (1, 0.2),
        (2, 9.0),
        (3, 4.6),
    ]


def test_integer_percentages_round_up_on_lines_and_down_in_grand_total(spark):
    accounts = make_accounts_df(
        spark, [{"call_coverage": int(i < 7)} for i in range(100)]
    )
    report = build_coverage_report(accounts, coverage.BUCKET_ZONE)
    assert collect_sorted_tuples(report, "line_no", "call_coverage_pct") == [
        (1, 8),
        (2, 8),
        (3, 7),
    ]


@pytest.mark.parametrize(
    "query", [coverage.report_bucket_zone, coverage.report_manager]
)
def test_empty_input_returns_only_grand_total(spark, empty_dir, query):
    (line,) = query(spark, empty_dir).collect()
    assert line[:4] == (1, "Grand Total", "", 0)
    assert (line.call_coverage, line.call_intensity, line.call_coverage_pct) == (
        0,
        None,
        None,
    )


def test_disposition_report_has_total_row_for_empty_input(spark, empty_dir):
    assert collect_sorted_tuples(disposition.report_disposition(spark, empty_dir)) == [
        (1, "Total", *[0.0] * 6, 100.0)
    ]


def test_report_is_identical_across_computation_paths(spark):
    accounts = make_zone_bucket_accounts_df(
        spark, *((f"Z{i % 7}", i * i % 11) for i in range(40))
    )
    expected = build_coverage_report(accounts, coverage.ZONE_BUCKET)
    state_aggregates = aggregate_measures(
        accounts.withColumn("state_name", accounts.zone_name),
        "state_name",
        *coverage.ZONE_BUCKET.keys,
    )
    assert_same_rows(
        build_report_from_aggregates(state_aggregates, coverage.ZONE_BUCKET), expected
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            build_coverage_report(accounts, replace(coverage.ZONE_BUCKET, long=True)),
            expected,
        )


def test_disposition_report_accepts_custom_zones(spark):
    accounts = make_df_from_columns(
        spark,
        opening_bucket=[0] * 3,
        zone_name=["Far North", "East", None],
        disposition=["a", "b", "unplaced"],
    )
    report = disposition.disposition_by_zone(accounts, zones=["Far North"])
    assert report.columns == ["line_no", "disposition", "far_north_pct", "total_pct"]
    assert collect_sorted_tuples(report) == [
        (1, "a", 100.0, 33.33),
        (2, "b", 0.0, 33.33),
        (3, "Total", 100.0, 100.0),
    ]


def test_rounding_residual_is_added_to_first_largest_share(spark):
    accounts = make_df_from_columns(
        spark, opening_bucket=[0] * 3, zone_name=["East"] * 3, disposition=list("cab")
    )
    shares = collect_sorted_tuples(
        disposition.compute_balanced_shares(accounts),
        "disposition",
        "share_bp",
        "adjustment_bp",
    )
    assert shares == [("a", 3334, 1), ("b", 3333, 0), ("c", 3333, 0)]


def test_heat_scores_are_min_max_scaled_excluding_grand_total(spark):
    rows = [
        {"zone_name": zone, "call_intensity": calls}
        for zone, calls in (("A", 1), ("B", 2), ("Grand Total", 5))
    ]
    scores = summary.heat_scores(
        {"Zones": build_coverage_report(make_accounts_df(spark, rows), coverage.ZONE)}
    )
    heat = {
        (name, line): value
        for name, line, value in collect_sorted_tuples(
            scores, "measure_name", "line_no", "heat"
        )
    }
    assert [heat["call_intensity", line] for line in (1, 2, 3)] == [0.0, 0.25, 1.0]
    assert heat["visit_intensity", 1] is None
    assert ("call_intensity", 4) not in heat
