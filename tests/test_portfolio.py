from datetime import date

import numpy as np
import pytest

from fieldreach.plans.portfolio import backfill, breakdowns, roll_rates
from fieldreach.statements import statement
from tests.support import (
    assert_matches_sql,
    contact,
    append_input_file,
    held,
    open_account,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)


@pytest.mark.parametrize(
    "query",
    [
        breakdowns.risk_coverage,
        breakdowns.ptp_summary,
        breakdowns.resolution_by_intensity,
        breakdowns.geography_rollup,
        backfill.zone_backfill,
        roll_rates.bucket_roll_rates,
    ],
)
def test_matches_sql(spark, query, input_dir):
    assert_matches_sql(query(spark, input_dir), query.__name__, input_dir)


def test_rollup_returns_grand_total_for_empty_portfolio(spark, empty_dir):
    assert collect_sorted_tuples(breakdowns.geography_rollup(spark, empty_dir)) == [
        ("all", None, None, None, 0, 0, 0, None, 0.0)
    ]


def test_zone_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, input_dir
):
    accounts_pdf = run_sql(statement("open_field_accounts"), input_dir).to_pandas()
    unpivoted_pdf = accounts_pdf.melt("zone_name", ["total_intensity", "opening_pos"])
    by_measure = (
        unpivoted_pdf[np.isfinite(unpivoted_pdf.value)]
        .groupby(["zone_name", "variable"])
        .value
    )
    groups = {key: group.to_numpy() for key, group in by_measure}

    estimates = collect_sorted_tuples(
        breakdowns.approx_portfolio_quantiles(spark, input_dir)
    )
    assert [row[:3] for row in estimates] == [
        (*key, percentile) for key in sorted(groups) for percentile in (50, 90, 99)
    ]
    for zone, measure, percentile, count, estimate in estimates:
        values = groups[zone, measure]
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile + 1) / 100 * count + 1
        assert (values <= estimate).sum() >= (percentile - 1) / 100 * count - 1


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", loan_accounts=[open_account("A")], allocations=[held("A")]
    )
    backfill.zone_backfill(
        spark, input_dir, date(2025, 2, 1), date(2025, 2, 5), str(tmp_path)
    )
    append_input_file(
        input_dir,
        "contact_log",
        [contact("A", "2025-02-02"), contact("A", "2024-12-01", channel="Visit")],
    )
    backfilled_df = backfill.zone_backfill(
        spark, input_dir, date(2025, 2, 2), date(2025, 2, 4), str(tmp_path)
    )

    assert backfilled_df.count() == 3
    history_df = spark.read.parquet(str(tmp_path / "zone_history"))
    assert collect_sorted_tuples(
        history_df, "report_date", "total_ftd_calls", "call_coverage", "visit_coverage"
    ) == [
        (date(2025, 2, 1), 0, 0, 0),
        (date(2025, 2, 2), 0, 0, 1),
        (date(2025, 2, 3), 1, 1, 1),
        (date(2025, 2, 4), 0, 1, 1),
        (date(2025, 2, 5), 0, 0, 0),
    ]
