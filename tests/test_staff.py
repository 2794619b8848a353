import pytest

from fieldreach.plans.staff import agents, officers, teams
from tests.messy import INF, NAN
from tests.support import (
    assert_matches_sql,
    make_df_from_columns,
    make_input_df,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "query",
    [
        officers.officer_ranking,
        officers.officer_worklist,
        officers.unattended_accounts,
        agents.agent_daily_activity,
        teams.management_chain,
        teams.team_coverage_rollup,
    ],
)
def test_matches_sql(spark, query, input_dir):
    assert_matches_sql(query(spark, input_dir), query.__name__, input_dir)


def test_account_count_breaks_rate_ties_and_remaining_ties_share_a_rank(spark):
    visits_by_officer = {"A": [1], "B": [1], "C": [1, 1], "D": [1, 0]}
    ids, flags = zip(
        *(
            (officer, flag)
            for officer, visit_flags in visits_by_officer.items()
            for flag in visit_flags
        )
    )
    accounts = make_df_from_columns(
        spark, zone_name=["East"] * len(ids), officer_emp_id=ids, visit_coverage=flags
    )
    ranks = collect_sorted_tuples(
        officers.rank_officers(accounts), "officer_emp_id", "zone_rank"
    )
    assert ranks == [("A", 2), ("B", 2), ("C", 1), ("D", 4)]


def test_worklist_sorts_null_and_nan_principals_last(spark):
    accounts = make_df_from_columns(
        spark, application_no=list("ABCDE"), opening_pos=[NAN, None, -INF, 5.0, NAN]
    ).selectExpr(
        "*",
        "'E1' AS officer_emp_id",
        "'NA' AS ptp_type",
        "0 AS total_intensity",
        "'' AS customer_name",
    )
    worklist = officers.build_worklists(accounts, length=4)
    assert collect_sorted_tuples(worklist, "priority_no", "application_no") == [
        (1, "D"),
        (2, "C"),
        (3, "A"),
        (4, "B"),
    ]


def test_management_chains_include_end_reason(spark):
    edges = [
        ("head", None),
        ("a", "head"),
        ("a", "self"),
        ("lost", "gone"),
        ("self", "self"),
    ]
    roster = make_input_df(
        spark,
        "staff_roster",
        [
            {"employee_id": employee_id, "reports_to_id": manager_id}
            for employee_id, manager_id in edges
        ],
    )
    assert collect_sorted_tuples(teams.list_superiors(roster)) == [
        ("a", "a", 0, "top"),
        ("a", "head", 1, "top"),
        ("head", "head", 0, "top"),
        ("lost", "lost", 0, "missing_manager"),
        ("self", "self", 0, "cycle"),
    ]
