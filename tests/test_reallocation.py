from collections import Counter

import pytest

from fieldreach.plans.staff import reallocation
from fieldreach.sources.tables import InputError
from fieldreach.statements import statement
from tests.support import (
    held,
    open_account,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_inputs,
)


def reallocate_sequentially(input_dir):
    staff_ids = set(
        run_sql("SELECT employee_id FROM staff_roster", input_dir)[0].to_pylist()
    ) - {None}
    accounts = run_sql(statement("open_field_accounts"), input_dir)
    accounts = sorted(
        zip(
            *accounts.select(["application_no", "cluster_name", "officer_emp_id"])
            .to_pydict()
            .values()
        )
    )
    workloads = Counter(officer for _, _, officer in accounts if officer in staff_ids)
    account_counts = Counter(
        (cluster, officer)
        for _, cluster, officer in accounts
        if officer in staff_ids and cluster is not None
    )
    home_clusters = {}
    for cluster, officer in sorted(
        account_counts, key=lambda pair: (-account_counts[pair], pair)
    ):
        home_clusters.setdefault(officer, cluster)

    for application_no, cluster, old_officer in accounts:
        if old_officer not in staff_ids:
            candidates = [
                officer
                for officer, home_cluster in home_clusters.items()
                if home_cluster == cluster
            ]
            new_officer = min(
                candidates,
                key=lambda officer: (workloads[officer], officer),
                default=None,
            )
            workloads[new_officer] += 1
            yield application_no, cluster, old_officer, new_officer, (
                workloads[new_officer] if candidates else None
            )


def test_reallocation_matches_sequential_greedy_assignment(
    spark, input_dir, monkeypatch
):
    monkeypatch.setattr(reallocation, "_PLACES_AT_ONCE", 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_tuples(
            reallocation.account_reallocation(spark, input_dir)
        ) == list(reallocate_sequentially(input_dir))


def test_reallocation_updates_only_first_row_of_each_reassigned_account(
    spark, tmp_path
):
    active_officer = {
        "officer_emp_id": "E1",
        "officer_name": "Ana",
        "officer_mobile": "001",
        "cluster_name": "C",
    }
    former_officer = {
        "officer_emp_id": "E9",
        "officer_name": "Gone",
        "cluster_name": "C",
    }
    input_dir = write_inputs(
        tmp_path / "in",
        loan_accounts=[
            open_account("A"),
            open_account("B"),
            open_account("C"),
            open_account("D", paid_emi_count=1),
        ],
        allocations=[
            held("A", **active_officer),
            held("B", **former_officer),
            held("B", **former_officer),
            held("C"),
            held("D", **former_officer),
        ],
        staff_roster=[{"employee_id": "E1"}],
    )
    (tmp_path / "allocations.parquet").write_text("an earlier sheet")
    reassignments_df = reallocation.account_reallocation(
        spark, input_dir, str(tmp_path)
    )
    assert collect_sorted_tuples(reassignments_df) == [
        ("B", "C", "E9", "E1", 2),
        ("C", None, None, None, None),
    ]
    allocations_df = spark.read.parquet(str(tmp_path / "allocations.parquet"))
    assert (
        allocations_df.schema
        == spark.read.parquet(f"{input_dir}/allocations.parquet").schema
    )
    assert [
        name
        for _, name in collect_sorted_tuples(allocations_df, "row_no", "officer_name")
    ] == ["Ana", "Ana", "Gone", None, "Gone"]

    with pytest.raises(InputError, match="must not be the input folder"):
        reallocation.account_reallocation(spark, input_dir, f"file://{input_dir}/")
