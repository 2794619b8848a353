from datetime import date

import pyarrow.parquet as pq
import pytest

from fieldreach.cycle import REPORT_DATE
from fieldreach.models.propensity import payment_propensity, visit_uplift
from fieldreach.models.risk_tier import risk_tier_imputation
from fieldreach.plans.accounts.table import build_account_table
from fieldreach.plans.contacts.promises import ptp_outcomes
from fieldreach.plans.loads import (
    account_updates,
    allocations,
    base_merge,
    contact_log,
    date_repair,
    key_audit,
    profile_merge,
    text_exports,
)
from fieldreach.sources.exports import EXPORTS, export_name
from fieldreach.sources.schemas import LOAN_ACCOUNTS
from fieldreach.sources.tables import InputError
from fieldreach.storage.delimited import write_csv
from fieldreach.storage.files import Files
from tests.messy import generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    contact,
    append_input_file,
    make_input_df,
    open_account,
    outage,
    corrupt_table_files,
    collect_sorted_tuples,
    list_visible_names,
    write_inputs,
)


@pytest.mark.parametrize(
    "query",
    [
        contact_log.load_contact_log,
        allocations.load_allocations,
        account_updates.load_account_updates,
        key_audit.source_key_audit,
        key_audit.mistyped_account_numbers,
        base_merge.account_base_upsert,
        profile_merge.contact_profile_merge,
    ],
)
def test_matches_sql(spark, query, input_dir):
    assert_matches_sql(query(spark, input_dir), query.__name__, input_dir)


def test_key_audit_includes_empty_sources(spark, empty_dir):
    assert [
        row[1:]
        for row in collect_sorted_tuples(key_audit.source_key_audit(spark, empty_dir))
    ] == [(0,) * 7] * 5


def test_account_export_round_trips_for_report_date(spark, tmp_path):
    accounts_df = make_input_df(
        spark, "loan_accounts", generate_messy_tables(seed=2)["loan_accounts"]
    )
    write_csv(
        accounts_df.filter("dpd_bucket = 30"),
        str(tmp_path / "Account Export 04-Feb-2025"),
    )
    write_csv(accounts_df.repartition(3), str(tmp_path / "Account Export 05-Feb-2025"))

    def load_export(day):
        return text_exports.load_account_export(
            spark, str(tmp_path), date(2025, 2, day), str(tmp_path / "out")
        )

    load_export(4)
    loaded_df = load_export(5)
    with pytest.raises(InputError):
        load_export(6)
    assert_same_rows(
        loaded_df.drop("export_day"), accounts_df.select(*LOAN_ACCOUNTS.core)
    )
    assert collect_sorted_tuples(loaded_df.select("export_day").distinct()) == [
        (date(2025, 2, 5),)
    ]


def test_desk_load_requires_all_exports_and_reproduces_account_table(
    spark, messy_dir, tmp_path
):
    export_dir = str(tmp_path / "exports")
    input_dir = tmp_path / "inputs"
    for export in EXPORTS:
        with pytest.raises(InputError, match=export.title):
            text_exports.load_desk_exports(
                spark, export_dir, REPORT_DATE, str(input_dir)
            )
        source_df = spark.read.parquet(f"{messy_dir}/{export.table.file_name}")
        if export.position:
            source_df = source_df.repartitionByRange(
                3, export.position
            ).sortWithinPartitions(export.position)
        export_df = source_df.select(*export.headers).toDF(*export.headers.values())
        write_csv(export_df, f"{export_dir}/{export_name(export, REPORT_DATE)}")
    assert not input_dir.exists()

    tables = generate_messy_tables(seed=1)
    counts_df = text_exports.load_desk_exports(
        spark, export_dir, REPORT_DATE, str(input_dir)
    ).drop("unreadable_cells")
    assert collect_sorted_tuples(counts_df) == sorted(
        (export.table.name, len(tables[export.table.name]), 0) for export in EXPORTS
    )
    # Normalize the one date format in the messy data that only the loader can parse.
    tables["contact_log"] = [
        {
            column: "2025-02-05" if value == "5-Feb-2025" else value
            for column, value in row.items()
        }
        for row in tables["contact_log"]
    ]
    expected_dir = write_inputs(tmp_path / "expected", **tables)
    assert_matches_sql(
        build_account_table(spark, str(input_dir)), "account_table", expected_dir
    )


def test_loads_spreadsheet_formatted_csv_for_reports_and_models(spark, tmp_path):
    csv_lines = {
        export.title: [",".join((export.headers | export.optional).values())]
        for export in EXPORTS
    }
    csv_lines["Account Export"] += [
        'A,X,30.0,"12,345.60",0,,,East,4-Feb-25,Cleared,Salaried,n/a',
        "B,X,30-60,1,0,,,,,,,",
    ]
    raw_dates = [
        "2/4/2025",
        "4-Feb-2025",
        "04-Feb-25",
        "2025-02-04T10:00:00",
        "Tuesday",
    ]
    csv_lines["Contact Export"] += [
        f"A,,{raw_date},9:30:00,Call,,2/6/2025" for raw_date in raw_dates
    ]
    csv_lines["Allocation Sheet"] += ["A,,,,,Field ,"]
    for export in EXPORTS:
        (tmp_path / f"{export_name(export, REPORT_DATE)}.csv").write_text(
            "\n".join(csv_lines[export.title])
        )

    input_dir = str(tmp_path / "inputs")
    summary_df = text_exports.load_desk_exports(
        spark, str(tmp_path), output_dir=input_dir
    )
    counts_by_table = {
        table_name: counts for table_name, *counts in collect_sorted_tuples(summary_df)
    }
    assert (counts_by_table["loan_accounts"], counts_by_table["contact_log"]) == (
        [1, 1, 1],
        [5, 0, 1],
    )
    (quarantined_row,) = pq.read_table(
        f"{input_dir}/quarantine/loan_accounts"
    ).to_pylist()
    assert (
        quarantined_row["reason"] == "bad_number"
        and '"30-60"' in quarantined_row["cells"]
    )
    accounts_df = build_account_table(spark, input_dir)
    assert collect_sorted_tuples(
        accounts_df, "opening_bucket", "opening_pos", "total_ftd_calls"
    ) == [(30, 12345.6, 4)]
    assert collect_sorted_tuples(
        ptp_outcomes(spark, input_dir), "contacts", "outcome"
    ) == [(4, "kept")]
    for model in (payment_propensity, risk_tier_imputation, visit_uplift):
        assert model(spark, input_dir).count() == 1


def test_date_repair_is_idempotent_and_counts_unparseable_values(spark, tmp_path):
    date_cases = {
        " 2/4/2025 ": "2025-02-04",
        "13/2/2025": "2025-02-13",
        "1-JAN-69": "1969-01-01",
        "9-feb-68": "2068-02-09",
    }
    time_cases = {"9:30:00": "09:30:00", " 13:48": "13:48:00"}
    date_cases |= {
        text: text
        for text in (
            "2025-2-4",
            "2/4/25",
            "30-Feb-25",
            "1/1/1899",
            "2025-02-04T24:00:00",
            " ",
            None,
        )
    }
    time_cases |= {text: text for text in ("9:30", "24:00:00", "")}
    contacts = [contact("A", day, None, ptp_date=day) for day in date_cases] + [
        contact("A", None, time) for time in time_cases
    ]
    input_dir = write_inputs(tmp_path / "in", contact_log=contacts)
    for source_dir in (input_dir, str(tmp_path)):
        repaired_rows = collect_sorted_tuples(
            date_repair.repair_log_dates(spark, source_dir, str(tmp_path))
        )
        assert [row[1:4] for row in repaired_rows] == [
            *((day, None, day) for day in date_cases.values()),
            *((None, time, None) for time in time_cases.values()),
        ]
        assert sum(row[4] for row in repaired_rows) == 12
    counts_df = spark.read.parquet(str(tmp_path / "unreadable_cells"))
    assert collect_sorted_tuples(counts_df) == [
        ("contact_date", 5),
        ("contact_time", 2),
        ("ptp_date", 5),
    ]
    assert (
        len(
            {
                spark.read.parquet(f"{directory}/contact_log.parquet").schema
                for directory in (input_dir, tmp_path)
            }
        )
        == 1
    )


def test_contact_load_partitions_by_day_and_quarantines_raw_rows_idempotently(
    spark, tmp_path
):
    contacts = [
        contact("A", "01-Feb-2025", time="noon"),
        contact("A", "02/02/2025"),
        contact(" ", "junk"),
        contact("A", "junk", channel="SMS"),
        contact("A", "2025-02-06", channel="SMS"),
        contact("A", channel=None),
    ]
    input_dir = write_inputs(tmp_path / "in", contact_log=contacts)
    for _ in range(2):
        counts_df = contact_log.load_contact_log(
            spark, input_dir, output_dir=str(tmp_path)
        )
    assert sum(row.row_count for row in counts_df.collect()) == len(contacts)
    assert list_visible_names(tmp_path / "contact_log/accepted") == [
        "contact_day=2025-02-01",
        "contact_day=2025-02-02",
    ]
    quarantined_rows = (
        pq.read_table(tmp_path / "contact_log/quarantine")
        .sort_by("contact_id")
        .to_pylist()
    )
    assert [(row["contact_date"], row["outcome"]) for row in quarantined_rows] == [
        ("junk", "no_account"),
        ("junk", "bad_date"),
        ("2025-02-06", "future_date"),
        ("2025-02-01", "other_channel"),
    ]


def test_invalid_update_is_quarantined_with_raw_values(spark, tmp_path):
    valid_row = {
        "file_name": "Export 06-Feb-2025",
        "application_no": "A",
        "dpd_bucket": "30.0",
        "opening_pos": " ",
    }
    input_dir = write_inputs(
        tmp_path / "in",
        account_updates=[valid_row, valid_row | {"opening_pos": "12.5k"}],
    )
    for _ in range(2):
        loaded_df = account_updates.load_account_updates(
            spark, input_dir, str(tmp_path)
        )
    assert collect_sorted_tuples(loaded_df, "dpd_bucket", "opening_pos", "outcome") == [
        (30, None, "accepted"),
        (30, None, "bad_number"),
    ]
    (quarantined_row,) = pq.read_table(
        tmp_path / "account_updates/quarantine"
    ).to_pylist()
    assert (quarantined_row["dpd_bucket"], quarantined_row["opening_pos"]) == (
        "30.0",
        "12.5k",
    )


def test_upsert_handles_late_and_duplicate_exports_and_recovers_from_failure(
    spark, tmp_path
):
    tables = generate_messy_tables(seed=1)
    updates = sorted(
        (
            {"row_no": row_no, **row}
            for row_no, row in enumerate(tables["account_updates"])
        ),
        key=lambda row: row["file_name"],
    )
    input_dir = write_inputs(
        tmp_path / "in", **tables | {"account_updates": updates[300:]}
    )
    initial_df = base_merge.account_base_upsert(spark, input_dir, str(tmp_path))
    initial_count = initial_df.count()
    for _ in range(2):
        append_input_file(input_dir, "account_updates", updates[:300])
        with outage(Files, "rename"):
            base_merge.account_base_upsert(spark, input_dir, str(tmp_path))
        assert initial_df.count() == initial_count
        assert_matches_sql(
            base_merge.account_base_upsert(spark, input_dir, str(tmp_path)),
            "account_base_upsert",
            input_dir,
        )

    parts = list_visible_names(tmp_path / "current_accounts/parts")
    base_merge.account_base_upsert(spark, input_dir, str(tmp_path))
    assert list_visible_names(tmp_path / "current_accounts/parts") == parts

    new_base_rows = [
        *generate_messy_tables(seed=2)["loan_accounts"][::2],
        open_account("new"),
    ]
    pq.write_table(
        make_arrow_table("loan_accounts", new_base_rows),
        f"{input_dir}/loan_accounts.parquet/part-000.parquet",
    )
    assert_matches_sql(
        base_merge.account_base_upsert(spark, input_dir, str(tmp_path)),
        "account_base_upsert",
        input_dir,
    )


def test_profile_merge_processes_out_of_order_files_once_and_recovers_from_failure(
    spark, tmp_path
):
    contacts = generate_messy_tables(seed=3)["contact_log"]
    input_dir = write_inputs(tmp_path / "in", contact_log=contacts[0::3])

    def run_merge(day):
        return profile_merge.contact_profile_merge(
            spark, input_dir, date(2025, 2, day), str(tmp_path)
        )

    with outage(Files, "rename", on_call=2):
        run_merge(5)
    append_input_file(input_dir, "contact_log", contacts[1::3])
    assert_matches_sql(run_merge(6), "contact_profile_merge", input_dir)
    commits = list_visible_names(tmp_path / "contact_profile/commits")
    run_merge(6)
    assert list_visible_names(tmp_path / "contact_profile/commits") == commits

    corrupt_table_files(input_dir, "contact_log")
    append_input_file(input_dir, "contact_log", contacts[2::3])
    assert_matches_sql(
        run_merge(7),
        "contact_profile_merge",
        write_inputs(tmp_path / "whole", contact_log=contacts),
    )

    pq.write_table(
        make_arrow_table("contact_log", contacts),
        f"{input_dir}/contact_log.parquet/part-002.parquet",
    )
    with pytest.raises(InputError, match="has changed since it was merged"):
        run_merge(7)
