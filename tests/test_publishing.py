from datetime import date
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fieldreach.plans.accounts.table import COLUMNS, account_table
from fieldreach.plans.publishing import book, daily, extracts, heat, lenders, message
from fieldreach.sources.tables import InputError
from tests.support import (
    make_arrow_table,
    make_df_from_columns,
    contact,
    held,
    open_account,
    outage,
    collect_sorted_tuples,
    list_visible_names,
    write_inputs,
)

MONTHLY_BOOK = "Monthly Collection Coverage Feb-2025"
BOOKS = [
    MONTHLY_BOOK,
    "Zero and One Call Intensity Feb-2025",
    "Zero and One Visit Intensity Feb-2025",
]
ACCOUNT_TABLE = "Account Table Feb-2025"
SUMMARY = "Coverage Summary Feb-2025"
FEBRUARY_OUTPUTS = [ACCOUNT_TABLE, SUMMARY, *BOOKS]


def read_html_body(directory):
    (part_file,) = directory.glob("part-*")
    return ElementTree.fromstring(
        f"<body>{part_file.read_text(encoding='utf-8')}</body>"
    )


def test_failed_run_preserves_outputs_and_rerun_overwrites_only_target_month(
    spark, empty_dir, tmp_path
):
    january_book = "Monthly Collection Coverage Jan-2025"
    for name in (january_book, MONTHLY_BOOK):
        (tmp_path / name / "earlier sheet").mkdir(parents=True)

    with outage(book, "for_readers", on_call=7):
        daily.daily_coverage_run(spark, empty_dir, output_dir=str(tmp_path))
    assert list_visible_names(tmp_path) == [MONTHLY_BOOK, january_book]
    assert list_visible_names(tmp_path / MONTHLY_BOOK) == ["earlier sheet"]

    counts_df = daily.daily_coverage_run(
        spark, empty_dir, date(2025, 2, 6), str(tmp_path)
    )
    assert [row_count for *_, row_count in collect_sorted_tuples(counts_df)] == [
        1
    ] * 8 + [0] * 3
    assert list_visible_names(tmp_path) == sorted([january_book, *FEBRUARY_OUTPUTS])
    assert list_visible_names(tmp_path / january_book) == ["earlier sheet"]
    assert len(list_visible_names(tmp_path / MONTHLY_BOOK)) == 9


def test_daily_run_validates_input_schemas_before_writing(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    invalid_roster = make_arrow_table("staff_roster", []).drop_columns("job_role")
    pq.write_table(
        invalid_roster, tmp_path / "in" / "staff_roster.parquet" / "part-000.parquet"
    )
    with pytest.raises(InputError, match="job_role"):
        daily.daily_coverage_run(spark, input_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("sheet_format", book.SHEET_FORMATS)
def test_sheet_renders_null_as_dash_and_preserves_empty_strings(
    spark, tmp_path, sheet_format
):
    df = make_df_from_columns(
        spark, line_no=[1, 2], zone_name=["", None], call_intensity=[None, 1.5]
    )
    published = book.publish_book(
        spark, str(tmp_path), "Book", [book.Sheet("A & B", "zones", df)], sheet_format
    )
    (entry,) = published.contents
    assert collect_sorted_tuples(published.read(entry)) == [
        (1, "", "-"),
        (2, "-", "1.5"),
    ]
    assert collect_sorted_tuples(published.read_cells(entry)) == [
        ("A & B", 1, "Call Intensity", "-", None),
        ("A & B", 1, "Zone", "", None),
        ("A & B", 2, "Call Intensity", None, 1.5),
        ("A & B", 2, "Zone", "-", None),
    ]


def test_extract_is_written_with_business_headers(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", loan_accounts=[open_account("A")], allocations=[held("A")]
    )
    extracts.extract_visit_01(spark, input_dir, date(2025, 3, 1), str(tmp_path))
    sheet = pq.read_table(
        tmp_path
        / "Zero and One Visit Intensity Mar-2025"
        / "01 Visit Intensity Lvl 0 & 1"
    )
    assert ", ".join(sheet.column_names) == (
        "Allocated Accounts, Nbfc, Customer Name, Opening Bucket, Officer Name, Officer Mobile, Officer Emp Id, "
        "OpeningPos, Status, City, State, Zone, Cluster, Risk Segmentation 1, Risk Segmentation 2, "
        "Allocation Logic, Allocation Status, Field Allocation, Unique Call Attempt, Unique Visit Attempt, "
        "Unique Total Attempt, Disposition, Call Intensity, Visit Intensity, Total Intensity, Manager Name, "
        "Ptp Date, Ptp Type, Dialer Coverage, Dialer Contact, Dialer Intensity, FTD Click to Call, "
        "FTD Total Call, FTD Visit"
    )
    assert sheet["Ptp Date"].to_pylist() == ["-"]


def test_each_pack_contains_one_lender_and_rerun_overwrites_all_packs(
    spark, messy_dir, empty_dir, tmp_path
):
    reports_df = lenders.lender_packs(spark, messy_dir, output_dir=str(tmp_path))
    packs_dir = tmp_path / "Lender Packs Feb-2025"
    pack_lenders = []
    for name in list_visible_names(packs_dir):
        accounts = pq.read_table(packs_dir / name / "sheet=open_accounts")
        report = pq.read_table(packs_dir / name / "sheet=zone_report")
        assert name.isascii() and accounts.column_names == list(COLUMNS)
        (lender,) = {*accounts["nbfc"].to_pylist(), *report["nbfc"].to_pylist()}
        pack_lenders.append((lender,))
    assert sorted(pack_lenders) == collect_sorted_tuples(
        reports_df.select("nbfc").distinct()
    )

    assert lenders.lender_packs(spark, empty_dir, output_dir=str(tmp_path)).count() == 0
    assert list_visible_names(packs_dir) == []


def test_lender_with_only_null_zones_gets_empty_grand_total(spark, tmp_path):
    account = open_account("A", nbfc="X", zone_name=None)
    input_dir = write_inputs(tmp_path, loan_accounts=[account], allocations=[held("A")])
    rows = collect_sorted_tuples(
        lenders.lender_packs(spark, input_dir),
        "nbfc",
        "line_no",
        "zone_name",
        "accounts",
        "call_intensity",
    )
    assert rows == [("X", 1, "Grand Total", 0, None)]


def test_heatmap_scores_are_centred_on_median_and_null_for_constant_columns(spark):
    measures = {
        "call_intensity": [0, 1, 3, 10, None],
        "east_pct": [0, 0, 0, 4, 8],
        "visit_intensity": [2] * 5,
    }
    df = make_df_from_columns(spark, line_no=[1, 2, 3, 4, 5], **measures)
    scores = collect_sorted_tuples(
        heat.score_sheets([book.Sheet("Title", "name", df)]),
        "measure_name",
        "line_no",
        "heat",
    )
    assert [score for *_, score in scores] == [
        0.0,
        0.25,
        0.5625,
        1.0,
        0.5,
        0.5,
        0.5,
        0.75,
        1.0,
        *[None] * 5,
    ]


def test_heatmap_colours_are_interpolated(spark):
    colours_df = make_df_from_columns(spark, heat=[0.0, 0.25, 0.5, 1.0, None]).select(
        message.heat_colour(F.col("heat"))
    )
    assert [row[0] for row in colours_df.collect()] == [
        "#f8696b",
        "#fcaa76",
        "#ffeb82",
        "#63be7b",
        None,
    ]


def test_summary_message_is_well_formed_html_and_escapes_values(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        loan_accounts=[open_account("A", zone_name="<b> & co"), open_account("B")],
        allocations=[held("A"), held("B")],
        contact_log=[contact("B")],
    )
    message.summary_message(spark, input_dir, output_dir=str(tmp_path))
    body = read_html_body(tmp_path / "Coverage Message 05-Feb-2025")
    assert [title.text for title in body.iter("h3")] == [
        "Zone Level",
        "Zone and Bucket Level",
    ]
    assert [len(table) for table in body.iter("table")] == [4, 6]

    header_row, *rows = body.find("table")
    calls_index = [header.text for header in header_row].index("Call Intensity")
    assert [
        (
            row[0].text,
            row[calls_index].text,
            row[calls_index].get("style"),
            "style" in row.attrib,
        )
        for row in rows
    ] == [
        ("<b> & co", "0.0", "background:#f8696b", False),
        ("East", "1.0", "background:#63be7b", False),
        ("Grand Total", "0.5", "background:inherit", True),
    ]
