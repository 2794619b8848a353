import gzip
from datetime import date

import pyarrow.parquet as pq
import pytest

from fieldreach.sources.deliveries import (
    list_file_signatures,
    read_files,
    find_new_or_changed_files,
)
from fieldreach.sources.exports import (
    ACCOUNT_EXPORT,
    DELINQUENCY_SHEET,
    RISK_SHEET,
    find_export,
    read_export,
)
from fieldreach.sources.schemas import LOAN_ACCOUNTS, RISK_SCRUB
from fieldreach.sources.tables import InputError, read_table, stream_table
from tests.support import make_arrow_table, settings, collect_sorted_tuples


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="risk_scrub.parquet is missing"):
        read_table(spark, str(tmp_path), RISK_SCRUB)


def test_missing_column_raises_only_when_required(spark, tmp_path):
    accounts = make_arrow_table(
        "loan_accounts", [{"application_no": "A"}]
    ).drop_columns("mob")
    pq.write_table(accounts, tmp_path / "loan_accounts.parquet")
    assert read_table(spark, str(tmp_path), LOAN_ACCOUNTS).count() == 1
    with pytest.raises(InputError, match="mob"):
        read_table(spark, str(tmp_path), LOAN_ACCOUNTS, "mob")
    with pytest.raises(InputError, match="mob"):
        stream_table(spark, str(tmp_path), LOAN_ACCOUNTS, "mob", files_per_batch=1)


def test_rejects_table_with_only_uncommitted_files(spark, tmp_path):
    temporary_dir = tmp_path / "risk_scrub.parquet" / "_temporary"
    temporary_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("risk_scrub", [{}]), temporary_dir / "part-0.parquet"
    )
    with pytest.raises(InputError, match="holds no file"):
        read_table(spark, str(tmp_path), RISK_SCRUB)


def test_required_column_can_be_a_partition_column(spark, tmp_path):
    risk_scrub = make_arrow_table(
        "risk_scrub", [{"loan_acc_no": "A", "prediction": "L1"}]
    )
    pq.write_to_dataset(
        risk_scrub, tmp_path / "risk_scrub.parquet", partition_cols=["prediction"]
    )
    assert collect_sorted_tuples(read_table(spark, str(tmp_path), RISK_SCRUB)) == [
        (1, "A", "L1")
    ]


def test_finds_export_by_date(spark, tmp_path):
    def find_export_for_day(day):
        return find_export(spark, str(tmp_path), ACCOUNT_EXPORT, date(2025, 2, day))

    (tmp_path / "Account Export 04-Feb-2025.csv").touch()
    for day in (5, 6):
        (tmp_path / f"Account Export 0{day}-Feb-2025").mkdir()
    (tmp_path / "Account Export 05-Feb-2025" / "part-0.csv").touch()
    assert find_export_for_day(4).endswith("/Account Export 04-Feb-2025.csv")
    assert find_export_for_day(5).endswith("/Account Export 05-Feb-2025")
    for day_without_files in (6, 7):
        with pytest.raises(InputError, match=f"0{day_without_files}-Feb-2025"):
            find_export_for_day(day_without_files)


def test_matches_export_columns_by_source_header_or_column_name(spark, tmp_path):
    export_path = tmp_path / "scrub.csv"
    export_path.write_bytes(
        b'\xef\xbb\xbfPrediction,a.note,loan_acc_no\r\nL1,"x,\r\n""y""",A\r\n"",z,\r\n'
    )
    assert collect_sorted_tuples(
        read_export(spark, str(export_path), RISK_SHEET), *RISK_SCRUB.core
    ) == [(1, "A", "L1"), (2, None, "")]


def test_row_numbers_follow_file_order_regardless_of_file_size(spark, tmp_path):
    row_counts = {
        "part 1 é%.csv": 2,
        "part 2.csv": 300,
        "part 3 +&.csv": 1,
        "part 4.csv": 0,
        "part 5.csv": 20,
    }
    accounts_by_file = {
        name: [f"{name} {i:03d}" for i in range(row_count)]
        for name, row_count in row_counts.items()
    }
    for name, account_ids in accounts_by_file.items():
        lines = [
            "loanaccno,Prediction",
            *(f"{account_id},L1" for account_id in account_ids),
        ]
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionNum": "2"}):
        row_numbers, account_ids = zip(
            *collect_sorted_tuples(
                read_export(spark, str(tmp_path), RISK_SHEET), "row_no", "loan_acc_no"
            )
        )
    assert list(account_ids) == sum(accounts_by_file.values(), [])
    assert len(set(row_numbers)) == len(row_numbers)


def test_rejects_export_missing_required_column(spark, tmp_path):
    export_path = tmp_path / "scrub.csv"
    export_path.write_text("loanaccno\nA\n")
    with pytest.raises(InputError, match="Prediction"):
        read_export(spark, str(export_path), RISK_SHEET)


def test_flags_rows_with_invalid_type_or_wrong_field_count(spark, tmp_path):
    export_path = tmp_path / "delinquency.csv"
    export_path.write_text(
        "ApplicationNo,Note,PendingEmiCount\nA,,none\nB,,30.0\nC,,-1\nD,, \nE,x,y,2\nF,x\n"
    )
    df = read_export(spark, str(export_path), DELINQUENCY_SHEET)
    assert collect_sorted_tuples(
        df, "application_no", "pending_emi_count", "fault.reason"
    ) == [
        ("A", None, "bad_number"),
        ("B", 30, None),
        ("C", -1, None),
        ("D", None, None),
        ("E", None, "bad_width"),
        ("F", None, "bad_width"),
    ]


@pytest.mark.parametrize("files", [1, 2])
def test_ignores_extra_columns_with_blank_or_duplicate_headers(spark, tmp_path, files):
    for i in range(files):
        (tmp_path / f"{i}.csv").write_text(
            "ApplicationNo,,Note,Note,PendingEmiCount\nA,stray,x,y,2\n"
        )
    assert (
        collect_sorted_tuples(read_export(spark, str(tmp_path), DELINQUENCY_SHEET))
        == [("A", 2, None, 0)] * files
    )


def test_reads_same_named_files_in_subdirectories_exactly_once(spark, tmp_path):
    names = [
        "later/part-0.csv",
        "part-0.csv.gz",
        "zone=a/part-0.csv",
        "zone=b c/part-0.csv",
    ]
    for name in names:
        csv_bytes = f"loanaccno,Prediction\n{name},L1\n".encode()
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(csv_bytes) if name.endswith(".gz") else csv_bytes
        )
    row_numbers, account_ids = zip(
        *collect_sorted_tuples(
            read_export(spark, str(tmp_path), RISK_SHEET), "row_no", "loan_acc_no"
        )
    )
    assert list(account_ids) == names and len(set(row_numbers)) == len(names)


def test_reads_only_new_files_and_preserves_partition_columns(spark, tmp_path):
    def write_input_file(name):
        risk_scrub = make_arrow_table(
            "risk_scrub", [{"loan_acc_no": name}]
        ).drop_columns("prediction")
        pq.write_table(risk_scrub, partition_dir / name)

    partition_dir = tmp_path / "risk_scrub.parquet" / "prediction=L1"
    partition_dir.mkdir(parents=True)
    write_input_file("a 1%20")
    known_signatures = list_file_signatures(spark, str(tmp_path), RISK_SCRUB)
    write_input_file("a [1]%20")
    new_files = find_new_or_changed_files(
        spark, str(tmp_path), RISK_SCRUB, known_signatures
    )
    assert collect_sorted_tuples(
        read_files(spark, str(tmp_path), RISK_SCRUB, new_files)
    ) == [(1, "a [1]%20", "L1")]


def test_rejects_export_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("loanaccno,Prediction\nA,L1\n")
    (tmp_path / "2.csv").write_text("Prediction,loanaccno\nL1,B\n")
    with pytest.raises(InputError, match="header does not conform"):
        read_export(spark, str(tmp_path), RISK_SHEET)
