import inspect
from pathlib import Path

import pytest

from fieldreach.cli import main
from fieldreach.jobs import all_jobs
from tests.support import (
    contact,
    open_account,
    collect_sorted_tuples,
    list_visible_names,
    write_inputs,
)


@pytest.fixture
def inputs(spark, tmp_path):
    return write_inputs(
        tmp_path / "in",
        loan_accounts=[open_account("A")],
        contact_log=[contact("A", "2025-03-09")],
    )


def test_every_job_requires_spark_and_input_dir_and_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in all_jobs().items():
        parameters = inspect.signature(job).parameters.values()
        assert [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "input_dir",
        ]
        assert job.__doc__ and f"`{name}`" in readme


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "daily_coverage_run" in capsys.readouterr().out


def test_query_uses_report_date_and_writes_output_under_job_name(
    spark, inputs, tmp_path, capsys
):
    assert (
        main(
            [
                "ftd_counts",
                "--input",
                inputs,
                "--report-date",
                "2025-03-10",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "ftd_counts"))) == [
        ("A", 0, 1, 0)
    ]
    assert "total_ftd_calls" in capsys.readouterr().out


def test_streaming_job_stores_state_in_output_dir(inputs, tmp_path):
    assert (
        main(
            [
                "stream_latest_disposition",
                "--input",
                inputs,
                "--output",
                str(tmp_path),
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert list_visible_names(tmp_path / "live_disposition") == [
        "checkpoint",
        "commits",
        "parts",
    ]


def test_report_date_is_required(inputs, capsys):
    with pytest.raises(SystemExit):
        main(["report_zone", "--input", inputs])
    assert "--report-date" in capsys.readouterr().err


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["lenient_dates", "--input", str(tmp_path)]) == 1
    assert "contact_log.parquet is missing" in capsys.readouterr().err
