import os
import shutil
from pathlib import Path

import pytest

from fieldreach.session import build_session
from tests.messy import generate_messy_tables
from tests.support import append_input_file, write_inputs

# The event log is only needed for task metrics. These events would bloat it with query plans.
PLAN_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log_dir):
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tests compile many small plans. These four settings keep generated code cached and explain output short.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def input_dir(tmp_path_factory, sample_dir):
    """Combine the sample tables with the messy rows to cover both realistic data volumes and all edge cases."""
    combined_dir = tmp_path_factory.mktemp("combined")
    for table_name, rows in generate_messy_tables(seed=1).items():
        # Offset the IDs to avoid collisions with the sample data.
        offset_rows = [
            row
            | {
                "row_no": index - 10_000,
                "contact_id": row.get("contact_id", 0) - 10_000,
            }
            for index, row in enumerate(rows)
        ]
        append_input_file(combined_dir, table_name, offset_rows)
        shutil.copyfile(
            f"{sample_dir}/{table_name}.parquet",
            combined_dir / f"{table_name}.parquet" / "sample.parquet",
        )
    return str(combined_dir)
