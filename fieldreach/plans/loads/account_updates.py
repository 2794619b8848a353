"""Load the daily account update exports, whose values all arrive as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.functions.dates import DAY_LABEL_LENGTH, parse_day_label
from fieldreach.functions.numbers import parse_amount, parse_count
from fieldreach.functions.text import is_blank
from fieldreach.jobs import job
from fieldreach.operators.frames import prevent_filter_pushdown
from fieldreach.plans.loads.screening import ACCEPTED, publish_validated
from fieldreach.sources.schemas import ACCOUNT_UPDATES
from fieldreach.sources.tables import read_table
from fieldreach.storage.scratch import resolve_output_dir

# The account base columns that an export can update.
VALUE_COLUMNS = (
    "nbfc",
    "dpd_bucket",
    "opening_pos",
    "paid_emi_count",
    "city",
    "state_name",
    "zone_name",
)

_NUMERIC_PARSERS = {
    "dpd_bucket": parse_count,
    "opening_pos": parse_amount,
    "paid_emi_count": parse_count,
}


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add ``export_day``, the parsed ``numbers`` struct and ``outcome``, the row's first validation error, if any.

    Raw columns are preserved. A blank numeric value is valid and means no update to that column.
    """
    parsed_numbers = [
        parser(F.col(name)).alias(name) for name, parser in _NUMERIC_PARSERS.items()
    ]
    export_day = parse_day_label(F.right("file_name", F.lit(DAY_LABEL_LENGTH)))
    parse_failures = [
        F.col("numbers")[name].isNull() & ~is_blank(F.col(name))
        for name in _NUMERIC_PARSERS
    ]
    parsed = updates.withColumns(
        {"export_day": export_day, "numbers": F.struct(*parsed_numbers)}
    )
    return prevent_filter_pushdown(parsed, "export_day", "numbers").withColumn(
        "outcome",
        F.when(F.col("export_day").isNull(), "bad_file")
        .when(is_blank(F.col("application_no")), "no_account")
        .when(F.greatest(*parse_failures), "bad_number")
        .otherwise(ACCEPTED),
    )


def _select_typed_columns(validated: DataFrame) -> DataFrame:
    value_columns = (
        f"numbers.{name}" if name in _NUMERIC_PARSERS else name
        for name in VALUE_COLUMNS
    )
    return validated.select(
        "row_no", "export_day", "application_no", *value_columns, "outcome"
    )


def get_accepted_updates(updates: DataFrame) -> DataFrame:
    """Return the valid rows of the raw exports with typed columns."""
    return (
        _select_typed_columns(validate_updates(updates))
        .filter(F.col("outcome") == ACCEPTED)
        .drop("outcome")
    )


def get_payment_updates(updates: DataFrame) -> DataFrame:
    """Return the valid rows of the raw exports that have a paid instalment count."""
    payment_updates = get_accepted_updates(updates).filter(
        F.col("paid_emi_count").isNotNull()
    )
    return payment_updates.select(
        "application_no", "export_day", "row_no", "paid_emi_count"
    )


def to_baseline_update(base: DataFrame) -> DataFrame:
    """Add a null ``export_day`` and ``row_no`` to the account base so that it sorts before any export row."""
    return base.withColumns(
        {"export_day": F.lit(None).cast("date"), "row_no": F.lit(None).cast("long")}
    )


@job
def load_account_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid export rows with typed columns, quarantine the rest raw, and return every row's parsed values."""
    updates = read_table(spark, input_dir, ACCOUNT_UPDATES)
    validated = validate_updates(updates)
    accepted, quarantined = publish_validated(
        typed=_select_typed_columns(validated),
        raw=validated.select(*updates.columns, "outcome"),
        folder=resolve_output_dir(spark, output_dir),
        name="account_updates",
    )
    return accepted.unionByName(_select_typed_columns(validate_updates(quarantined)))
