"""Account features used by the models.

Numeric features are bucketed. This limits the effect of outliers such as the dialer's fallback account, and keeps
the number of distinct feature combinations, and so the training cost, from growing with the portfolio.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Account base columns that the features require in addition to the core columns.
BASE_EXTRAS = ("bounce_status", "category", "mob")

LOAN_FEATURES = ("bucket", "bounce_status", "category", "half_years_on_book")
RISK_FEATURES = ("risk_segment_1", "risk_segment_2")


def with_loan_features(accounts: DataFrame, bucket_col: str) -> DataFrame:
    """Add the derived ``LOAN_FEATURES`` columns. All are known before the cycle's payments."""
    months = F.least(F.greatest("mob", F.lit(0)), F.lit(120))
    return accounts.withColumns(
        {
            "bucket": F.col(bucket_col).cast("string"),
            "half_years_on_book": F.floor(months / 6),
        }
    )


def log2_bucket(contact_count: Column) -> Column:
    """Bucket a contact count on a log2 scale: 0, 1, 2-3 and 4-7 map to 0, 1, 2 and 3, and so on, capped at 6."""
    return F.least(F.ceil(F.log2(contact_count + 1)), F.lit(6))
