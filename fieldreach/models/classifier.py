"""Shared classifier utilities: a holdout split, weighted training, and fallbacks for degenerate data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreach.storage.scratch import checkpoint

HOLDOUT_ONE_IN = 5
_NUM_HASH_FEATURES = 2**12


def is_holdout(key: str, label_col: str) -> Column:
    """Return whether a labelled row is in the holdout set. The key is hashed, so the split is deterministic."""
    return F.col(label_col).isNotNull() & (F.pmod(F.xxhash64(key), HOLDOUT_ONE_IN) == 0)


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its class labels. ``model`` is None when there are fewer than two classes."""

    classes: Sequence[str | int]
    model: PipelineModel | None

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted label as a string, or null if there was no training data."""
        if self.model is None:
            return df.withColumn(
                output_col,
                F.lit(self.classes[0] if self.classes else None).cast("string"),
            )
        label = F.lit(list(self.classes))[F.col("prediction").cast("int")]
        return self.model.transform(df).select(
            *df.columns, label.cast("string").alias(output_col)
        )

    def with_chance(self, df: DataFrame, output_col: str, of: str | int) -> DataFrame:
        """Add the predicted probability of the class ``of``, or 0.5 if there was no training data."""
        if self.model is None or of not in self.classes:
            return df.withColumn(
                output_col, F.lit(float(of in self.classes) if self.classes else 0.5)
            )
        probability = vector_to_array(F.col("probability"))[self.classes.index(of)]
        return self.model.transform(df).select(
            *df.columns, probability.alias(output_col)
        )


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Classifier:
    """Fit a logistic regression over all classes on string and numeric features. Null and unseen values are ignored.

    Identical examples are first aggregated into one weighted row, so each iteration scans only the distinct rows
    rather than the full table. The regularisation is equivalent to a standard normal prior on each coefficient, so
    its effect decreases as the training set grows.
    """
    weighted = checkpoint(
        train_df.dropna(subset=[label_col])
        .groupBy(*feature_cols, label_col)
        .agg(F.count("*").alias("weight"))
    )
    class_counts = dict(weighted.groupBy(label_col).agg(F.sum("weight")).collect())
    classes = sorted(class_counts, key=lambda label: (-class_counts[label], label))
    if len(classes) < 2:
        return Classifier(classes, None)
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    lr = LogisticRegression(
        weightCol="weight",
        regParam=1 / sum(class_counts.values()),
        standardization=False,
        tol=1e-4,
    )
    indexed = weighted.withColumn(
        "label", F.array_position(F.lit(classes), F.col(label_col)) - 1
    )
    return Classifier(classes, Pipeline(stages=[hasher, lr]).fit(indexed))
