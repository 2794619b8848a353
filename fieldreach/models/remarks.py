"""A naive Bayes classifier that suggests a disposition from an agent's remarks.

The set of dispositions is unbounded, so the model is a table with one row per observed (word, disposition) pair
and is applied with a join. Neither the vocabulary nor the dispositions need to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.functions.text import is_blank
from fieldreach.jobs import job
from fieldreach.models.classifier import is_holdout
from fieldreach.operators.keyed import left_join_lookup, sum_per_key
from fieldreach.sources.schemas import CONTACT_LOG
from fieldreach.sources.tables import read_table
from fieldreach.storage.scratch import checkpoint

# Match letters only; amounts and dates are not predictive of the outcome.
_WORD_PATTERN = r"[\p{L}\p{M}]+"
_SMOOTHING = 0.1


def _distinct_words() -> Column:
    """Tokenise the remarks into one row per distinct lowercase word."""
    return F.explode(
        F.array_distinct(
            F.regexp_extract_all(F.lower("remarks"), F.lit(_WORD_PATTERN), 0)
        )
    ).alias("word")


def _predict_dispositions(texts: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict a disposition for each text with a known word, choosing among those seen with any of its words."""
    by_word = examples.select("disposition", "contacts", _distinct_words()).groupBy(
        "word", "disposition"
    )
    word_counts = checkpoint(by_word.agg(F.sum("contacts").alias("contacts")))
    vocab_size = word_counts.select("word").distinct().count()
    class_totals = sum_per_key(examples.drop("remarks"), ["disposition"]).join(
        word_counts.groupBy("disposition").agg(F.sum("contacts").alias("words")),
        "disposition",
    )
    # Use integer millionths so that floating-point summation order cannot affect ties.
    gain = F.floor(1e6 * F.log1p(F.col("contacts") / _SMOOTHING)).alias("gain")
    model = word_counts.groupBy("word").agg(
        F.collect_list(F.struct("disposition", gain)).alias("gains")
    )

    gains = (
        left_join_lookup(texts.select("remarks", _distinct_words()), model, "word")
        .withColumn("known", F.count("gains").over(Window.partitionBy("remarks")))
        .select("remarks", "known", F.inline("gains"))
        .groupBy("remarks", "known", "disposition")
        .agg(F.sum("gain").alias("gain"))
    )
    base_log_likelihood = F.col("known") * F.log(
        _SMOOTHING / (F.col("words") + _SMOOTHING * vocab_size)
    )
    score = F.log("contacts") + base_log_likelihood + F.col("gain") / 1e6
    prediction = F.min(F.struct(-score, "disposition"))["disposition"]
    return (
        left_join_lookup(gains, class_totals, "disposition")
        .groupBy("remarks")
        .agg(prediction.alias("predicted_disposition"))
    )


def suggest_dispositions(contact_log: DataFrame) -> DataFrame:
    """Predict a disposition for each contact with remarks, using naive Bayes over all words in the remarks.

    Agents reuse stock phrases, so each distinct text is scored once and the prediction is joined back to the
    contacts. Texts with no in-vocabulary words fall back to the most frequent disposition.
    """
    contacts = (
        contact_log.filter(~is_blank(F.col("remarks")))
        .select("contact_id", "disposition", "remarks")
        .distinct()
    )
    dataset = checkpoint(contacts).withColumn(
        "is_holdout", is_holdout("contact_id", "disposition")
    )
    train_df = dataset.filter(F.col("disposition").isNotNull() & ~F.col("is_holdout"))
    examples = checkpoint(
        train_df.groupBy("remarks", "disposition").agg(F.count("*").alias("contacts"))
    )
    most_frequent = (
        sum_per_key(examples.drop("remarks"), ["disposition"])
        .sort(F.desc("contacts"), "disposition")
        .first()
    )

    predictions = left_join_lookup(
        dataset,
        _predict_dispositions(dataset.select("remarks").distinct(), examples),
        "remarks",
    ).drop("remarks")
    return (
        predictions.fillna({"predicted_disposition": most_frequent.disposition})
        if most_frequent
        else predictions
    )


@job
def disposition_from_remarks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict dispositions from agents' remarks, as suggestions for contacts that would show No Feedback."""
    return suggest_dispositions(read_table(spark, input_dir, CONTACT_LOG, "remarks"))
