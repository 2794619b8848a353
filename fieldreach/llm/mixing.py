"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreach.llm.corpus import (
    get_shuffle_partitions,
    unique_column_name,
    document_size_bytes,
)
from fieldreach.llm.workspace import broadcast_if_small, checkpoint_result
from fieldreach.sources.schemas import quoted

# A document that is due more copies than this has them made by several tasks.
COPIES_PER_TASK = 1000


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    with_order: bool = True,
) -> DataFrame:
    """Repeat or leave out documents so that each ``source`` makes up its share of the bytes, and shuffle them all.

    See ``repetition_rates`` for the shares. A document's number of copies is Poisson distributed around its
    source's rate, and follows from ``seed`` and ``doc_id`` alone (from the text, where the id is null). So a rerun or
    a retried task gives the same rows in the same order, and a higher rate only ever adds copies.

    All columns stay. ``with_order`` adds ``copy``, which counts a document's copies from 0, and the ``shuffle_key``
    that the rows are sorted by; both replace columns of their name. Null and empty texts are mixed like any other,
    and each of a repeated row gets the same number of copies.
    """
    tables = checkpoint_result(
        _build_poisson_cdf_tables(
            compute_sampling_rates(documents, weights, exponent, epochs)
        )
    )
    entries, most_copies = tables.agg(
        F.sum(F.size("steps")), F.max(F.col("fewest") + F.size("steps"))
    ).first()

    key, fewest, steps, draw, last, first, copy = (
        unique_column_name(documents, name)
        for name in ("key", "fewest", "steps", "draw", "last", "first", "copy")
    )
    uniform = F.shiftrightunsigned(draw, 11) / float(2**53)
    seeded = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    runs = (
        documents.withColumns({key: F.struct("source"), draw: seeded})
        .join(broadcast_if_small(tables.toDF(key, fewest, steps), entries or 0), key)
        .withColumn(
            last,
            F.col(fewest) + F.size(F.filter(steps, lambda step: step <= uniform)) - 1,
        )
        .drop(key, fewest, steps)
        .withColumn(
            first,
            F.explode(
                F.when(
                    F.col(last) >= 0, F.sequence(F.lit(0), last, F.lit(COPIES_PER_TASK))
                )
            ),
        )
    )
    if (most_copies or 0) > COPIES_PER_TASK:
        runs = runs.repartition(
            get_shuffle_partitions(documents.sparkSession), draw, first
        )

    copies = runs.withColumn(
        copy,
        F.explode(F.sequence(first, F.least(F.col(first) + COPIES_PER_TASK - 1, last))),
    )
    order = {"shuffle_key": F.xxhash64(draw, copy), "copy": F.col(copy)}
    shuffled = copies.orderBy(*order.values(), "doc_id")
    if not with_order:
        return shuffled.select(*map(quoted, documents.columns))
    kept = map(quoted, documents.drop(*order).columns)
    return shuffled.select(*kept, *(value.alias(name) for name, value in order.items()))


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Each ``source`` with its ``bytes``, its target ``share`` of the mix, and the ``rate`` of copies that gives it.

    Shares follow ``weights`` over the sources that occur; one that is not named gets none. Without weights they
    follow each source's bytes to the power ``exponent``, where 1 keeps the mix and 0 evens it out. The mix is
    expected to hold ``epochs`` times the input's bytes. Null is a source of its own.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in [epochs, exponent, *(weights or {}).values()]
    ):
        raise ValueError("weights, exponent and epochs must be finite and not negative")
    weight = (
        F.pow("bytes", exponent) if weights is None else _lookup_source_weight(weights)
    )
    sizes = checkpoint_result(
        documents.groupBy("source").agg(F.sum(document_size_bytes()).alias("bytes"))
    )
    # A decimal sum does not depend on the order in which tasks finish.
    all_bytes, all_weight = sizes.agg(
        F.sum("bytes"), F.sum(weight.cast("decimal(38, 15)"))
    ).first()
    share = weight / float(all_weight or 1)
    rate = share * (epochs * (all_bytes or 0)) / F.col("bytes")
    return sizes.select("source", "bytes", share.alias("share"), rate.alias("rate"))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named = [
        F.lit(part)
        for name, weight in weights.items()
        if name is not None
        for part in (name, float(weight))
    ]
    found = (
        F.try_element_at(F.create_map(*named), F.col("source"))
        if named
        else F.lit(None)
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(found, F.lit(0.0))
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """For each source, the ``steps`` of its Poisson distribution function from the count ``fewest`` upward.

    Counts beyond nine standard deviations are less likely than a 53-bit draw can tell. The chances are built from
    the ratios of neighbours in logarithms, so that they neither underflow nor need a factorial at any rate.
    """
    rate, count = F.col("rate"), F.col("count")
    fewest = F.greatest(F.floor(rate - 9 * F.sqrt(rate)), F.lit(0))
    most = F.ceil(rate + 9 * F.sqrt(rate) + 12)
    source = Window.partitionBy("key")
    so_far = source.orderBy("count")
    chance = F.exp(F.col("log_chance") - F.max("log_chance").over(source))
    return (
        rates.filter(rate > 0)
        .select(
            F.struct("source").alias("key"),
            "rate",
            F.explode(F.sequence(fewest, most)).alias("count"),
        )
        .withColumn(
            "log_chance", F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(so_far)
        )
        .withColumn("chance", chance)
        .withColumn("so_far", F.sum("chance").over(so_far))
        .withColumn("step", F.col("so_far") / F.max("so_far").over(source))
        .groupBy("key")
        .agg(
            F.min(count).alias("fewest"),
            F.sort_array(F.collect_list("step")).alias("steps"),
        )
    )
