import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldreach.llm import queries
from fieldreach.llm.mixing import COPIES_PER_TASK, mix_sources, compute_sampling_rates
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = "CASE WHEN id < 3000 THEN 'web' WHEN id < 3900 THEN 'books' WHEN id < 4000 THEN 'spam' END AS source"
    return spark.range(4200).selectExpr(
        "id AS doc_id", "repeat('x', CAST(id % 19 AS int)) AS text", source_expr
    )


def poisson_quantile(probability, rate):
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_and_source_shares_match_weights(
    spark, corpus
):
    weights = {"web": 2, "books": 5, None: 3, "absent": 9}
    mixed_rows = mix_sources(corpus, weights, epochs=2.0, seed=7).toArrow().to_pylist()
    rates = dict(
        collect_sorted_tuples(
            compute_sampling_rates(corpus, weights, epochs=2.0), "source", "rate"
        )
    )
    copy_counts = Counter(row["doc_id"] for row in mixed_rows)
    for doc_id, source, doc_hash in corpus.select(
        "doc_id", "source", F.xxhash64(F.lit(7), "doc_id")
    ).collect():
        assert copy_counts[doc_id] == (
            rates[source] and poisson_quantile(doc_hash % 2**64 / 2**64, rates[source])
        )

    for source, share in {"web": 0.2, "books": 0.5, None: 0.3, "spam": 0}.items():
        size = sum(
            len(row["text"]) + 1 for row in mixed_rows if row["source"] == source
        )
        assert size == pytest.approx(share * 2 * 42_000, rel=0.08)
    assert len({(row["doc_id"], row["copy"]) for row in mixed_rows}) == len(mixed_rows)
    assert [row["shuffle_key"] for row in mixed_rows] == sorted(
        row["shuffle_key"] for row in mixed_rows
    )
    assert (
        sum(
            row["doc_id"] == next_row["doc_id"]
            for row, next_row in zip(mixed_rows, mixed_rows[1:])
        )
        < 30
    )


def test_order_depends_on_seed_but_not_on_partitioning(corpus):
    baseline = mix_sources(corpus).toArrow()
    assert mix_sources(corpus.repartition(5)).toArrow() == baseline
    assert mix_sources(corpus, seed=1).toArrow() != baseline


def test_high_sampling_rate_does_not_underflow_or_skip_copies(spark):
    rate = 5 * COPIES_PER_TASK
    copy_indices = [
        copy
        for (copy,) in collect_sorted_tuples(
            mix_sources(documents(spark, [(1, "x")]), epochs=rate), "copy"
        )
    ]
    assert copy_indices == list(range(len(copy_indices))) and abs(
        len(copy_indices) - rate
    ) < 5 * math.sqrt(rate)


def test_preserves_values_and_columns_of_edge_case_rows(spark):
    df = with_clashing_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(99, "twice")] * 2]
        )
    )
    mixed_df = mix_sources(df, epochs=12.0)
    assert set(mixed_df.drop("copy", "shuffle_key").collect()) == set(
        df.drop("copy", "shuffle_key").collect()
    )
    assert set(
        Counter(collect_sorted_tuples(mixed_df.filter("doc_id = 99"), "copy")).values()
    ) == {2}


def test_empty_input_or_zero_weight_returns_no_rows_and_negative_weight_raises(corpus):
    assert (
        mix_sources(corpus.limit(0)).count()
        == mix_sources(corpus, {"absent": 1}).count()
        == 0
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(corpus, {"web": -1})


def test_query_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = physical_plan(queries.source_mix(spark, sample_dir))
    assert (
        plan.count("- Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )
