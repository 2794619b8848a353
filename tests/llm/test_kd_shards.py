import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldreach.llm import queries
from fieldreach.llm.kd_shards import build_kd_tree, with_slots, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples


def test_kd_tree_splits_at_median_of_widest_dimension(spark, tmp_path):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id", "'123456789' AS text", "id % 16 AS x", "id div 16 * 1000 AS y"
    )
    tree = build_kd_tree(grid_df, ["x", "y"], target_bytes=700)
    assert tree.shards == 4
    assert all(
        shard == 2 * (x >= 8) + (y >= 8000)
        for x, y, shard in collect_sorted_tuples(
            tree.assign(grid_df), "x", "y", "shard"
        )
    )

    write_shards(tree.assign(grid_df), str(tmp_path))
    ids_by_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(ids_by_file) == 4 and all(
        len(ids) == 64 and ids == sorted(ids) for ids in ids_by_file
    )


def test_large_duplicate_group_is_split_to_balance_odd_shard_count(spark):
    text_expr = "if(id % 2 = 0, 'the same text again', repeat('x', CAST(id % 37 AS int)) || id) AS text"
    corpus_df = spark.range(3000).selectExpr(
        "id AS doc_id", text_expr, "if(id % 3 = 0, 'hot', NULL) AS source"
    )
    sharded_df = build_kd_tree(
        corpus_df, [F.length("text"), "source"], shards=3
    ).assign(corpus_df)
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            sharded_df.groupBy("shard").agg(F.sum(F.length("text") + 1))
        )
    ]
    assert len(sizes) == 3 and max(sizes) - min(sizes) <= 3 * 41


def test_assigns_shard_and_slot_to_every_edge_case_row(spark):
    df = with_clashing_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), *[(99, "twice")] * 2]
        )
    )
    edge_case_col = F.expr(
        "element_at(array(double('nan'), double('inf'), NULL, 1D), CAST(doc_id % 4 + 1 AS int))"
    )
    sharded_df = with_slots(
        build_kd_tree(df, [edge_case_col, "lang", "n_chars"], shards=2).assign(df)
    )
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(df.drop("shard", "slot"))
    assignments = collect_sorted_tuples(sharded_df, "shard", "slot")
    assert assignments == [
        (shard, slot)
        for shard in (0, 1)
        for slot in range(sum(s == shard for s, _ in assignments))
    ]


def test_empty_input_returns_no_rows_and_zero_shard_count_raises(spark):
    empty_df = documents(spark, [])
    assert (
        with_slots(
            build_kd_tree(empty_df, ["n_chars"], shards=2).assign(empty_df)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="shards"):
        build_kd_tree(empty_df, ["n_chars"], shards=0)


def test_query_returns_eight_balanced_shards_and_colocates_small_groups(
    spark, sample_dir
):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    sharded_rows = queries.document_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in sharded_rows) == sorted(texts)

    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        encoded = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(encoded) + 1,
            zlib.crc32(encoded),
            "bytes",
        )
        rows_by_shard[row.shard].append(row)
        shards_by_text[encoded].add(row.shard)
    assert (
        sorted(rows_by_shard) == list(range(8))
        and max(map(len, shards_by_text.values())) == 1
    )
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert sum(row.size for row in rows) == pytest.approx(
            sum(row.size for row in sharded_rows) / 8, rel=0.05
        )
