import itertools
import random
from collections import Counter

import pytest

from fieldreach.llm import set_links
from fieldreach.llm.heavy_light import choose_size_boundary
from fieldreach.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples


def brute_force(rows, width, percent):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        } - {()}

    def are_similar(left_id, right_id):
        overlap = len(shingles[left_id] & shingles[right_id])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        )

    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    components = brute_force_components(
        shingles,
        (pair for pair in itertools.combinations(shingles, 2) if are_similar(*pair)),
    )
    sizes = Counter(components.values())
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, sizes[component_id])
        for doc_id, component_id in components.items()
    )


def generate_near_duplicates(seed, vocab_size, n_originals=60, n_copies=540):
    """Generate small-vocabulary texts and chains of lightly edited copies, so many pairs are near the threshold."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocab_size)]
    texts = [
        rng.choices(words, k=rng.choice([1, 2, 4, 7, 12, 20, 40, 90]))
        for _ in range(n_originals)
    ]
    for _ in range(n_copies):
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(copy) + 1)
            copy[position : position + rng.randrange(2)] = rng.choices(
                words, k=rng.randrange(2)
            )
        texts.append(copy)
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tb\x0bC d",
        "a B c\r\nD ",
        "É b",
        "é b",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "vocabulary", "boundary"),
    [(1, 80, 40, 12), (3, 90, 5, 0), (2, 60, 12, 1000), (5, 80, 300, None)],
)
def test_groups_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, width, percent, vocabulary, boundary
):
    monkeypatch.setattr(set_links, "TILE_MEMBERS", 8)
    rows = generate_near_duplicates(width, vocabulary)
    result_df = find_near_duplicate_groups(
        documents(spark, rows), width, percent, boundary
    )
    assert collect_sorted_tuples(result_df) == brute_force(rows, width, percent)


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = set_links._verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(set_links, "_verified", verified_spy)
    words = [f"w{i}" for i in range(200)]
    n_copies = 3000
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(n_copies)
    ]
    groups_df = (
        find_near_duplicate_groups(documents(spark, rows))
        .select("component_id", "component_size")
        .distinct()
    )
    assert (
        collect_sorted_tuples(groups_df) == [(0, n_copies)]
        and sum(pair_counts) < 20 * n_copies
    )


def test_size_boundary_increases_with_inverted_list_length(spark):
    def compute_boundary(list_length):
        entry = f"named_struct('sets', {list_length}L)"
        sizes_df = spark.range(10, 400).selectExpr(
            "id AS size", f"array_repeat({entry}, int(id / 10 + 2)) AS prefix"
        )
        return choose_size_boundary(sizes_df)

    assert (
        0 < compute_boundary(2) < compute_boundary(300) < compute_boundary(1000) < 399
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    expected_rows = [
        (2, text),
        (4, "twice"),
        (None, "no id"),
        (6, "same id"),
        (7, None),
        (7, None),
        (8, ""),
        (9, " "),
    ]
    duplicate_rows = [
        (3, text + " more"),
        (None, text),
        (6, text),
        (4, "twice"),
        (5, "TWICE"),
        (None, "no id"),
    ]
    df = with_clashing_columns(documents(spark, duplicate_rows + expected_rows))
    assert collect_sorted_tuples(drop_near_duplicates(df)) == collect_sorted_tuples(
        with_clashing_columns(documents(spark, expected_rows))
    )


def test_empty_input_returns_no_rows_and_low_similarity_threshold_raises(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        find_near_duplicate_groups(documents(spark, []), percent=50)
