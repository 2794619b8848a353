"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated, and documents that provably have no match are filtered out before the join.
The rest are bucketed by a size-aware join (``heavy_light``), and candidate pairs are verified against their full sets
(``set_links``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreach.llm.corpus import document_key, join_on_document
from fieldreach.llm.heavy_light import (
    assign_buckets,
    choose_size_boundary,
    compute_prefixes,
)
from fieldreach.llm.set_links import find_similarity_components
from fieldreach.llm.shingles import build_shingle_struct
from fieldreach.llm.workers import prepare_workers
from fieldreach.llm.workspace import Workspace, broadcast_if_small, checkpoint_result


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Assign every row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``component_size``.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100.
    Groups are the connected components of these matches. Shingles are compared by 64-bit hash. A text that is null or
    has no words matches nothing. Duplicate input rows each produce an output row. Rows with a null id match normally,
    but ``component_id`` is null only if every id in the group is null. Other columns are ignored.

    Sets of up to ``boundary`` shingles are treated as light (see ``heavy_light``). This only affects performance, and
    by default it is chosen to minimize the estimated cost.
    """
    return (
        _assign_duplicate_groups(documents, width, percent, boundary)
        .select("document.doc_id", "size", "first.doc_id", "component_size")
        .toDF("doc_id", "n_shingles", "component_id", "component_size")
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, preserving all columns.

    Rows whose text is null or has no words are always kept.
    """
    duplicates = _assign_duplicate_groups(documents, width, percent, None).filter(
        F.col("component_size") > 1
    )
    is_first = F.col("document") == F.col("first")
    key_counts = duplicates.groupBy("document", is_first.alias("is_first")).count()
    keys_to_drop = checkpoint_result(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    deduplicated_df = join_on_document(
        documents, broadcast_if_small(keys_to_drop.select("document")), "left_anti"
    )

    # If the row to keep is itself repeated, id and text cannot identify a single copy. Deduplicate those rows
    # separately so that only they are shuffled.
    repeated_keys = keys_to_drop.filter("is_first").select("document")
    if n_repeated := repeated_keys.count():
        repeated_df = join_on_document(
            documents, broadcast_if_small(repeated_keys, n_repeated), "left_semi"
        )
        return deduplicated_df.union(repeated_df.dropDuplicates(["doc_id", "text"]))
    return deduplicated_df


def _assign_duplicate_groups(
    documents: DataFrame, width: int, percent: int, boundary: int | None
) -> DataFrame:
    """Return each row's ``document`` key and set ``size``, with its group's ``first`` key and ``component_size``."""
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "width must be at least 1, and percent above 50 and at most 100"
        )
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select("doc_id", "text")
    with Workspace(spark) as workspace:
        with Workspace(spark) as prefilter_workspace:
            flagged_df = workspace.table(
                _flag_duplicate_candidates(texts, width, percent, prefilter_workspace)
            )
        sets = workspace.table(
            _build_distinct_shingle_sets(
                texts, flagged_df.filter("may_link"), width, workspace
            )
        )
        with Workspace(spark) as prefix_workspace:
            prefixes = workspace.table(
                compute_prefixes(sets, percent, prefix_workspace)
            )
        bucket_members = assign_buckets(
            prefixes, choose_size_boundary(prefixes) if boundary is None else boundary
        )
        components = find_similarity_components(
            sets, bucket_members, percent, workspace
        )

        component = F.coalesce("component", "set_id").alias("component")
        component_lookup = sets.join(components, "set_id", "left").select(
            "fingerprint", component
        )
        candidates = workspace.table(
            flagged_df.filter("may_link").join(component_lookup, "fingerprint")
        )
        first_key = F.min(F.struct(F.col("document.doc_id").isNull(), "document"))[
            "document"
        ].alias("first")
        groups = workspace.table(
            candidates.groupBy("component").agg(
                first_key, F.count("*").alias("component_size")
            )
        )
        singletons = flagged_df.filter(~F.col("may_link")).select(
            "document", "size", "document", F.lit(1).cast("long")
        )
        group_members = candidates.join(groups, "component").select(
            "document", "size", "first", "component_size"
        )
        return checkpoint_result(group_members.union(singletons))


def _flag_duplicate_candidates(
    texts: DataFrame, width: int, percent: int, workspace: Workspace
) -> DataFrame:
    """Return each row's ``document`` key, set ``size``, ``fingerprint`` and a ``may_link`` flag for possible matches.

    A set cannot match if more than 100 - ``percent`` percent of its shingles occur in no other row. These unique
    shingles are counted exactly, but only within a hash range twice as wide as that margin, which is enough to rule
    out most non-duplicates. All remaining rows go through the full join, so there are no false negatives.
    """
    shingled_df = texts.select(
        document_key(),
        build_shingle_struct(width, share=2 * (100 - percent) / 100).alias("set"),
    )
    rows = workspace.table(
        shingled_df.select(
            "document", "set.*", F.monotonically_increasing_id().alias("row")
        )
    )
    shingle_counts = (
        rows.select("row", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), F.count("*").alias("rows"))
    )
    unique_counts = (
        shingle_counts.filter(F.col("rows") == 1)
        .groupBy("row")
        .agg(F.count("*").alias("unshared"))
    )
    max_overlap = F.col("size") - F.coalesce("unshared", F.lit(0))
    may_link = (F.col("size") > 0) & (100 * max_overlap >= percent * F.col("size"))
    return rows.join(unique_counts, "row", "left").select(
        "document", "size", "fingerprint", may_link.alias("may_link")
    )


def _build_distinct_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Build the full shingle set for each distinct fingerprint from one of its texts, and assign a new ``set_id``."""
    keys = workspace.table(
        candidates.groupBy("fingerprint")
        .agg(F.min("document").alias("document"))
        .select("document")
    )
    return (
        join_on_document(texts, broadcast_if_small(keys), "left_semi")
        .select(build_shingle_struct(width, sketched=True).alias("set"))
        .select("set.*")
        .dropDuplicates(["fingerprint"])
        .withColumn("set_id", F.monotonically_increasing_id())
    )
