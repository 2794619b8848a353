"""K-d tree partitioning into shards of roughly equal byte size that co-locate documents with similar metadata.

The tree is built one level at a time, with one leaf per shard. Each node is split along its widest dimension at the
exact byte-weighted median. Splits are computed from a narrow metadata table and then used to assign the full documents
to shards without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fieldreach.llm.corpus import document_size_bytes
from fieldreach.llm.running import with_exclusive_prefix_sum
from fieldreach.llm.workspace import Workspace, checkpoint_result
from fieldreach.storage.publish import replacing

# A level has at most half this many nodes, which bounds the size of every broadcast table in this module.
MAX_SHARDS = 2**20

_HISTOGRAM_BINS = 1024
_POINT_COLUMNS = ("weight", "coordinates", "text_hash", "id_hash")


@dataclass(frozen=True)
class KdTree:
    """A k-d tree that maps documents to shards 0 to ``shards - 1``, stored as one DataFrame of splits per level."""

    dimensions: tuple[Column | str, ...]
    shards: int
    levels: tuple[DataFrame, ...]

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``shard`` column, preserving all rows without a shuffle."""
        points = _documents_to_points(documents, self.dimensions)
        assigned_df = _descend(points, self.shards, self.levels)
        return assigned_df.select(
            F.col("row").withField("shard", F.col("node")).alias("row")
        ).select("row.*")


def build_kd_tree(
    documents: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> KdTree:
    """Build a k-d tree with about ``target_bytes`` per leaf, or with ``shards`` leaves if specified.

    A node with an odd number of leaves is split proportionally rather than in half. Widths are normalized by each
    dimension's global range, and ties go to the first dimension. Null and non-finite numbers are treated as 0, and
    non-numeric dimensions are ordered by a hash of their value.

    Ties on metadata are broken by text and then by ``doc_id``. Documents with identical text and metadata therefore
    share a shard, unless that would move a split by more than half the size of the largest document: very large
    duplicate groups are split to avoid skew. Rows with the same id and text always stay together. Null texts have the
    same weight as empty ones. If there are too few documents, some shards are empty.
    """
    with Workspace(documents.sparkSession) as workspace:
        points = workspace.table(
            _documents_to_points(documents, dimensions).select(*_POINT_COLUMNS)
        )
        axes = [F.col("coordinates")[axis] for axis in range(len(dimensions))]
        extents = [F.max(axis) - F.min(axis) for axis in axes]
        total_bytes, max_bytes, *ranges = points.agg(
            F.sum("weight"), F.max("weight"), *extents
        ).first()
        shards = (
            max(1, -(-(total_bytes or 0) // target_bytes)) if shards is None else shards
        )
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {shards}")

        levels: list[DataFrame] = []
        for _ in range((shards - 1).bit_length()):
            points_to_split = _descend(points, shards, levels).filter(
                F.col("leaves") > 1
            )
            nodes = workspace.table(_choose_split_axes(points_to_split, ranges))
            levels.append(
                checkpoint_result(
                    _find_median_splits(
                        points_to_split, nodes, (max_bytes or 0) / 2, workspace
                    )
                )
            )
    return KdTree(tuple(dimensions), shards, tuple(levels))


def with_slots(sharded_df: DataFrame) -> DataFrame:
    """Add or replace ``slot``: the zero-based row number within each ``shard``, ordered by ``doc_id``, nulls first."""
    rows = sharded_df.drop("slot").select(
        F.struct("*").alias("row"), "shard", "doc_id", F.lit(1).alias("one")
    )
    return with_exclusive_prefix_sum(rows, ["shard"], ["doc_id"], "one").select(
        "row.*", F.col("before").alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str, name: str = "shards") -> None:
    """Publish one Parquet file per shard under ``output_dir/name/shard=<number>``, with rows in slot order."""
    with replacing(sharded_df.sparkSession, output_dir, [name]) as staging_dir:
        sorted_df = sharded_df.repartition("shard").sortWithinPartitions(
            "shard", "doc_id"
        )
        sorted_df.write.partitionBy("shard").parquet(f"{staging_dir}/{name}")


def _documents_to_points(
    documents: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    def to_coordinate(dimension: Column | str) -> Column:
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(documents.select(value).schema[0].dataType, NumericType):
            return F.hash(value).cast("double")
        numeric_value = value.cast("double")
        return F.when(F.abs(numeric_value) < 1e300, numeric_value).otherwise(0.0)

    return documents.select(
        F.struct("*").alias("row"),
        document_size_bytes().alias("weight"),
        F.array(*map(to_coordinate, dimensions)).alias("coordinates"),
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64("doc_id").alias("id_hash"),
    )


def _descend(points: DataFrame, shards: int, levels: Sequence[DataFrame]) -> DataFrame:
    """Route each point down the tree, adding its ``node`` (identified by its first shard) and count of ``leaves``."""
    assigned_df = points.withColumns({"node": F.lit(0), "leaves": F.lit(shards)})
    n_left_leaves = F.shiftright("leaves", 1)
    value = F.get("coordinates", F.col("axis")).alias("value")
    goes_right = F.struct(value, "text_hash", "id_hash") >= F.col("cut")
    for splits in levels:
        assigned_df = assigned_df.join(F.broadcast(splits), "node", "left").select(
            *points.columns,
            F.when(goes_right, F.col("node") + n_left_leaves)
            .otherwise(F.col("node"))
            .alias("node"),
            F.when(goes_right, F.col("leaves") - n_left_leaves)
            .otherwise(n_left_leaves)
            .alias("leaves"),
        )
    return assigned_df


def _choose_split_axes(points: DataFrame, ranges: Sequence[float | None]) -> DataFrame:
    """Return each node's widest ``axis``, its ``low`` and ``high`` bounds, and left-child target weight (``due``)."""
    extents = []
    for axis, global_range in enumerate(ranges):
        low = F.min(F.col("coordinates")[axis])
        high = F.max(F.col("coordinates")[axis])
        negated_width = ((low - high) / (global_range or 1.0)).alias("narrowness")
        extents.append(
            F.struct(
                negated_width,
                F.lit(axis).alias("axis"),
                low.alias("low"),
                high.alias("high"),
            )
        )
    left_weight = F.sum("weight") * (F.shiftright("leaves", 1) / F.col("leaves"))
    nodes = points.groupBy("node", "leaves").agg(
        F.array_min(F.array(*extents)).alias("side"), left_weight.alias("due")
    )
    return nodes.select("node", "side.axis", "side.low", "side.high", "due")


def _find_median_splits(
    points: DataFrame, nodes: DataFrame, split_penalty: float, workspace: Workspace
) -> DataFrame:
    """Return each node's split ``axis`` and ``cut``, the smallest sort key assigned to its right child.

    A histogram locates the bin containing the weighted median. Only that bin's points are sorted, and the sort is
    distributed across tasks because a single skewed value may account for most of a node.
    """
    normalized_value = F.try_divide(
        F.col("value") - F.col("low"), F.col("high") - F.col("low")
    )
    binned = (
        points.join(F.broadcast(nodes), "node")
        .withColumn("value", F.get("coordinates", F.col("axis")))
        .withColumn(
            "bin", F.coalesce(F.floor(normalized_value * _HISTOGRAM_BINS), F.lit(0))
        )
    )
    bin_target_weight = (
        F.col("due")
        - F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
        + F.col("weight")
    )
    median_bins = workspace.table(
        binned.groupBy("node", "due", "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("due_in_bin", bin_target_weight)
        .filter((F.col("due_in_bin") >= 0) & (F.col("due_in_bin") < F.col("weight")))
        .select("node", "bin", "due_in_bin")
    )
    sort_cols = ["value", "text_hash", "id_hash"]
    candidates = binned.join(F.broadcast(median_bins), ["node", "bin"]).select(
        "node", "axis", "due_in_bin", "weight", *sort_cols
    )
    return _choose_best_splits(
        with_exclusive_prefix_sum(candidates, ["node"], sort_cols, "weight"),
        split_penalty,
    )


def _choose_best_splits(candidates: DataFrame, split_penalty: float) -> DataFrame:
    """Choose the split closest to each node's target weight: before, after or within a run of identical texts.

    A split within a run is only chosen if it reduces the error by at least ``split_penalty``.
    """
    excess_weight = F.col("before") - F.col("due_in_bin")

    def build_split(error: Column, text_hash: Column, id_hash: Column) -> Column:
        split_key = F.struct(
            "value", text_hash.alias("text_hash"), id_hash.cast("long").alias("id_hash")
        )
        return F.struct(error.alias("miss"), split_key.alias("cut"))

    text_hash = F.col("text_hash")
    min_id_hash = F.lit(None)
    next_hash = F.coalesce(F.try_add(text_hash, F.lit(1)), text_hash)
    best_split = F.least(
        build_split(F.abs(F.min(excess_weight)), text_hash, min_id_hash),
        build_split(
            F.abs(F.max(excess_weight + F.col("weight"))), next_hash, min_id_hash
        ),
        F.min(
            build_split(
                F.abs(excess_weight) + split_penalty, text_hash, F.col("id_hash")
            )
        ),
    )
    splits_by_text = candidates.groupBy("node", "axis", "value", "text_hash").agg(
        best_split.alias("best")
    )
    return splits_by_text.groupBy("node", "axis").agg(F.min("best")["cut"].alias("cut"))
