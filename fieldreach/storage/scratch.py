"""Intermediate results, written to the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from fieldreach.storage.files import Files, ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fieldreach-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new scratch folder under the checkpoint directory."""
    return ManagedFolder(Files(spark), get_checkpoint_dir(spark), "fieldreach")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise the path of a new scratch folder."""
    return str(output_dir) if output_dir else new_scratch_folder(spark).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage and preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back.

    Prefer this to a checkpoint for wide rows: downstream reads benefit from column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = path or f"{new_scratch_folder(spark).path}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
