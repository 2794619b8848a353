"""Officer segmentation by contact activity."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.concurrency import run_concurrently
from fieldreach.jobs import job
from fieldreach.plans.accounts.table import read_open_accounts
from fieldreach.storage.scratch import checkpoint

NUM_SEGMENTS = 4
RATE_COLUMNS = ("call_rate", "visit_rate", "repeat_rate")
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_KMEANS_RUNS = 3


def segment_officers(
    accounts: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster officers by the shares of their accounts that were called, visited and contacted more than once.

    K-means runs on the distinct rate combinations, weighted by officer count. Segments are numbered from
    least to most active.
    """
    officers = checkpoint(
        accounts.filter(F.col("officer_emp_id").isNotNull())
        .groupBy("officer_emp_id")
        .agg(
            F.count("*").alias("accounts"),
            F.avg("call_coverage").alias("call_rate"),
            F.avg("visit_coverage").alias("visit_rate"),
            F.avg((F.col("total_intensity") > 1).cast("int")).alias("repeat_rate"),
        )
    )
    # Sort for reproducibility: seeded centroid initialisation depends on row order.
    points = checkpoint(
        officers.groupBy(*RATE_COLUMNS).count().sortWithinPartitions(*RATE_COLUMNS)
    )
    if points.isEmpty():
        return officers.withColumn("segment_no", F.lit(0))

    assemble_features = VectorAssembler(
        inputCols=list(RATE_COLUMNS), outputCol="features"
    ).transform
    vectors = assemble_features(points)

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than segments.
        return KMeans(k=num_segments, weightCol="count", solver="row", seed=seed).fit(
            vectors
        )

    models = run_concurrently(
        accounts.sparkSession, [partial(fit, seed) for seed in range(_NUM_KMEANS_RUNS)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    activity = [centroid.sum() for centroid in best_model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment_no = (
        F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    ).cast("int")
    return best_model.transform(assemble_features(officers)).select(
        *officers.columns, segment_no.alias("segment_no")
    )


@job
def officer_work_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Segment officers into four work styles by the call, visit and repeat contact rates of their open accounts."""
    return segment_officers(read_open_accounts(spark, input_dir))
