"""Market segmentation: cluster cars by size and performance."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.functions.sql import exprs
from carsift.operators.records import deduplicate_engines
from carsift.plans.alternatives import SIMILARITY_COLUMNS, build_rank_vectors
from carsift.sources.folders import new_scratch_path
from carsift.sources.published import publish
from carsift.sources.tables import load


def cluster_cars(
    engines: DataFrame,
    centroids_path: str,
    num_segments: int = 6,
    columns: Sequence[str] = SIMILARITY_COLUMNS,
) -> DataFrame:
    """Run k-means on percent ranks and return each car's segment and distance to its centroid.

    Centroids are written to ``centroids_path``, one row per segment with a mean rank per column.
    The number of segments is capped at the number of distinct rank vectors.
    """
    vectors = build_rank_vectors(engines, columns).withColumn(
        "features", array_to_vector(F.col("position"))
    )
    num_segments = len(vectors.select("position").distinct().take(num_segments))
    if num_segments < 2:
        clustered = vectors.selectExpr("*", "1 AS segment")
    else:
        model = KMeans(k=num_segments, seed=1, maxIter=60, tol=0.003).fit(vectors)
        clustered = model.transform(vectors).selectExpr(
            "*", "prediction + 1 AS segment"
        )
    agg_exprs = exprs(
        "count(*) AS cars",
        *(f"avg(position[{axis}]) AS {name}" for axis, name in enumerate(columns)),
    )
    centroids = publish(clustered.groupBy("segment").agg(*agg_exprs), centroids_path)
    sq_dist = " + ".join(
        f"pow(position[{axis}] - {name}, 2)" for axis, name in enumerate(columns)
    )
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        "url", "segment", f"sqrt({sq_dist}) AS distance"
    )


def car_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalogue into six segments, so that each car can be compared with its peers."""
    return cluster_cars(
        deduplicate_engines(load(spark, data_dir, "cars")),
        new_scratch_path(spark, "centres"),
    )
