"""Cluster funds by risk and liquidity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.models.tiles import MIN_DAYS
from fundlake.scratch import materialize
from fundlake.session import create_local_df

FEATURES = {
    "volatility": "stddev_samp(pct_chg)",
    "liquidity": "ln(1 + avg(volume * close))",
    "idle_share": "avg(CAST(volume = 0 AS int))",
}

# k-means can converge to a poor local optimum. Restart if a cluster is empty, or if the
# within-cluster sum of squares exceeds this fraction of the total sum of squares.
_ACCEPTABLE_SPREAD = 0.6
_MAX_STARTS = 30


class ClusteringError(RuntimeError):
    """Raised when every k-means run has an empty cluster or an excessive within-cluster sum of squares."""


def segment_funds(bars: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on the standardized features and return each fund's `FEATURES` and `cluster`."""
    feature_exprs = [
        F.expr(f"{formula} AS {name}") for name, formula in FEATURES.items()
    ]
    fund_stats = bars.groupBy("symbol").agg(
        F.count("pct_chg").alias("days"), *feature_exprs
    )
    funds = materialize(fund_stats.filter(F.col("days") >= MIN_DAYS).drop("days"))
    points, total_sum_of_squares = _standardize_features(funds)
    distinct_points = sorted(
        point for (point,) in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        cluster_ids = create_local_df(
            bars.sparkSession,
            enumerate(distinct_points),
            "cluster int, point array<double>",
        )
        return points.join(cluster_ids, "point").select(*funds.columns, "cluster")
    vectors = points.withColumn("features", array_to_vector("point"))
    return (
        _fit_best_kmeans(vectors, num_clusters, total_sum_of_squares)
        .transform(vectors)
        .select(*funds.columns, "cluster")
    )


def _standardize_features(funds: DataFrame) -> tuple[DataFrame, float]:
    """Return the funds with their standardized features as `point`, and the total sum of squares."""
    moments = [
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in FEATURES
    ]
    count, *feature_stats = funds.selectExpr("count(*)", *moments).first()
    z_scores = [
        F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    return funds.withColumn("point", F.array(*z_scores)), count * sum(
        1 for _, stddev in feature_stats if stddev
    )


def _fit_best_kmeans(
    vectors: DataFrame, num_clusters: int, total_sum_of_squares: float
) -> KMeansModel:
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-5, maxIter=300, predictionCol="cluster"
        ).fit(vectors)
        empty_count = num_clusters - sum(map(bool, model.summary.clusterSizes))
        cost = model.summary.trainingCost
        if not empty_count and cost <= _ACCEPTABLE_SPREAD * total_sum_of_squares:
            return model
    raise ClusteringError(
        f"None of {_MAX_STARTS} starts left {_ACCEPTABLE_SPREAD:.0%} of the spread or less inside {num_clusters} segments."
    )
