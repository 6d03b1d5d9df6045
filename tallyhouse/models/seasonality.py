"""Company segmentation by the distribution of spend across calendar months."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
)

from tallyhouse.functions.money import safe_divide, total
from tallyhouse.session import run_concurrently, materialize

_MONTHS = range(12)


def seasonality_segments(
    monthly: DataFrame,
    start: date,
    end: date,
    n_segments: int = 4,
    min_months: int = 12,
    n_starts: int = 3,
) -> DataFrame:
    """Cluster companies with at least ``min_months`` of positive spend from ``start`` to ``end``.

    A company's profile is the share of that spend in each calendar month. ``peak_share`` is the
    largest share, and ``distance`` is the Euclidean distance to the segment's centroid. K-means
    can converge to a poor local optimum, so the lowest-cost model of ``n_starts`` runs is used.
    """
    amount = col("totalAmount")
    month = col("month")
    shares = [
        safe_divide(total(amount, where=F.month(month) == i + 1), F.sum(amount))
        for i in _MONTHS
    ]
    profiles = materialize(
        monthly.filter(month.between(start, end) & (amount > 0))
        .groupBy("societyId")
        .agg(count("*").cast("int").alias("n_months"), array(shares).alias("profile"))
        .filter(col("n_months") >= min_months)
        .sortWithinPartitions("societyId")
    )
    # K-means fails with fewer than two distinct points.
    if profiles.agg(F.min("profile") != F.max("profile")).first()[0]:
        segmented = _cluster(profiles, n_segments, n_starts)
    else:
        segmented = profiles.withColumns({"segment": lit(0), "distance": lit(0.0)})
    peak_share = array_max("profile").alias("peak_share")
    return segmented.select("societyId", "n_months", peak_share, "segment", "distance")


def _cluster(profiles: DataFrame, n_segments: int, n_starts: int) -> DataFrame:
    points = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=n_segments, seed=s, predictionCol="segment") for s in range(n_starts)
    ]
    models = run_concurrently(
        points.sparkSession, [partial(e.fit, points) for e in estimators]
    )
    clustered = min(models, key=lambda m: round(m.summary.trainingCost, 9)).transform(
        points
    )

    # Recompute the centroids, because the model's cluster centres predate its final assignment.
    profile = col("profile")
    centroid = col("mean")
    centroids = clustered.groupBy("segment").agg(
        array([avg(profile[i]) for i in _MONTHS]).alias("mean")
    )
    distance = sqrt(sum(F.pow(profile[i] - centroid[i], 2) for i in _MONTHS))
    # Safe to broadcast: one row per segment.
    return clustered.join(broadcast(centroids), "segment").withColumn(
        "distance", distance
    )
