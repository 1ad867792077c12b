"""Groups of alike customers by k-means over spending, number of orders and recency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.checkpoints import materialize

FEATURES = ["spending", "order_count", "recency"]


def person_features(partials: DataFrame) -> DataFrame:
    """Per dated person with items: total_revenue, recency_days and the three features, each with mean 0 and deviation 1.

    ``partials`` are those of :func:`shoplens.operators.clv.person_partials`.  Recency is
    counted in days with fractions up to the latest purchase of all; a feature that is
    the same for everyone is 0.
    """
    people = partials.where(F.col("_has_items") & F.col("_last").isNotNull())
    latest = people.agg(F.max("_last").alias("_latest"))
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast("double")
    days = F.timestamp_diff("SECOND", F.col("_last"), F.col("_latest")) / 86_400
    raw = people.crossJoin(F.broadcast(latest)).select(
        "customer_unique_id",
        revenue.alias("total_revenue"),
        days.alias("recency_days"),
        F.log1p(revenue).alias("spending"),
        F.log(F.col("order_count").cast("double")).alias("order_count"),
        days.alias("recency"),
    )
    raw = materialize(raw)
    moments = [x for c in FEATURES for x in (F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_dev_{c}"), (F.min(c) < F.max(c)).alias(f"_varies_{c}"))]
    scaled = {c: F.when(F.col(f"_varies_{c}"), (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_dev_{c}")).otherwise(0.0) for c in FEATURES}
    return raw.crossJoin(F.broadcast(raw.agg(*moments))).withColumns(scaled).select(*raw.columns)


def fit_clusters(people: DataFrame, k: int = 4, starts: int = 4, rounds: int = 40) -> KMeansModel | None:
    """The k-means model with the least sum of squared distances of several random starts; None without people."""
    points = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(people).select("_features")
    # People with equal features are one weighted point, which every pass then reads once.
    points = materialize(points.groupBy("_features").agg(F.count(F.lit(1)).cast("double").alias("_weight")))
    if points.isEmpty():
        return None
    learner = KMeans(k=k, featuresCol="_features", weightCol="_weight", maxIter=rounds, tol=1e-3)
    # Solved row by row, as solving in blocks fails where there are fewer distinct points than clusters.
    models = (learner.setSeed(start).setSolver("row").fit(points) for start in range(starts))
    return min(models, key=lambda model: model.summary.trainingCost)


def assign_clusters(people: DataFrame, model: KMeansModel) -> DataFrame:
    """Adds ``cluster``: the nearest centre, numbered from 1 by mean total_revenue, highest first."""
    ready = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(people)
    placed = model.setPredictionCol("_cluster").transform(ready).drop("_features")
    means = placed.groupBy("_cluster").agg(F.avg("total_revenue").alias("_mean"))
    number = F.row_number().over(Window.orderBy(F.desc("_mean"), "_cluster")).cast("int")
    numbers = means.select("_cluster", number.alias("cluster"))
    return placed.join(F.broadcast(numbers), "_cluster").drop("_cluster")
