"""Predict trip duration from pickup zone, hour, weekday, distance and payment label.

A gradient-boosted tree regressor from Spark ML, trained and scored as Spark
jobs.  Trips are split by a hash of the trip id, so the split is repeatable
and independent of partitioning.  Training uses plausible trips only (a
positive duration up to six hours, a distance from 0 to 100); every held-out
trip with the features present is scored.

The trees are trained on one weighted row for all trips with equal features.  They
minimise squared errors, so the splits are those of the single trips.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.trips import (payment_label, pickup_dayofweek, pickup_hour,
                                      trip_duration)

FEATURE_COLUMNS = ["zone_index", "payment_index", "pickup_hour", "pickup_dayofweek",
                   "trip_distance"]


def duration_features(current: DataFrame) -> DataFrame:
    """Label and raw features of each current trip; rows missing any are left out."""
    return (current.select(
        "trip_id",
        trip_duration().cast("double").alias("trip_duration"),
        F.col("pickup_location_id").cast("string").alias("zone"),
        payment_label().alias("payment_label"),
        pickup_hour().cast("double").alias("pickup_hour"),
        pickup_dayofweek().cast("double").alias("pickup_dayofweek"),
        F.col("trip_distance"))
        .dropna(subset=["trip_duration", "zone", "pickup_hour", "trip_distance"])
        .filter(~F.isnan("trip_distance")))


def is_held_out(test_share: int = 20):
    """True for the trips (about test_share percent) kept out of training."""
    return F.pmod(F.xxhash64("trip_id"), F.lit(100)) < test_share


def rounded_distances(trips: DataFrame, bins: int, max_distances: int = 4096) -> DataFrame:
    """Replace each distance by the nearest of ``bins`` quantiles, unless there are few distances.

    A tree with ``bins`` bins tells no more distances apart.  It splits halfway between
    two of them, which is also where the rounding changes.  Up to ``max_distances``
    different distances stay as they are.
    """
    if trips.select("trip_distance").distinct().count() <= max_distances:
        return trips
    shares = [i / (bins - 1) for i in range(bins)]
    marks = sorted(set(trips.approxQuantile("trip_distance", shares, 0.1 / bins)))
    if len(marks) < 2:  # nearly all distances are equal
        marks = [marks[0], marks[0] + 1]
    halfway = [(a + b) / 2 for a, b in zip(marks, marks[1:])]
    nearest = Bucketizer(splits=[-float("inf"), *halfway, float("inf")], inputCol="trip_distance", outputCol="_mark")
    return nearest.transform(trips).withColumn(
        "trip_distance", F.get(F.lit(marks), F.col("_mark").cast("int"))).drop("_mark")


def merge_equal_trips(trips: DataFrame) -> DataFrame:
    """One row per combination of features: its trips' mean duration, and their number as ``weight``."""
    return trips.groupBy(*FEATURE_COLUMNS).agg(
        F.avg("trip_duration").alias("trip_duration"), F.count(F.lit(1)).cast("double").alias("weight"))


def fit_and_score(current: DataFrame, test_share: int = 20, max_iter: int = 30,
                  max_depth: int = 6, seed: int = 7, max_seconds: int = 6 * 3600,
                  max_miles: float = 100) -> DataFrame:
    """Train on plausible non-held-out trips and score every held-out trip.

    Trips of up to ``max_seconds`` and ``max_miles`` are plausible.  The trees
    get a bin for every pickup zone, however many there are.

    Output: trip_id, trip_duration (actual whole seconds), predicted_duration
    and abs_error (seconds, doubles).
    """
    feats = duration_features(current).withColumn("_test", is_held_out(test_share))
    train = feats.filter(~F.col("_test") & (F.col("trip_duration") > 0)
                         & (F.col("trip_duration") <= max_seconds)
                         & (F.col("trip_distance") >= 0) & (F.col("trip_distance") <= max_miles)).persist()
    test = feats.filter(F.col("_test"))
    indexer = StringIndexer(inputCols=["zone", "payment_label"], outputCols=["zone_index", "payment_index"],
                            handleInvalid="keep").fit(train)
    bins = max(512, len(indexer.labelsArray[0]) + 1)
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    merged = merge_equal_trips(indexer.transform(rounded_distances(train, bins))).persist()
    # Training passes over the rows a few hundred times, so its tasks shouldn't be tiny.
    tasks = max(current.sparkSession.sparkContext.defaultParallelism, merged.count() // 500_000)
    train.unpersist()
    model = GBTRegressor(featuresCol="features", labelCol="trip_duration", weightCol="weight", maxIter=max_iter,
                         maxDepth=max_depth, maxBins=bins, seed=seed).fit(
        assembler.transform(merged.coalesce(tasks)))
    merged.unpersist()
    scored = model.transform(assembler.transform(indexer.transform(test)))
    return scored.select("trip_id", F.col("trip_duration").cast("bigint").alias("trip_duration"),
                         F.col("prediction").alias("predicted_duration"),
                         F.abs(F.col("prediction") - F.col("trip_duration")).alias("abs_error"))


def error_summary(scored: DataFrame) -> DataFrame:
    """Held-out MAE and median absolute error of the model and of a constant median guess."""
    med = scored.agg(F.percentile_approx("trip_duration", 0.5).alias("m")).scalar()
    with_base = scored.withColumn("_base_error", F.abs(F.col("trip_duration") - med))
    return with_base.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae"),
        F.percentile_approx("abs_error", 0.5).alias("median_abs_error"),
        F.avg("_base_error").alias("baseline_mae"))
