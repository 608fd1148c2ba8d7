"""Predict ship type from motion features for vessels that do not report one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    desc,
    greatest,
    hypot,
    lit,
    ln,
    log1p,
    lower,
    pandas_udf,
    radians,
    sin,
    stddev_pop,
    trim,
    when,
)

from wakeline.config import UNKNOWN_SOG
from wakeline.functions.times import time_bucket
from wakeline.learning.fitting import feature_array, is_held_out_vessel
from wakeline.operators.grouping import min_row_per_key
from wakeline.operators.validation import has_course, is_making_way, located_pings
from wakeline.runtime import materialize, materialize_if_any

_TYPES_AT_ONCE = 1000
# Relative and absolute regularisation added to each variance, because some features are constant or collinear.
_SHRINKAGE = 0.01
_LEAST_VARIANCE = 1e-8
_SPEED_BANDS_KNOTS = (0, 1, 4, 7, 10, 14, 20, UNKNOWN_SOG)


@dataclass(frozen=True)
class FourierFeatureSettings:
    """Settings for random Fourier features of a Laplacian kernel (Rahimi and Recht, NIPS 2007).

    These features let a linear model fit non-linear boundaries. `count` bounds the model size. `penalty` regularises
    them, with less effect as the number of vessels grows.
    """

    count: int = 512
    frequency: float = 1 / 3
    penalty: float = 0.1
    seed: int = 1

    def extend(self, features: pd.Series) -> np.ndarray:
        """Return a matrix with one row per vessel: its input features followed by their random Fourier features."""
        inputs = np.stack(features)
        rng = np.random.default_rng(self.seed)
        frequencies = self.frequency * rng.standard_cauchy(
            (inputs.shape[1], self.count)
        )
        return np.hstack(
            [
                inputs,
                np.cos(inputs @ frequencies + rng.uniform(0, 2 * np.pi, self.count)),
            ]
        )


def _get_most_common_types(pings: DataFrame) -> DataFrame:
    normalized = pings.select("mmsi", lower(trim("ship_type")).alias("known_type"))
    grouped = normalized.where(~col("known_type").isin("", "undefined")).groupBy(
        "mmsi", "known_type"
    )
    return min_row_per_key(
        grouped.agg((-F.count("*")).alias("rarity")), ["mmsi"], ["rarity", "known_type"]
    ).drop("rarity")


def _build_motion_features(pings: DataFrame) -> DataFrame:
    """Build per-vessel features from speed, course consistency, reporting rate and transponder class."""
    course = radians(when(has_course(), col("cog")))
    per_minute = pings.groupBy("mmsi", time_bucket(col("unix_ts"))).agg(
        F.count("*").alias("reports"),
        avg("sog").alias("sog"),
        avg(sin(course)).alias("east"),
        avg(cos(course)).alias("north"),
        avg((col("mobile_type") == "Class B").cast("int")).alias("class_b"),
    )
    sog = col("sog")
    speed_stats = [avg(sog), avg(when(sog >= 1, sog)), F.max(sog), stddev_pop(sog)]
    band_fractions = [
        avg(((sog >= low) & (sog < high)).cast("int"))
        for low, high in pairwise(_SPEED_BANDS_KNOTS)
    ]
    track_stats = [
        hypot(avg("east"), avg("north")),
        ln(avg("reports")),
        avg("class_b"),
        ln(F.count("*")),
    ]
    return per_minute.groupBy("mmsi").agg(
        feature_array([*map(log1p, speed_stats), *band_fractions, *track_stats]).alias(
            "features"
        )
    )


def _build_examples(vessels: DataFrame, fourier: FourierFeatureSettings) -> DataFrame:
    @pandas_udf("array<double>")
    def add_fourier_features(features: pd.Series) -> pd.Series:
        return pd.Series(list(fourier.extend(features)))

    return vessels.select("known_type", add_fourier_features("features").alias("point"))


def _compute_type_profiles(examples: DataFrame) -> DataFrame:
    """Compute the number of `vessels` and the `mean` feature vector for each `known_type`."""
    mean = vector_to_array(Summarizer.mean(array_to_vector("point")))
    return examples.groupBy("known_type").agg(
        F.count("*").alias("vessels"), mean.alias("mean")
    )


def _sum_weighted_outer_products(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Sum `weight * outer(point, point)` over a partition and yield the rows of the resulting matrix."""
    total = 0
    for batch in filter(len, batches):
        points = np.stack(batch["point"])
        total = total + (points.T * batch["weight"].to_numpy()) @ points
    if np.ndim(total):
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})


def _pooled_covariance(
    examples: DataFrame, profiles: DataFrame, fourier: FourierFeatureSettings
) -> np.ndarray:
    """Compute the regularised within-class covariance from the points' outer products minus those of their means."""
    means = profiles.select("mean", -col("vessels"))
    weighted = examples.select("point", lit(1).alias("weight")).union(means)
    partial_sums = weighted.mapInPandas(
        _sum_weighted_outer_products, "row long, sums array<double>"
    )
    rows = (
        partial_sums.groupBy("row")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))))
        .collect()
    )
    num_vessels = profiles.agg(F.sum("vessels")).first()[0]
    covariance = np.round(
        np.array([sums for _, sums in sorted(rows)]) / num_vessels, 12
    )
    ridge = _SHRINKAGE * covariance.diagonal() + _LEAST_VARIANCE
    ridge[len(ridge) - fourier.count :] += fourier.penalty * fourier.count / num_vessels
    return covariance + np.diag(ridge)


def _predict_best_type(
    profiles: tuple[Row, ...], covariance: np.ndarray, fourier: FourierFeatureSettings
) -> Column:
    """Return the `score` and `name` of each vessel's most likely type among `profiles`."""
    means = np.round([profile.mean for profile in profiles], 9).T
    log_priors = np.log([profile.vessels for profile in profiles])
    names = np.array([profile.known_type for profile in profiles], object)

    @pandas_udf("score double, name string")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Solve in the task, where NumPy is limited to the task's cores.
        # Elsewhere its threads can stall for minutes on a shared machine.
        weights = np.linalg.solve(covariance, means)
        intercepts = log_priors - (means * weights).sum(axis=0) / 2
        for features in batches:
            scores = fourier.extend(features) @ weights + intercepts
            yield pd.DataFrame(
                {"score": scores.max(axis=1), "name": names[scores.argmax(axis=1)]}
            )

    return predict("features")


def predict_ship_types(
    feed: DataFrame, fourier: FourierFeatureSettings = FourierFeatureSettings()
) -> DataFrame:
    """Return a `predicted_type` for every vessel that is held out or has no `known_type`.

    Uses linear discriminant analysis on the motion features and their random Fourier features, fitted from aggregates
    of all training vessels. Ship type is free text with unbounded cardinality. Each distinct value is a class, so
    classes are scored in blocks of bounded size.
    """
    pings = located_pings(feed).where(is_making_way())
    vessels = materialize(
        _build_motion_features(pings).join(
            _get_most_common_types(pings), "mmsi", "left"
        )
    )
    is_train = col("known_type").isNotNull() & ~is_held_out_vessel()
    examples = _build_examples(vessels.where(is_train), fourier)
    scored = vessels.where(~is_train).withColumn(
        "best", lit(None).cast("struct<score: double, name: string>")
    )
    if (profiles := materialize_if_any(_compute_type_profiles(examples))) is not None:
        covariance = _pooled_covariance(examples, profiles, fourier)
        for block in batched(
            profiles.orderBy(desc("known_type")).toLocalIterator(), _TYPES_AT_ONCE
        ):
            scored = materialize(
                scored.withColumn(
                    "best",
                    greatest("best", _predict_best_type(block, covariance, fourier)),
                )
            )
    return scored.select("mmsi", "known_type", col("best.name").alias("predicted_type"))
