"""Traffic flow clustering, and daily anomaly scores that compare each vessel with other traffic in the same cells."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    floor,
    least,
    lit,
    ln,
    radians,
    sin,
)

from wakeline.config import DEFAULT_RULES
from wakeline.functions.geo import position, wrap_degrees
from wakeline.functions.grid import CELL_KEY, map_cell
from wakeline.functions.times import utc_date
from wakeline.learning.fitting import feature_vector, repartition_deterministically
from wakeline.operators.tracks import first_ping_per_bucket
from wakeline.operators.validation import has_course, has_speed
from wakeline.runtime import materialize

# Scale factors from degrees of latitude and longitude to radii of the default study circle.
STUDY_RADII_PER_DEGREE = (1.2, 0.685)
# Bins per feature unit. Points are binned before clustering to bound the size of the training set.
_BOXES_PER_UNIT = 40

# Motion is binned into 8 course sectors and 4 speed bands. The last band has no upper bound.
_SECTOR_DEG = 45
_BAND_KNOTS = 6
_BANDS = 4
_MOTION_BINS = 360 // _SECTOR_DEG * _BANDS


def _flow_features(
    centre: tuple[float, float], radii_per_degree: tuple[float, float]
) -> dict[str, Column]:
    """Scale position to study circle radii and encode course as a unit vector, so that both have equal weight."""
    return {
        "y": (col("lat") - centre[0]) * radii_per_degree[0],
        "x": wrap_degrees(col("lon") - centre[1]) * radii_per_degree[1],
        "east": sin(radians("cog")),
        "north": cos(radians("cog")),
    }


def cluster_flows(
    pings: DataFrame,
    num_clusters: int = 16,
    centre: tuple[float, float] = (DEFAULT_RULES.circle.lat, DEFAULT_RULES.circle.lon),
    radii_per_degree: tuple[float, float] = STUDY_RADII_PER_DEGREE,
    seed: int = 1,
    num_partitions: int = 8,
) -> DataFrame:
    """Assign a k-means `cluster_id` to the first ping with a valid course for each vessel and minute.

    The model is fitted on weighted bins, whose count does not grow with the feed. The pings are scanned only twice:
    once for binning and once for cluster assignment. `seed` and `num_partitions`, the number of training partitions,
    together determine the random initialisation.
    """
    features = _flow_features(centre, radii_per_degree)
    points = materialize(
        first_ping_per_bucket(pings.filter(has_course()), "cog")
    ).withColumns(features)
    bin_keys = [
        floor(col(axis) * _BOXES_PER_UNIT).alias(f"{axis}_box") for axis in features
    ]
    bins = materialize(
        points.groupBy(*bin_keys).agg(
            count("*").alias("weight"), feature_vector(list(map(avg, features)))
        )
    )
    if bins.isEmpty():
        return points.select("mmsi", "unix_ts", lit(0).alias("cluster_id"))
    # The default block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_id",
        solver="row",
        maxIter=25,
        tol=0.005,
        seed=seed,
    )
    model = estimator.fit(
        repartition_deterministically(
            bins, [f"{axis}_box" for axis in features], num_partitions
        )
    )
    return model.transform(
        points.select("mmsi", "unix_ts", feature_vector(list(map(col, features))))
    ).drop("features")


def score_anomalies(pings: DataFrame) -> DataFrame:
    """Score how anomalous each vessel's motion is per day, relative to all other vessels in the same map cells.

    The score is the surprisal: the negative log of the motion bin's relative frequency among other vessels' pings in
    the cell, with add-one smoothing.
    """
    downsampled = first_ping_per_bucket(
        pings.filter(has_speed() & has_course()), "sog", "cog"
    )
    speed_band = least(floor(col("sog") / _BAND_KNOTS), lit(_BANDS - 1))
    motion_bin = floor(col("cog") / _SECTOR_DEG) * _BANDS + speed_band
    binned = downsampled.withColumns(
        map_cell(position())
        | {"motion": motion_bin, "ping_date": utc_date(col("unix_ts"))}
    )
    counts = materialize(
        binned.groupBy(*CELL_KEY, "motion", "mmsi", "ping_date").agg(
            count("*").alias("pings")
        )
    )

    total_counts = (
        counts.groupBy(*CELL_KEY, "motion")
        .agg(F.sum("pings").alias("all_alike"))
        .withColumn("all_here", F.sum("all_alike").over(Window.partitionBy(*CELL_KEY)))
    )
    vessel_counts = counts.withColumn(
        "own_here", F.sum("pings").over(Window.partitionBy(*CELL_KEY, "mmsi"))
    ).withColumn(
        "own_alike",
        F.sum("pings").over(Window.partitionBy(*CELL_KEY, "mmsi", "motion")),
    )
    others_in_bin = col("all_alike") - col("own_alike")
    others_in_cell = col("all_here") - col("own_here")
    surprisal = -ln((others_in_bin + 1) / (others_in_cell + _MOTION_BINS))
    return (
        vessel_counts.join(total_counts, [*CELL_KEY, "motion"])
        .groupBy("mmsi", "ping_date")
        .agg(
            F.sum("pings").alias("minute_pings"),
            (F.sum(surprisal * col("pings")) / F.sum("pings")).alias("mean_surprise"),
            F.max(surprisal).alias("max_surprise"),
        )
    )
