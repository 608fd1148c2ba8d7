"""Classify vessel encounters as contact or near miss, using a model trained on labelled encounters."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    posexplode,
    when,
)

from wakeline.config import DEFAULT_RULES
from wakeline.functions.times import epoch_seconds
from wakeline.learning.fitting import feature_vector, repartition_deterministically
from wakeline.operators.lookups import join_window_seconds, with_window
from wakeline.operators.validation import has_speed
from wakeline.runtime import materialize
from wakeline.sources.store import Store

_EVIDENCE_WINDOW_S = 600
# Event times are only accurate to a minute or two, so the before/after averages exclude pings this close to the event.
_TIMING_TOLERANCE_S = 120


def build_encounter_features(encounters: DataFrame, feed: DataFrame) -> DataFrame:
    """Build a feature vector per encounter from post-event behaviour: slowing, stopping, signal loss, status changes.

    Each indicator is aggregated to its min and max over both vessels, so features don't depend on vessel order or ids.
    """
    events = encounters.withColumn("event_ts", epoch_seconds(encounters, "occurred_at"))
    sides = events.select(
        "review_id",
        "event_ts",
        posexplode(array("own_mmsi", "other_mmsi")).alias("side", "mmsi"),
    )
    per_second = join_window_seconds(
        with_window(sides, col("event_ts"), _EVIDENCE_WINDOW_S),
        feed,
        sog=F.min(when(has_speed(), col("sog"))),
        off_engine=F.max(
            (~col("nav_status").isin(*DEFAULT_RULES.nav_statuses)).cast("int")
        ),
    )
    offset_s = col("unix_ts") - col("event_ts")

    def avg_before(name: str) -> Column:
        return avg(when(offset_s < -_TIMING_TOLERANCE_S, col(name)))

    def avg_after(name: str) -> Column:
        return avg(when(offset_s > _TIMING_TOLERANCE_S, col(name)))

    indicators = {
        "speed_lost": greatest(
            1 - (avg_after("sog") + 1) / (avg_before("sog") + 1), lit(0.0)
        ),
        "came_to_rest": (avg_before("sog") >= 1) & (avg_after("sog") < 1),
        "fell_silent": F.max(offset_s) <= _TIMING_TOLERANCE_S,
        "changed_status": avg_after("off_engine") - avg_before("off_engine"),
        "never_heard": count("unix_ts") == 0,
    }
    per_side = per_second.groupBy("review_id", "side").agg(
        *(
            coalesce(indicator.cast("double"), lit(0.0)).alias(name)
            for name, indicator in indicators.items()
        )
    )
    return per_side.groupBy("review_id").agg(
        feature_vector([agg(name) for name in indicators for agg in (F.min, F.max)])
    )


def train_contact_model(
    examples: DataFrame, store_path: str, num_partitions: int = 8
) -> None:
    """Fit a logistic regression on `features` and `collided` and commit it to the store.

    The store's model is set to None unless both classes are present. Training involves no randomness, so
    `num_partitions` only affects floating-point rounding.
    """
    store = Store(examples.sparkSession, store_path)
    num_classes = examples.agg(count_distinct("collided")).first()[0]
    store.notes["model"] = f"model-{uuid.uuid4().hex}" if num_classes == 2 else None
    if store.notes["model"]:
        estimator = LogisticRegression(
            labelCol="collided", regParam=0.05, maxIter=25, tol=1e-4
        )
        estimator.fit(
            repartition_deterministically(examples, ["review_id"], num_partitions)
        ).save(f"{store_path}/{store.notes['model']}")
    store.commit()


def score_contacts(encounters: DataFrame, store_path: str) -> DataFrame:
    """Add a `score` column with the predicted contact probability, or 0.5 if no model could be trained."""
    model_name = Store(encounters.sparkSession, store_path).notes["model"]
    if model_name is None:
        return encounters.withColumn("score", lit(0.5))
    scored = LogisticRegressionModel.load(f"{store_path}/{model_name}").transform(
        encounters
    )
    return scored.select(
        *encounters.columns,
        F.round(vector_to_array("probability")[1], 8).alias("score"),
    )


def classify_reviews(
    reviews: DataFrame, feed: DataFrame, store_path: str, hold_out_every: int = 4
) -> DataFrame:
    """Train on labelled encounters that are not `held_out`, then score the held-out and unlabelled encounters."""
    examples = materialize(
        reviews.select("review_id", "collided").join(
            build_encounter_features(reviews, feed), "review_id"
        )
    )
    is_labelled = col("collided").isin(0, 1).eqNullSafe(True)
    is_train = is_labelled & (col("review_id") % hold_out_every != 0)
    train_contact_model(examples.filter(is_train), store_path)
    return score_contacts(examples.filter(~is_train), store_path).select(
        "review_id", is_labelled.alias("held_out"), "score"
    )
