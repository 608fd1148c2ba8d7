"""Test the models for held-out accuracy, data leakage and invariance to partitioning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, percentile_approx, when

from tests.support import (
    METRES_PER_DEGREE,
    MARCH_START_TS,
    as_tuples,
    assert_rows,
    make_df,
    metres_between,
    make_ping,
    run_sql,
)
from wakeline.learning import ship_types
from wakeline.learning.contact import classify_reviews
from wakeline.learning.fitting import is_held_out_vessel
from wakeline.learning.flows import cluster_flows
from wakeline.learning.forecast import forecast_positions
from wakeline.learning.ship_types import predict_ship_types
from wakeline.plans import models, models_sql
from wakeline.plans.inputs import read_valid_pings
from wakeline.runtime import TASK_ROWS
from wakeline.sources.tables import read_pings, read_table


@pytest.fixture(scope="module")
def large(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_collision_classifier_meets_auc_threshold_on_held_out_reviews(spark, large):
    scores = models.collision_classifier(spark, large).toPandas()
    labels = run_sql(
        "FROM encounter_reviews WHERE review_id % 4 = 0 OR collided IS NULL", large
    ).to_pandas()
    scored = scores.merge(labels, on="review_id", how="outer", validate="1:1")
    assert (
        scored.score.between(0, 1).all()
        and (scored.held_out == scored.collided.notna()).all()
    )
    positive_scores, negative_scores = (
        scored.score[scored.collided == label].to_numpy() for label in (1, 0)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    print(f"area under the ROC curve {roc_auc:.3f}")
    assert roc_auc >= 0.8


def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    reviews_df = read_table(spark, small, "encounter_reviews")
    feed_df = read_pings(spark, small)
    flipped_df = reviews_df.withColumn(
        "collided", F.abs((col("review_id") % 4 == 0).cast("int") - col("collided"))
    )
    assert_rows(
        *(
            as_tuples(classify_reviews(df, feed_df, str(tmp_path)))
            for df in (reviews_df, flipped_df.repartition(3))
        )
    )


def test_single_class_training_data_gives_neutral_score(spark, small, tmp_path):
    negatives_df = read_table(spark, small, "encounter_reviews").withColumns(
        {"collided": lit(0), "other_mmsi": lit(None)}
    )
    assert_rows(
        classify_reviews(negatives_df, make_df(spark, []), str(tmp_path))
        .select("score")
        .distinct(),
        [(0.5,)],
    )


def test_ship_type_accuracy_beats_majority_class_baseline(spark, large):
    predictions = models.ship_type_from_motion(spark, large).toPandas()
    vessels = run_sql(models_sql.KNOWN_SHIP_TYPES, large).to_pandas()
    train_mask = vessels.known_type.notna() & ~vessels.mmsi.str.endswith(("0", "5"))
    assert_rows(
        predictions[["mmsi", "known_type"]].to_numpy(), vessels[~train_mask].to_numpy()
    )
    assert set(predictions.predicted_type) <= set(vessels.known_type[train_mask])
    held_out = predictions.dropna()
    accuracy, baseline_accuracy = (
        (held_out.known_type == predicted).mean()
        for predicted in (
            held_out.predicted_type,
            vessels.known_type[train_mask].mode()[0],
        )
    )
    print(f"accuracy {accuracy:.3f} against {baseline_accuracy:.3f}")
    assert len(held_out) >= 100 and accuracy >= baseline_accuracy + 0.15


def test_held_out_ship_types_do_not_affect_predictions(spark, small):
    feed_df = read_pings(spark, small)
    relabelled_df = feed_df.withColumn(
        "ship_type", when(is_held_out_vessel(), "Submarine").otherwise(col("ship_type"))
    )
    assert_rows(
        *(
            predict_ship_types(df).drop("known_type")
            for df in (feed_df, relabelled_df.repartition(3))
        )
    )


@pytest.mark.parametrize("at_once", [1000, 40])
def test_learns_every_ship_type_with_high_label_cardinality(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(ship_types, "_TYPES_AT_ONCE", at_once)
    pings = [
        make_ping(
            f"{type_id}-{i}",
            0,
            sog=1 + type_id / 2 + i / 1000,
            ship_type=f"type {type_id}",
        )
        for type_id in range(150)
        for i in ((1, 2, 5, 6, 7, 8) if type_id < 70 else (4, 5))
    ]
    predictions_df = predict_ship_types(make_df(spark, pings))
    assert_rows(
        predictions_df,
        [
            (f"{type_id}-5", f"type {type_id}", f"type {type_id}")
            for type_id in range(150)
        ],
    )


def test_classifies_ship_types_that_are_not_linearly_separable(spark):
    type_by_speed = {21: "ferry", 30: "patrol", 43: "ferry"}
    pings = [
        make_ping(f"{knots}-{i}", 0, sog=knots + i / 100, ship_type=ship_type)
        for knots, ship_type in type_by_speed.items()
        for i in range(100)
    ]
    confusion_df = (
        predict_ship_types(make_df(spark, pings))
        .groupBy("known_type", "predicted_type")
        .count()
    )
    assert_rows(confusion_df, [("ferry", "ferry", 40), ("patrol", "patrol", 20)])


@pytest.mark.parametrize(
    "query",
    [
        models.ship_type_from_motion,
        models.traffic_flow_clusters,
        models.position_forecast,
    ],
)
def test_partitioning_settings_do_not_affect_model_output(spark, small, tune, query):
    expected = as_tuples(query(spark, small))
    tune(TASK_ROWS, 20)
    tune("spark.sql.shuffle.partitions", 3)
    assert_rows(query(spark, small), expected)


@pytest.mark.parametrize(
    ("stated", "predicted"), [(" CARGO ", "cargo"), ("Undefined", None)]
)
def test_ship_types_with_one_or_no_training_labels(spark, stated, predicted):
    feed_df = make_df(
        spark,
        [make_ping("1", 0, ship_type=stated), make_ping("5", 0, ship_type="Tanker")],
    )
    assert_rows(
        predict_ship_types(feed_df).where("mmsi = '5'"), [("5", "tanker", predicted)]
    )


def test_forecast_error_is_small_relative_to_distance_travelled(spark, large):
    cases = run_sql(models_sql.FORECAST_CASES, large).to_pandas()
    forecasts = (
        models.position_forecast(spark, large)
        .toPandas()
        .merge(cases, how="outer", validate="1:1")
    )
    assert forecasts.notna().all(axis=None)

    def median_error_m(prefix: str) -> float:
        coordinates = forecasts[
            [f"{prefix}lat", f"{prefix}lon", "true_lat", "true_lon"]
        ].to_numpy()
        return np.median(
            [
                metres_between(
                    {"lat": lat, "lon": lon}, {"lat": true_lat, "lon": true_lon}
                )
                for lat, lon, true_lat, true_lon in coordinates
            ]
        )

    print(
        f"median miss {median_error_m('pred_'):.0f} m of {median_error_m(''):.0f} m sailed"
    )
    assert median_error_m("pred_") <= 0.15 * median_error_m("")


def test_future_pings_of_held_out_vessels_do_not_affect_forecasts(spark, small):
    pings_df = read_valid_pings(spark, small)
    forecasts_df = forecast_positions(pings_df)
    cutoff_ts = forecasts_df.agg(percentile_approx("unix_ts", 0.5)).first()[0]
    perturbed_df = pings_df.withColumn(
        "lat",
        col("lat")
        + when(is_held_out_vessel() & (col("unix_ts") > cutoff_ts), 1e-4).otherwise(0),
    )
    assert_rows(
        *(
            df.where(col("unix_ts") <= cutoff_ts)
            for df in (forecasts_df, forecast_positions(perturbed_df))
        )
    )


def test_untrained_forecast_falls_back_to_dead_reckoning_even_without_course(spark):
    step_deg = 10 * 1852 / 60 / METRES_PER_DEGREE
    pings = [
        make_ping(
            "5", 60 * minute, 55 + minute * step_deg, cog=360.0 if minute else 0.0
        )
        for minute in range(12)
    ]
    expected = [
        (
            "5",
            MARCH_START_TS + 60 * minute,
            MARCH_START_TS + 60 * (minute + 10),
            55 + (minute + 10) * step_deg,
            14.2,
        )
        for minute in (0, 1)
    ]
    assert_rows(forecast_positions(make_df(spark, pings)), expected)


def test_forecast_learns_from_few_moving_vessels_reporting_near_zero_speed(spark):
    step_deg = 10 * 1852 / 60 / METRES_PER_DEGREE
    pings = [
        make_ping(mmsi, 60 * minute, 55 + minute * step_deg, sog=0.001)
        for mmsi in "15"
        for minute in range(16)
    ]
    latest_forecast = (
        forecast_positions(make_df(spark, pings)).orderBy(desc("unix_ts")).first()
    )
    assert 0.5 < (latest_forecast.pred_lat - 55) / step_deg - 5 <= 10


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_flow_clusters_are_compact_and_converged(spark, data_root, size):
    clusters = models.traffic_flow_clusters(spark, f"{data_root}/{size}").toPandas()
    assignments = (
        run_sql(models_sql.FLOW_POINTS, f"{data_root}/{size}")
        .to_pandas()
        .merge(clusters, how="outer", validate="1:1")
    )
    assert (
        assignments.notna().all(axis=None)
        and assignments.cluster_id.between(0, 15).all()
    )
    points = assignments[["y", "x", "east", "north"]]
    labels = pd.factorize(assignments.cluster_id, sort=True)[0]
    squared_distances = (
        (points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    converged_fraction = (squared_distances.argmin(axis=1) == labels).mean()
    unexplained_variance_ratio = (
        squared_distances[np.arange(len(labels)), labels].mean()
        / points.var(ddof=0).sum()
    )
    print(
        f"{converged_fraction:.3f} nearest their own mean, {unexplained_variance_ratio:.3f} of the variance left"
    )
    assert converged_fraction >= 0.95 and unexplained_variance_ratio <= 0.25


def test_flow_clusters_do_not_depend_on_input_partitioning(spark, small):
    pings_df = read_valid_pings(spark, small)
    assert_rows(cluster_flows(pings_df), cluster_flows(pings_df.repartition(5)))


def test_all_identical_points_form_single_cluster(spark):
    clusters_df = cluster_flows(make_df(spark, [make_ping("1", 0), make_ping("2", 0)]))
    assert_rows(clusters_df, [("1", MARCH_START_TS, 0), ("2", MARCH_START_TS, 0)])
