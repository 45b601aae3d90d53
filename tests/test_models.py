"""Tests that the models outperform naive baselines on held-out days without target leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, regexp_replace, when

from stationflow.dataset import FeedExport
from stationflow.functions.times import to_instant
from stationflow.models import queries
from stationflow.models.climates import cluster_stations
from stationflow.models.forecast import forecast_highs
from stationflow.models.humidity import impute_humidity
from stationflow.models.suspects import score_temperatures
from stationflow.schemas import OBSERVATION, WEATHER_QUANTITIES
from stationflow.specs import load_query_sql
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.feeds import CURATED_SCHEMA, at, make_df, make_landed_df, make_landed_row

CUTOFF_DATE = "2025-07-08"

REFERENCE_SQL_DEFINITIONS = {
    queries.station_climate_clusters: "station_means",
    queries.next_day_high_forecast: "days_to_forecast",
    queries.humidity_imputation: "reports_to_impute",
    queries.suspect_temperature_classifier: "reports_to_score",
}
EXPECTED_RANGES = {
    "cluster_id": (0, 4),
    "predicted_high": (-1e6, 1e6),
    "predicted_humidity": (0, 100),
    "score": (0, 1),
}


@pytest.fixture(scope="module")
def sample(spark, exports):
    return FeedExport(spark, str(exports["sample"]))


def overwrite_values_since(df, cutoff, column, value, time_column="observationTime"):
    return df.withColumn(
        column,
        when(col(time_column) >= to_instant(cutoff), value).otherwise(col(column)),
    )


@pytest.mark.parametrize("feed", ["awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL_DEFINITIONS)
def test_every_eligible_row_has_prediction_in_range(spark, exports, query, feed):
    result_df = query(spark, str(exports[feed]))
    prediction_column = result_df.columns[-1]
    assert_matches_sql(
        result_df.drop(prediction_column),
        load_query_sql(query, REFERENCE_SQL_DEFINITIONS[query]),
        exports[feed],
    )
    lower_bound, upper_bound = EXPECTED_RANGES[prediction_column]
    assert all(
        lower_bound <= value <= upper_bound
        for (value,) in collect_sorted_rows(result_df, prediction_column)
    )


def test_forecast_beats_persistence_baseline_without_leakage(sample):
    observations_df = sample.observations(*WEATHER_QUANTITIES)
    holdout_start = queries.FIRST_HELD_OUT_DAY
    forecast_df = forecast_highs(observations_df, holdout_start)
    labeled_pdf = forecast_df.toPandas().dropna()
    assert len(labeled_pdf) >= 500
    mean_abs_errors = [
        (labeled_pdf[name] - labeled_pdf.actual_high).abs().mean()
        for name in ("predicted_high", "previous_high")
    ]
    assert mean_abs_errors[0] <= 0.9 * mean_abs_errors[1]

    for day in (holdout_start, holdout_start + timedelta(days=2)):
        perturbed_df = forecast_highs(
            overwrite_values_since(
                observations_df, day.isoformat(), "tempInDegC", lit(55.0)
            ),
            holdout_start,
        )
        before_df, after_df = (
            df.where(col("forecast_date") <= day).drop("actual_high")
            for df in (forecast_df, perturbed_df)
        )
        assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_humidity_imputation_beats_station_mean_without_leakage(sample):
    observations_df = sample.observations(*WEATHER_QUANTITIES)
    imputed_df = impute_humidity(observations_df, CUTOFF_DATE)
    training_df = observations_df.where(
        col("observationTime") < to_instant(CUTOFF_DATE)
    )
    means_df = training_df.groupBy("stationId").agg(
        avg("relHumidityInPct").alias("station_mean")
    )
    labeled_pdf = imputed_df.join(means_df, "stationId").toPandas().dropna()
    assert len(labeled_pdf) >= 500
    mean_abs_errors = [
        (labeled_pdf[name] - labeled_pdf.actual_humidity).abs().mean()
        for name in ("predicted_humidity", "station_mean")
    ]
    assert mean_abs_errors[0] <= 0.5 * mean_abs_errors[1]

    perturbed_df = impute_humidity(
        overwrite_values_since(
            observations_df, CUTOFF_DATE, "relHumidityInPct", lit(1.0)
        ),
        CUTOFF_DATE,
    )
    assert collect_sorted_rows(
        perturbed_df.drop("actual_humidity")
    ) == collect_sorted_rows(imputed_df.drop("actual_humidity"))


def test_flagged_reports_score_higher_without_leakage(sample):
    landed_df = sample.landed(OBSERVATION)
    scored_df = score_temperatures(landed_df, CUTOFF_DATE)
    scored_pdf = scored_df.toPandas()
    flagged_count = scored_pdf.flagged.sum()
    unflagged_count = (~scored_pdf.flagged).sum()
    assert min(flagged_count, unflagged_count) >= 50
    mann_whitney_u = (
        scored_pdf.score.rank()[scored_pdf.flagged].sum()
        - flagged_count * (flagged_count + 1) / 2
    )
    assert mann_whitney_u / (flagged_count * unflagged_count) >= 0.85

    unflagged_temperature = regexp_replace("temperature", "[QX]", "V")
    perturbed_df = score_temperatures(
        overwrite_values_since(
            landed_df, CUTOFF_DATE, "temperature", unflagged_temperature, "timestamp"
        ),
        CUTOFF_DATE,
    )
    assert collect_sorted_rows(perturbed_df.drop("flagged")) == collect_sorted_rows(
        scored_df.drop("flagged")
    )


def test_classifier_scores_without_flagged_training_examples(spark):
    landed_df = make_landed_df(
        spark,
        [
            make_landed_row("A", at(day))
            for day in ("2025-07-01", "2025-07-02", "2025-07-09")
        ],
    )
    ((score,),) = collect_sorted_rows(
        score_temperatures(landed_df, CUTOFF_DATE), "score"
    )
    assert 0 <= score <= 0.5


def test_climate_clusters_are_compact_and_independent_of_row_order(sample):
    observations_df = sample.observations(*WEATHER_QUANTITIES)
    clusters_df = cluster_stations(observations_df)
    stations_pdf = clusters_df.toPandas()
    features = stations_pdf[["mean_temp", "mean_wind", "mean_humidity"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(stations_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == stations_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[
            np.arange(len(scaled_features)), stations_pdf.cluster_id
        ].sum()
        <= 0.55 * (scaled_features**2).sum().sum()
    )
    assert collect_sorted_rows(
        cluster_stations(observations_df.repartition(7)), "stationId", "cluster_id"
    ) == collect_sorted_rows(clusters_df, "stationId", "cluster_id")


@pytest.mark.parametrize(
    ("temperatures", "used"),
    [([7], 1), ([7, 7, 7], 1), ([1, 2, 3], 3), ([0, 0.01, 0.02, 0.03, 900], 5)],
)
def test_small_input_yields_one_cluster_per_distinct_point(spark, temperatures, used):
    rows = [
        (at("2025-07-01"), f"S{index}", None, value, 5, 50, None)
        for index, value in enumerate(temperatures)
    ]
    assert (
        cluster_stations(make_df(spark, rows, CURATED_SCHEMA))
        .select("cluster_id")
        .distinct()
        .count()
        == used
    )
