"""Tests for model quality on held-out data and for label leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from stoplake.models import charge_codes, forecast, outcomes, zone_centers
from stoplake.operators.frames import local_frame
from stoplake.plans import models
from tests.support import (
    assert_equals_sql,
    connect_duckdb,
    sample_folder,
    collect_sorted_tuples,
    collect_tuples,
    make_warehouse_df,
)

EARLY, LATE = "2025-12-31", "2026-01-01"


def roc_auc(scores):
    positives = scores.label.sum()
    rank_sum = scores.score.rank()[scores.label == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


@pytest.mark.parametrize(
    ("plan", "label", "scale", "least_auc"),
    [
        (models.accident_risk_model, "accident", "sf0.01", 0.70),
        (models.accident_risk_model, "accident", "sf0.1", 0.72),
        (models.citation_outcome_model, "violation_type = 'Citation'", "sf0.01", 0.68),
        (models.citation_outcome_model, "violation_type = 'Citation'", "sf0.1", 0.70),
    ],
)
def test_outcome_models_meet_min_auc_and_are_calibrated(
    spark, plan, label, scale, least_auc
):
    sample_dir = sample_folder(scale)
    scored = plan(spark, sample_dir)
    holdout_sql = f"SELECT id, ({label})::INT AS label FROM violations WHERE date_of_stop >= '{LATE}' AND label IS NOT NULL"
    assert_equals_sql(scored.drop("score"), connect_duckdb(sample_dir), holdout_sql)
    scores = scored.toArrow().to_pandas()
    assert roc_auc(scores) >= least_auc
    assert abs(scores.score.mean() - scores.label.mean()) < 0.03


def test_scores_ignore_holdout_labels_and_race(spark, tmp_path):
    training_rows = [
        {"date_of_stop": EARLY, "charge": c, "accident": int(c == "risky"), "race": c}
        for c in ("risky", "safe") * 40
    ]
    holdout_cases = [
        ("risky", 1, "risky"),
        ("risky", 0, "safe"),
        ("safe", 0, None),
        ("unseen", 0, None),
        (None, 0, None),
    ]
    holdout_rows = [
        {"date_of_stop": LATE, "charge": c, "accident": label, "race": race}
        for c, label, race in holdout_cases
    ]
    scored = outcomes.train_and_score(
        make_warehouse_df(spark, holdout_rows + training_rows),
        outcomes.ACCIDENT,
        str(tmp_path),
    )

    risky, same_features, safe, unseen, missing = (
        score for _, _, score in collect_sorted_tuples(scored)
    )
    assert (
        risky == same_features
        and 0 < safe < min(unseen, missing) <= max(unseen, missing) < risky < 1
    )
    report = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (report.scored_rows, report.roc_auc, report.mean_label) == (5, 3.5 / 4, 0.2)


def test_scores_rows_with_empty_training_set(spark, tmp_path):
    stops = make_warehouse_df(
        spark,
        [
            {"date_of_stop": LATE, "accident": 1},
            {"date_of_stop": LATE, "accident": 2},
            {},
        ],
    )
    assert collect_tuples(
        outcomes.train_and_score(stops, outcomes.ACCIDENT, str(tmp_path))
    ) == [(1, 1, pytest.approx(0.5))]


def test_predicts_charges_from_descriptions(spark, sample_dir):
    predictions = models.charge_from_description(spark, sample_dir)
    holdout_sql = f"""SELECT id, charge FROM violations
                   WHERE description IS NOT NULL AND (charge IS NOT NULL AND date_of_stop < '{LATE}') IS NOT TRUE"""
    assert_equals_sql(
        predictions.drop("predicted_charge"), connect_duckdb(sample_dir), holdout_sql
    )
    assert predictions.where("predicted_charge IS NULL").isEmpty()
    assert charge_codes.evaluate(predictions).first().accuracy >= 0.9


def test_unseen_descriptions_map_to_charges_from_training_set(spark, tmp_path):
    # Synthetic descriptions with deliberate abbreviations and typos.
    training_examples = [("Rear Lamp Dark", "lamp")] * 3 + [
        ("Exhaust Too Loud", "noise")
    ] * 2
    holdout_texts = ["EXHAUST TOO LOUD", "Exhst Too Lod", "rear lmap dark " * 500, ""]
    rows = [
        {"date_of_stop": LATE, "description": text, "charge": "held out"}
        for text in holdout_texts
    ]
    rows += [
        {"date_of_stop": EARLY, "description": text, "charge": charge}
        for text, charge in training_examples
    ]
    predictions = charge_codes.train_and_predict(
        make_warehouse_df(spark, rows), str(tmp_path)
    )
    assert [charge for _, _, charge in collect_sorted_tuples(predictions)] == [
        "noise",
        "noise",
        "lamp",
        "lamp",
    ]

    untrained_predictions = charge_codes.train_and_predict(
        make_warehouse_df(spark, rows[:1]), str(tmp_path)
    )
    assert collect_tuples(untrained_predictions) == [(1, "held out", None)]


def test_predicts_rarest_charge_among_thousands_of_classes(spark, tmp_path):
    # Synthetic descriptions of random letters; the prediction input is the last one with a deliberate typo.
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices("bcdfghklmnprstvz", k=6)) for _ in range(3))
        for _ in range(2_500)
    ]
    rows = [(i, text, f"c{i}") for i, text in enumerate(texts)]
    schema = "id long, description string, charge string"
    charge_codes.train(local_frame(spark, rows + rows[:-1], schema), str(tmp_path))
    unlabeled = local_frame(spark, [(1, texts[-1][:9] + texts[-1][10:], None)], schema)
    assert collect_tuples(charge_codes.predict(unlabeled, str(tmp_path))) == [
        (1, None, "c2499")
    ]


def test_forecast_beats_seasonal_naive_baseline(spark):
    backtest = models.daily_volume_forecast(spark, sample_folder("sf0.1"))
    metrics = backtest.selectExpr(
        "sum(pow(forecast - actual, 2))", "sum(pow(naive - actual, 2))", "min(forecast)"
    )
    model_error, naive_error, min_forecast = metrics.first()
    assert model_error < naive_error and min_forecast >= 0


def test_forecast_ignores_holdout_period(spark):
    start = date(2024, 3, 1)

    def run_backtest(rows_on_last_day):
        agency_offsets = (
            [("A", offset) for offset in (-30, -7, -7, -1, 0)]
            + [("NEW", 3)]
            + [("A", 27)] * rows_on_last_day
        )
        rows = [
            {"sub_agency": agency, "date_of_stop": start + timedelta(offset)}
            for agency, offset in agency_offsets
        ]
        return collect_sorted_tuples(
            forecast.backtest_daily_volume(make_warehouse_df(spark, [*rows, {}]))
        )

    low_volume = run_backtest(1)
    high_volume = run_backtest(50)
    assert [row[:4] for row in low_volume] == [
        ("A", start + timedelta(day), int(day in (0, 27)), {0: 2, 6: 1}.get(day % 7, 0))
        for day in range(28)
    ]
    assert [row[4] for row in low_volume] == pytest.approx(
        [row[4] for row in high_volume]
    )


def test_zone_clusters_are_compact_and_converged(spark, sample_dir):
    conn = connect_duckdb(sample_dir)
    conn.register("zones", models.accident_zone_centers(spark, sample_dir).toArrow())
    pdf = conn.sql(
        """
        SELECT latitude::DOUBLE AS lat, longitude::DOUBLE AS lon, zones.* FROM zones FULL JOIN (
            SELECT * FROM violations
            WHERE accident = 1 AND latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -65
            QUALIFY abs(latitude - quantile_disc(latitude, 0.5) OVER ()) <= 1
                AND abs(longitude - quantile_disc(longitude, 0.5) OVER ()) <= 1) USING (id)"""
    ).df()
    assert not pdf.isna().any(axis=None) and set(pdf.zone) == set(range(20))

    points = pdf[["lat", "lon"]].to_numpy()
    assigned_centers = pdf[["center_lat", "center_lon"]].to_numpy()
    squared_distances = ((points - assigned_centers) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((points[:, None] - np.unique(assigned_centers, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    recentered_sse = (
        (points - pdf.groupby("zone")[["lat", "lon"]].transform("mean").to_numpy()) ** 2
    ).sum()
    assert 0.98 * squared_distances.sum() <= recentered_sse
    assert squared_distances.sum() <= 0.04 * ((points - points.mean(axis=0)) ** 2).sum()


def test_points_become_centers_when_fewer_than_zone_count(spark):
    latitudes = ["41", "41", "41", "42", "42.0000001"]
    stops = make_warehouse_df(
        spark,
        [
            {"accident": 1, "latitude": latitude, "longitude": "-99"}
            for latitude in latitudes
        ],
    )
    assert collect_sorted_tuples(zone_centers.assign_accident_zones(stops)) == [
        *((n, 0, 41, -99) for n in (1, 2, 3)),
        (4, 1, 42, -99),
    ]
    assert zone_centers.assign_accident_zones(stops.limit(0)).isEmpty()


def test_no_zone_is_empty_when_points_barely_exceed_zone_count(spark):
    latitudes = [f"{41 + 2**exponent / 10**7:.7f}" for exponent in range(22)]
    stops = make_warehouse_df(
        spark,
        [
            {"accident": 1, "latitude": latitude, "longitude": "-99"}
            for latitude in latitudes
        ],
    )
    assert {
        zone
        for _, zone, _, _ in collect_tuples(zone_centers.assign_accident_zones(stops))
    } == set(range(20))
