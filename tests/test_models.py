"""Tests for jobs without an exact expected result: holdout accuracy, target leakage and approximation bounds."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from recordmill.plans import bikes, bonds, crowdwork
from recordmill.plans.bonds.expected_sql import BOND_TRADES_LOAD_TYPED
from recordmill.sources.raw_tables import (
    BIKE_TRIPS,
    BOND_TRADES,
    TASK_BATCHES,
    WEATHER_REPORTS,
)
from tests.support import (
    add_rows,
    assert_same_rows,
    run_sql,
    read_sample_rows,
    to_sorted_tuples,
)


def test_price_model_beats_first_price_of_day_baseline(spark, rough_tables, warehouse):
    predictions = bonds.bond_price_model(spark, rough_tables, warehouse).toArrow()
    holdout_sql = f"""
        SELECT source_file, line_no, cusip, trade_date, dollar_price, first(dollar_price) OVER in_day AS baseline_price
        FROM ({BOND_TRADES_LOAD_TYPED})
        WHERE trade_type_indicator = 'D' AND cusip IS NOT NULL AND dollar_price IS NOT NULL AND year(trade_date) >= 2020
        WINDOW in_day AS (PARTITION BY cusip, trade_date ORDER BY time_of_trade NULLS FIRST, source_file, line_no)
        QUALIFY row_number() OVER in_day > 1
    """
    assert_same_rows(
        predictions.drop("predicted_price"), run_sql(holdout_sql, rough_tables)
    )
    pdf = predictions.to_pandas()
    model_mae, baseline_mae = (
        (pdf[name] - pdf.dollar_price).abs().to_numpy().mean()
        for name in ("predicted_price", "baseline_price")
    )
    assert len(pdf) > 1000 and model_mae < baseline_mae
    assert to_sorted_tuples(
        spark.table(warehouse.qualified("bond_price_model_errors"))
    ) == [pytest.approx((len(pdf), model_mae, baseline_mae, True))]


def test_price_model_does_not_leak_current_or_future_prices(spark, tmp_path):
    def predict_prices(subdir, prices):
        base_trade = {
            "cusip": "X",
            "trade_date": "2020-06-01",
            "trade_type_indicator": "D",
            "source_file": "x",
        }
        trades = [
            base_trade | {"line_no": i, "dollar_price": price, "yield_pct": price}
            for i, price in enumerate(prices)
        ]
        result_df = bonds.bond_price_model(
            spark,
            add_rows(
                tmp_path / subdir, BOND_TRADES, read_sample_rows(BOND_TRADES) + trades
            ),
        )
        return [
            price
            for _, price in to_sorted_tuples(
                result_df.where("cusip = 'X'"), "line_no", "predicted_price"
            )
        ]

    stable = predict_prices("calm", [100, 100.1, 100.2, 100.1])
    perturbed = predict_prices("moved", [100, 100.1, 101, 90])
    assert (
        stable[:2] == pytest.approx(perturbed[:2], abs=1e-9)
        and perturbed[2] > stable[2]
    )


def test_ridership_model_beats_hourly_mean_baseline(spark, rough_tables):
    pdf = bikes.ridership_weather_model(spark, rough_tables).toArrow().to_pandas()
    assert (
        pdf.local_hour.is_unique
        and (pdf.local_hour.dt.day % 5 == 0).all()
        and pdf.num_trips.sum() > 500
    )
    assert np.isfinite(pdf.predicted_trips).all() and (pdf.predicted_trips >= 0).all()
    model_mse, baseline_mse = (
        ((pdf[name] - pdf.num_trips) ** 2).mean()
        for name in ("predicted_trips", "baseline_trips")
    )
    assert model_mse < baseline_mse


def test_ridership_predictions_ignore_held_out_trips(spark, tmp_path):
    hours = [datetime(2021, 1, day, hour) for day in range(1, 11) for hour in (8, 9)]
    base_report = {"station": "ZZW00000001", "report_type": "FM-15", "source_file": "w"}
    add_rows(
        tmp_path,
        WEATHER_REPORTS,
        [
            base_report | {"obs_date": hour.isoformat(), "line_no": i}
            for i, hour in enumerate(hours)
        ],
    )

    def add_trips_and_predict(start_times):
        data_dir = add_rows(
            tmp_path,
            BIKE_TRIPS,
            [{"source_file": "t", "starttime": str(start)} for start in start_times],
        )
        return to_sorted_tuples(bikes.ridership_weather_model(spark, data_dir))

    before = add_trips_and_predict(
        [hour for hour in hours if hour.hour == 8 and hour.day % 5] * 3
    )
    after = add_trips_and_predict([datetime(2021, 1, 5, 8)] * 50)
    assert [row[1:3] for row in after] == [(50, 3), (0, 0), (0, 3), (0, 0)]
    assert [row[3] for row in after] == pytest.approx([row[3] for row in before])
    assert [row[3] for row in after] == pytest.approx([3, 0, 3, 0], abs=0.2)


def test_models_fit_on_minimal_data_and_flag_empty_training_set(
    spark, tmp_path, warehouse
):
    def run_and_get_fitted_flag(job, errors_table, **options):
        assert np.isfinite(
            [
                row[-1]
                for row in job(spark, str(tmp_path), warehouse, **options).collect()
            ]
        ).all()
        return spark.table(warehouse.qualified(errors_table)).first().fitted

    base_trade = {"cusip": "X", "trade_type_indicator": "D", "source_file": "x"}
    trades = [
        base_trade
        | {"line_no": n, "trade_date": f"{2019 + n // 2}-06-01", "dollar_price": n}
        for n in range(4)
    ]
    add_rows(tmp_path, BOND_TRADES, trades)
    assert run_and_get_fitted_flag(bonds.bond_price_model, "bond_price_model_errors")
    assert not run_and_get_fitted_flag(
        bonds.bond_price_model, "bond_price_model_errors", train_before=date(2000, 1, 1)
    )

    base_report = {"station": "ZZW00000001", "report_type": "FM-15", "source_file": "w"}
    add_rows(
        tmp_path,
        WEATHER_REPORTS,
        [
            base_report | {"obs_date": f"2021-01-0{n}T08:00:00", "line_no": n}
            for n in (4, 5)
        ],
    )
    for day, expected in ((5, False), (4, True)):
        add_rows(
            tmp_path,
            BIKE_TRIPS,
            [{"source_file": "t", "starttime": f"2021-01-0{day} 08:00:00"}],
        )
        assert (
            run_and_get_fitted_flag(
                bikes.ridership_weather_model, "ridership_model_errors"
            )
            == expected
        )


def test_task_classifier_beats_majority_class_baseline(spark, rough_tables):
    batches = run_sql(
        "SELECT group_id, nullif(lower(trim(keywords[1])), ''), first_seen::DATE FROM task_batches",
        rough_tables,
    )
    train_labels = {
        batch: label
        for batch, label, day in to_sorted_tuples(batches)
        if label and day < date(2014, 6, 12)
    }
    predictions = to_sorted_tuples(crowdwork.task_type_classifier(spark, rough_tables))
    assert [row[:2] for row in predictions] == [
        row[:2] for row in to_sorted_tuples(batches) if row[0] not in train_labels
    ]
    assert {predicted for _, _, predicted in predictions} <= set(train_labels.values())
    majority_label = Counter(train_labels.values()).most_common(1)[0][0]
    accuracy_gains = [
        (label == predicted) - (label == majority_label)
        for _, label, predicted in predictions
        if label
    ]
    assert len(accuracy_gains) >= 100 and np.mean(accuracy_gains) > 0.15


def test_task_classifier_handles_missing_text_and_empty_training_set(spark, tmp_path):
    before_cutoff = datetime(2014, 6, 1)
    after_cutoff = datetime(2014, 6, 20)
    records = [
        (before_cutoff, [" Audio"], "listen"),
        (before_cutoff, ["audio"], None),
        (before_cutoff, ["Image"], "tag a photo"),
    ]
    records += [
        (after_cutoff, ["audio"], "PHOTO tag"),
        (after_cutoff, None, None),
        (before_cutoff, [None], "never seen"),
    ]
    rows = [
        dict(zip(["first_seen", "keywords", "title"], record), group_id=str(i))
        for i, record in enumerate(records)
    ]
    data_dir = add_rows(tmp_path, TASK_BATCHES, rows)
    assert to_sorted_tuples(crowdwork.task_type_classifier(spark, data_dir)) == [
        ("3", "audio", "image"),
        ("4", None, "audio"),
        ("5", None, "audio"),
    ]
    untrained_df = crowdwork.task_type_classifier(
        spark, data_dir, train_before=date(2000, 1, 1)
    )
    assert to_sorted_tuples(untrained_df, "predicted_label") == [(None,)] * 6


def test_approximate_median_is_observed_reward_within_rank_tolerance(
    spark, rough_tables
):
    cents = run_sql(
        "SELECT reward_cents FROM task_batches WHERE reward_cents >= 0", rough_tables
    )[0].to_numpy()
    [(count, median)] = to_sorted_tuples(
        crowdwork.task_reward_median_approx(spark, rough_tables)
    )
    assert count == len(cents) and median in cents / 100
    assert min((cents / 100 <= median).mean(), (cents / 100 >= median).mean()) >= 0.49


def test_every_requester_is_sampled_from_their_own_batches(spark, rough_tables):
    requester_batches = set(
        to_sorted_tuples(
            run_sql(
                "SELECT requester_id, group_id FROM task_batches WHERE #2 IS NOT NULL",
                rough_tables,
            )
        )
    )
    sample = to_sorted_tuples(crowdwork.task_sample_per_requester(spark, rough_tables))
    assert [row[:2] for row in sample] == sorted(
        {
            (requester, draw)
            for requester, _ in requester_batches
            for draw in range(1, 11)
        }
    )
    assert {(requester, batch) for requester, _, batch in sample} <= requester_batches
