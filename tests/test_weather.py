"""Tests for weather job file I/O, job parameters and station forecasts."""

import numpy as np
import pandas as pd
import pytest

from quern.operators.custom import Reducer
from quern.plans import stations, weather, weather_sql
from tests.awkward import make_weather_line, write_table
from tests.support import (
    to_indexed_pandas,
    r2,
    read_report,
    rows,
    run_sql,
    read_input_table,
    read_tsv_rows,
)


def test_weather_statistics_jobs_read_raw_text_and_write_tsv(spark, tmp_path):
    lines = [
        "a header",
        *(make_weather_line(dew=n, humidity=n * 5, wind=n) for n in (2, 4, 9)),
        make_weather_line(wind="M")[:20],
    ]
    (tmp_path / "hourly.txt").write_text("\n".join(lines))
    for job in (
        weather.daily_wind_range,
        weather.daily_min_humidity,
        weather.daily_dew_point,
    ):
        job(spark, str(tmp_path / "hourly.txt"), str(tmp_path), raw=True)
    weather.monthly_correlation(
        spark, str(tmp_path / "hourly.txt"), str(tmp_path), raw=True
    )

    assert read_tsv_rows(tmp_path / "daily_wind_speed") == [["20070101", "7.0"]]
    assert read_tsv_rows(tmp_path / "daily_humidity") == [["20070101", "10.0"]]
    ((_, mean, variance),) = read_tsv_rows(tmp_path / "daily_dew_point")
    assert (float(mean), float(variance)) == pytest.approx((5, 26 / 3))
    matrix = np.array(read_tsv_rows(tmp_path / "monthly_correlation"))
    assert matrix[:, 1].tolist() == ["humidity", "wind_speed", "dry_bulb"]
    assert np.allclose(matrix[:, 2:].astype(float), [[1, 1, 0], [1, 1, 0], [0, 0, 1]])


def test_observations_load_reconciles_line_counts_and_overwrites_output(
    spark, awkward_tables, small_tables, tmp_path
):
    weather.observations_load(spark, small_tables, str(tmp_path))
    valid_count = weather.observations_load(
        spark, awkward_tables, str(tmp_path)
    ).count()
    skipped_df = pd.read_parquet(tmp_path / "observations" / "usable=false")
    assert valid_count + len(skipped_df) == len(
        read_input_table(awkward_tables, "weather_lines")
    )
    assert make_weather_line(time="2400") in set(skipped_df.skipped_line)
    assert read_report(tmp_path, "line_counts").to_numpy().tolist() == [
        [valid_count, len(skipped_df)]
    ]


def test_observations_load_accepts_custom_separator_and_field_positions(
    spark, tmp_path
):
    source = write_table(tmp_path, "weather_lines", [(1, 0, "0130|20070203|1|2|x|4")])
    positions = dict(zip(["minute_of_day", "day", *weather.MEASURES], range(6)))
    (row,) = weather.observations_load(
        spark, source, separator="|", positions=positions
    ).collect()
    assert (str(row.day), *row[2:]) == ("2007-02-03", 90, 1, 2, None, 4)


def test_map_reduce_accepts_custom_mapper_and_reducer(spark, tmp_path):
    source = write_table(
        tmp_path, "weather_lines", [(1, 0, "a b a"), (2, 0, "a"), (3, 0, "")]
    )
    station_reducer = Reducer(
        lambda station: {station},
        set.union,
        lambda acc: (sorted(acc),),
        "stations ARRAY<BIGINT>",
    )
    result = weather.custom_map_reduce(
        spark,
        source,
        lambda station, line: ((station, w) for w in line.split()),
        "s BIGINT, w STRING",
        ["w"],
        station_reducer,
    )
    assert rows(result) == [("a", [1, 2]), ("b", [1])]


def test_positional_slices_accepts_start_stop_and_step(spark, awkward_tables):
    sliced_df = weather.positional_slices(
        spark, awkward_tables, start=3, stop=11, step=4
    )
    assert rows(sliced_df.select("position")) == [(3,), (7,), (11,)]


def test_newton_and_backprop_produce_accurate_station_forecasts(
    spark, tables, tmp_path
):
    result = to_indexed_pandas(
        stations.newton_versus_backprop(spark, tables, str(tmp_path)),
        "station_id",
        "position",
    )
    assert len(result) == len(run_sql(tables, weather_sql.TEMPERATURE_EXAMPLES))
    history = pd.read_parquet(tmp_path / "errors").sort_values("epoch")
    assert history.epoch.between(1, 50).all()
    assert (history.groupby(["station_id", "method"]).mse.diff().dropna() <= 0).all()
    for method in stations.TRAINING_METHODS:
        assert r2(result.target, result[f"{method}_forecast"]) > 0.6
        final_mse = history[history.method == method].groupby("station_id").mse.last()
        expected_mse = (
            ((result.target - result[f"{method}_forecast"]) ** 2)
            .groupby("station_id")
            .mean()
        )
        assert np.allclose(final_mse, expected_mse[final_mse.index])


def test_pooled_network_forecasts_all_stations(spark, tables, tmp_path):
    result = to_indexed_pandas(
        stations.pooled_forecast(spark, tables, str(tmp_path)), "station_id", "position"
    )
    history = read_report(tmp_path, "errors").sort_values("epoch")
    assert history.epoch.tolist() == list(range(1, 201))
    assert history.mse.is_monotonic_decreasing
    assert history.mse.iloc[-1] == pytest.approx(
        ((result.target - result.forecast) ** 2).mean()
    )
    assert r2(result.target, result.forecast) > 0.6
