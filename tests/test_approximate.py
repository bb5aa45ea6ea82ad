"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

from compare import duck
from velodata.plans import demand, snapshots, snapshots_sql, trips_sql
from velodata.plans.sqltext import with_parts


def _bounds(data_dir, rows_sql, value, key, quantiles):
    cols = ", ".join(f"quantile_disc({value}, {max(q - 0.01, 0)}) AS lo_{i}, quantile_disc({value}, {min(q + 0.01, 1)}) "
                     f"AS hi_{i}" for i, q in enumerate(quantiles))
    return duck(data_dir, with_parts({"r": rows_sql}, f"SELECT {key}, count(*) AS n, {cols} FROM r GROUP BY {key}"))


def test_duration_quantiles_within_one_percent_of_rank(spark, data_dir):
    got = demand.trip_duration_quantiles(spark, data_dir).toPandas().set_index("station_id")
    rows = with_parts({"t": trips_sql.STG_TRIPS_SQL},
                      "SELECT start_station_id AS station_id, duration_seconds FROM t WHERE start_station_id IS NOT NULL")
    exact = _bounds(data_dir, rows, "duration_seconds", "station_id", [0.5, 0.9]).set_index("station_id")
    assert sorted(got.index) == sorted(exact.index)
    for sid, row in exact.iterrows():
        g = got.loc[sid]
        assert g.trips == row.n
        assert row.lo_0 <= g.p50_s <= row.hi_0 and row.lo_1 <= g.p90_s <= row.hi_1


def test_lag_quantiles_within_one_percent_of_rank(spark, data_dir):
    got = snapshots.status_report_lag_quantiles(spark, data_dir).toPandas().set_index("station_id")
    rows = with_parts({"n": snapshots_sql.STATUS_NORMALIZE_SQL},
                      "SELECT station_id, epoch_us(arrived_at - observed_at) / 1e6 AS lag FROM n")
    exact = _bounds(data_dir, rows, "lag", "station_id", [0.5, 0.95]).set_index("station_id")
    assert sorted(got.index) == sorted(exact.index)
    for sid, row in exact.iterrows():
        g = got.loc[sid]
        assert g.records == row.n
        assert row.lo_0 - 1e-9 <= g.p50_lag_s <= row.hi_0 + 1e-9 and row.lo_1 - 1e-9 <= g.p95_lag_s <= row.hi_1 + 1e-9


def test_destination_counts_within_five_percent(spark, data_dir):
    got = demand.station_destination_count_approx(spark, data_dir).toPandas().set_index("station_id")
    exact = duck(data_dir, with_parts({"t": trips_sql.STORED_TRIPS_SQL}, """
        SELECT start_station_id AS station_id, count(*) AS trips, count(DISTINCT end_station_id) AS d
        FROM t WHERE start_station_id IS NOT NULL GROUP BY ALL""")).set_index("station_id")
    for sid, row in exact.iterrows():
        g = got.loc[sid]
        assert g.trips == row.trips
        assert abs(g.destinations - row.d) <= (1 if row.d < 20 else 0.05 * row.d)
