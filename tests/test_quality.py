"""Data tests and table constraints, against DuckDB SQL and planted violations."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from velodata.operators import quality as q
from velodata.plans import quality, quality_sql

CASES = [
    (quality.check_not_null, quality_sql.CHECK_NOT_NULL_SQL, ["model", "column_name"]),
    (quality.check_unique, quality_sql.CHECK_UNIQUE_SQL, ["model", "column_name", "value"]),
    (quality.check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES_SQL, ["column_name", "value"]),
    (quality.check_table_constraints, quality_sql.CHECK_TABLE_CONSTRAINTS_SQL, ["rule"]),
]


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, ref, key):
    assert_matches_sql(job(spark, data_dir), data_dir, ref, key)


@pytest.mark.parametrize("job,ref,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, ref, key):
    assert_matches_sql(job(spark, odd_dir), odd_dir, ref, key)


def test_planted_violations_are_counted_exactly(spark):
    df = spark.createDataFrame([("a", "classic_bike"), ("a", None), ("b", "Electric_bike"), (None, "docked_bike")],
                               "ride_id string, rideable_type string")
    nulls = {r.column_name: r.failures for r in q.null_counts(df, "trips", ["ride_id", "rideable_type"]).collect()}
    assert nulls == {"ride_id": 1, "rideable_type": 1}
    repeats = [(r.value, r.occurrences) for r in q.repeated_values(df, "trips", "ride_id").collect()]
    assert repeats == [("a", 2)]
    bad = sorted((r.value, r.rows) for r in q.unaccepted_values(df, "rideable_type", ["classic_bike"]).collect())
    assert bad == [("Electric_bike", 1), ("docked_bike", 1)]


def test_a_failing_rule_stops_the_write(spark):
    results = spark.createDataFrame([("ok_rule", 0), ("bad_rule", 3)], "rule string, violations bigint")
    with pytest.raises(q.ConstraintViolation, match="bad_rule: 3"):
        q.require_passing(results, "violations", ["rule"])
    q.require_passing(results.where("violations = 0"), "violations", ["rule"])


TASK = "id bigint, station_id string, action string, bike_count int"
EVENT = "id bigint, aggregate_type string, aggregate_id bigint, event_type string, payload string, created_at timestamp"
VERSION = "station_id string, valid_from int, valid_to int"
BROKEN = [
    ("tasks_action_domain", q.task_rules, TASK, [(1, "s", "pickup", 2), (2, "s", "Pickup", 2)]),
    ("tasks_bike_count_positive", q.task_rules, TASK, [(1, "s", "pickup", 0)]),
    ("tasks_station_not_null", q.task_rules, TASK, [(1, None, "pickup", 1)]),
    ("outbox_required_not_null", q.outbox_rules, EVENT, [(1, "task", 1, "created", None, None)]),
    ("stations_valid_range", q.station_rules, VERSION, [("s", 5, 5)]),
    ("stations_one_open", q.station_rules, VERSION, [("s", 1, None), ("s", 2, None), ("t", 1, None)]),
    ("snapshots_key_unique", lambda: q.repeated_key_rule("snapshots_key_unique", ["station_id"]), VERSION,
     [("s", 1, 2), ("s", 1, 3)]),
]


@pytest.mark.parametrize("rule,rules,schema,rows", BROKEN, ids=[b[0] for b in BROKEN])
def test_a_row_that_breaks_a_rule_stops_its_write(spark, tmp_path, rule, rules, schema, rows):
    with pytest.raises(Exception, match=rule):
        q.enforced(spark.createDataFrame(rows, schema), rules()).write.parquet(str(tmp_path / "table"))
    assert not (tmp_path / "table/_SUCCESS").exists()


def test_rows_that_keep_the_rules_are_written_unchanged(spark, tmp_path):
    rows = [("s", 1, 2), ("s", 2, None), (None, 1, 3)]
    q.enforced(spark.createDataFrame(rows, VERSION), q.station_rules()).write.parquet(str(tmp_path / "table"))
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "table")).collect()} == set(rows)
