"""Properties of the operators over generated small inputs.

Merging a batch twice equals merging it once; pages concatenate to the full
order; departures add up to trips with a start station; station versions
never overlap, and the window-built history equals applying fetches one by one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velodata.functions.ordering import with_global_position
from velodata.operators import demand, merge
from velodata.operators import stations as stn

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
BASE = datetime(2024, 1, 1)

ids = st.sampled_from(["a", "b", "c", "d", "e"])


@SETTINGS
@given(stored=st.lists(st.tuples(ids, st.integers(0, 9)), max_size=6, unique_by=lambda r: r[0]),
       batch=st.lists(st.tuples(ids, st.integers(0, 9)), max_size=6, unique_by=lambda r: r[0]))
def test_merging_twice_equals_merging_once(spark, stored, batch):
    schema = "ride_id string, v int"
    s, b = spark.createDataFrame(stored, schema), spark.createDataFrame(batch, schema)
    once = merge.replace_by_key(s, b, ["ride_id"])
    once_rows = sorted(once.collect())
    twice = merge.replace_by_key(spark.createDataFrame(once_rows, schema), b, ["ride_id"])
    assert sorted(twice.collect()) == once_rows
    expected = {k: v for k, v in stored}
    expected.update({k: v for k, v in batch})
    assert dict((r.ride_id, r.v) for r in once_rows) == expected


@SETTINGS
@given(names=st.lists(st.text("abcxyz", min_size=1, max_size=4), min_size=0, max_size=30, unique=True),
       limit=st.integers(1, 7))
def test_pages_concatenate_to_the_full_order(spark, names, limit):
    df = spark.createDataFrame([(n,) for n in names], "station_id string")
    positioned = sorted((r.position, r.station_id) for r in with_global_position(df, ["station_id"]).collect())
    assert [p for p, _ in positioned] == list(range(1, len(names) + 1))
    assert [n for _, n in positioned] == sorted(names)
    pages, after = [], None
    while True:
        rows = [r.station_id for r in stn.page_after(df, after, limit).collect()]
        pages.extend(rows[:limit])
        if len(rows) <= limit:
            break
        after = rows[limit - 1]
    assert pages == sorted(names)


trip = st.tuples(st.sampled_from([None, "s1", "s2", "s3"]), st.sampled_from([None, "s1", "s2"]),
                 st.integers(0, 72), st.integers(0, 200))


@SETTINGS
@given(trips=st.lists(trip, max_size=25))
def test_flow_adds_up_to_the_trips(spark, trips):
    rows = [(f"r{i}", s, e, BASE + timedelta(minutes=13 * h), BASE + timedelta(minutes=13 * h + d))
            for i, (s, e, h, d) in enumerate(trips)]
    df = spark.createDataFrame(rows, "ride_id string, start_station_id string, end_station_id string, "
                                     "started_at timestamp_ntz, ended_at timestamp_ntz")
    flow = demand.hourly_flow(df).agg(F.sum("departures").alias("d"), F.sum("arrivals").alias("a")).first()
    assert (flow.d or 0) == sum(1 for s, _, _, _ in trips if s is not None)
    assert (flow.a or 0) == sum(1 for _, e, _, _ in trips if e is not None)
    split = demand.hourly_departures(df).join(demand.hourly_arrivals(df), ["station_id", "hour"], "full_outer")
    assert split.count() == demand.hourly_flow(df).count()


listing = st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["Main St", "main st", None]),
                    st.sampled_from([10, 12, None]))


@SETTINGS
@given(fetches=st.lists(st.lists(listing, max_size=3, unique_by=lambda r: r[0]), min_size=1, max_size=4))
def test_station_versions_never_overlap_and_match_fetch_by_fetch(spark, fetches):
    schema = ("fetch_id bigint, fetched_at timestamp, station_id string, name string, short_name string, "
              "lat double, lon double, capacity int, region_id string")
    records = [(k, BASE + timedelta(days=k), sid, name, "1.1", 1.0, 2.0, cap, None)
               for k, fetch in enumerate(fetches) for sid, name, cap in fetch]
    df = spark.createDataFrame(records, schema)
    history = stn.history_from_fetches(df).select(*stn.VERSION_COLUMNS)
    rows = sorted(history.collect(), key=lambda r: (r.station_id, r.valid_from))
    for a, b in zip(rows, rows[1:]):
        if a.station_id == b.station_id:
            assert a.valid_to == b.valid_from
    assert all(r.valid_to is None or r.valid_to > r.valid_from for r in rows)
    folded = None
    for k in range(len(fetches)):
        feed = df.where(F.col("fetch_id") == k).select(*[c for c in stn.VERSION_COLUMNS if c in df.columns],
                                                       F.col("fetched_at").alias("as_of"))
        if folded is None:
            folded = feed.select(*[c for c in stn.VERSION_COLUMNS[:-2]], F.col("as_of").alias("valid_from"),
                                 F.lit(None).cast("timestamp").alias("valid_to"))
        else:
            folded = spark.createDataFrame(stn.apply_feed(folded, feed).collect(), history.schema)
    assert sorted(folded.collect(), key=_nulls_first) == sorted(history.collect(), key=_nulls_first)


def _nulls_first(row) -> tuple:
    return tuple((v is not None, v if v is not None else 0) for v in row)
