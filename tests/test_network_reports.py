"""Traffic jams, travel times and backfill against plain Python versions."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import defaultdict

import pytest

from tollway.operators import backfill, jams, routes
from tollway.plans import ingest, reports, yearly

HOURLY = "date date, hour int, segment string, direction int, vehicle_type int, volume bigint, speed double"


def plain_events(hours):
    """Union-find over every pair of linked hours; ``hours`` maps (time, segment) to (volume, speed)."""
    parent = {h: h for h in hours}

    def root(h):
        while parent[h] != h:
            parent[h] = parent[parent[h]]
            h = parent[h]
        return h

    starting = defaultdict(list)
    for time, segment in hours:
        starting[time, segment.split("-")[0]].append((time, segment))
    for time, segment in hours:
        after = (time + dt.timedelta(hours=1), segment)
        for other in [*starting[time, segment.split("-")[1]], *([after] if after in hours else [])]:
            parent[root((time, segment))] = root(other)
    events = defaultdict(list)
    for h in hours:
        events[root(h)].append(h)
    return {
        (
            *min(members),
            max(t for t, _ in members),
            len({s for _, s in members}),
            len(members),
            sum(hours[h][0] for h in members),
            min(hours[h][1] for h in members),
        )
        for members in events.values()
    }


def congested(rows):
    return {
        (dt.datetime.combine(r["date"], dt.time(r["hour"])), r["segment"]): (r["volume"], r["speed"])
        for r in rows
        if r["vehicle_type"] == 31 and r["speed"] < 50
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jams_match_union_find(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {tuple(r) for r in reports.congestion_events(spark, tables).collect()}
    assert got == plain_events(congested(yearly.hourly_rollup(spark, tables).collect())) and got


def test_jams_meet_only_where_one_segment_leads_to_another(spark, tmp_out):
    day = dt.date(2020, 2, 29)
    cells = [
        ("A-M", 23, 0), ("B-M", 23, 0),  # both end at M, and nothing congested starts there: two jams
        ("A-M", 0, 1), ("M-C", 0, 1), ("B-M", 0, 1),  # after midnight one does, which joins all of them
        ("X-X", 5, 0), ("Y-X", 5, 0), ("X-Y", 7, 0),
    ]
    rows = [(day + dt.timedelta(d), h, s, 0, 31, 1, 20.0) for s, h, d in cells]
    hourly = spark.createDataFrame([*rows, (day, 1, "A-M", 0, 31, 1, 50.0), (day, 1, "B-M", 0, 32, 1, 5.0)], HOURLY)
    got = {tuple(r) for r in jams.congestion_events(hourly, tmp_out).collect()}
    assert got == plain_events(congested(hourly.collect())) and len(got) == 3
    assert jams.congestion_events(hourly.limit(0), f"{tmp_out}/empty").count() == 0


def plain_times(links):
    """Dijkstra from every gantry."""
    edges = defaultdict(list)
    for group, hour, origin, destination, minutes in links:
        edges[group, hour, origin].append((destination, minutes))
    found = {}
    for group, hour, origin in list(edges):
        best, queue = {}, [(0.0, origin)]
        while queue:
            spent, at = heapq.heappop(queue)
            if at in best:
                continue
            best[at] = spent
            for to, minutes in edges.get((group, hour, at), ()):
                heapq.heappush(queue, (spent + minutes, to))
        found |= {(group, hour, origin, to): m for to, m in best.items() if to != origin}
    return found


def test_travel_times_match_dijkstra(spark, small_dir, tmp_out):
    links = [(0, 8, "a", "b", 1.0), (0, 8, "b", "c", 1.0), (0, 8, "c", "a", 0.0), (0, 8, "a", "c", 5.0), (0, 8, "c", "d", 2.0)]
    links += [(0, 8, "d", "e", 0.5), (1, 8, "a", "b", 9.0), (0, 8, "a", "b", 3.0), (0, 8, "x", "y", 1.0)]
    made = spark.createDataFrame(links, "day_type int, hour int, origin string, destination string, minutes double")
    observed = routes.segment_minutes(reports.segment_hour_profile(spark, small_dir)).collect()
    for name, frame, rows in (("loop", made, links), ("roads", spark.createDataFrame(observed), observed)):
        want = plain_times(rows)
        got = {tuple(r)[:4]: r["minutes"] for r in routes.shortest_times(frame, f"{tmp_out}/{name}").collect()}
        assert set(got) == set(want)
        assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_segment_minutes_leave_out_ramps_and_standstill(spark):
    cells = [("01F0100S-01F0250S", 60.0), ("01F0100S-01FR25ZS", 60.0), ("01F0100S-01F0250S", 0.0), ("01F0100S-01F0250S", -1.0)]
    rows = [(s, 31, 0, 8, 1, v, 1.0) for s, v in cells]
    schema = "segment string, vehicle_type int, day_type int, hour int, n_hours bigint, mean_speed double, mean_volume double"
    assert [r["minutes"] for r in routes.segment_minutes(spark.createDataFrame(rows, schema)).collect()] == [15.0]


READING = "reading_time timestamp_ntz, start_station string, end_station string, vehicle_type int, speed double, volume bigint"


def test_backfill_adds_only_missing_intervals(spark):
    at = lambda minute: dt.datetime(2020, 1, 1, 0, minute)
    stored = [(at(0), "a", "b", 31, None, 1), (at(0), "a", "b", 31, None, 1), (at(5), None, "b", 31, 9.0, 1), (at(5), "a", "b", None, 9.0, 1)]
    known = [(at(0), "a", "b", 31, 80.0, 7), (at(5), None, "b", 31, 80.0, 7), (at(5), "a", "b", None, 80.0, 7)]
    new = [(at(5), "a", "b", 31, None, 7), (at(5), "a", "b", 31, 80.0, 7), (at(5), "a", "B", 31, None, None), (at(0), "a", "b", 32, 1.0, 1)]
    table, archive = spark.createDataFrame(stored, READING), spark.createDataFrame([*known, *new, *new], READING)
    completed = backfill.completed_readings(table, archive)
    rows = [tuple(r) for r in completed.collect()]
    assert sorted(map(repr, rows)) == sorted(repr((*r, 2020, 1, s)) for s, rs in (("readings", stored), ("archive", new)) for r in rs)
    assert backfill.missing_readings(completed, archive).count() == 0
    assert backfill.missing_readings(table.limit(0), archive).count() == len(new) + 1  # the first known one too


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_backfill_of_all_archives(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    stored = [tuple(r) for r in backfill.timed_readings(ingest.Tables(spark, tables).readings).collect()]
    archived = {tuple(r) for r in backfill.timed_readings(ingest.ingest_archives(spark, tables)).collect()}
    held = {r[:4] for r in stored}
    missing = {r for r in archived if None not in r[:4] and r[:4] not in held}
    got = ingest.backfill_readings(spark, tables)
    added = [tuple(r)[:6] for r in got.filter("source = 'archive'").collect()]
    assert len(added) == len(set(added)) and set(added) == missing
    assert got.filter("source = 'readings'").count() == len(stored)
    assert got.filter("year != year(reading_time) OR month != month(reading_time)").count() == 0


def plain_bottlenecks(rows):
    """Walk back from each bottleneck through the congested segments of its hour."""
    hours = defaultdict(dict)
    for r in rows:
        if r["vehicle_type"] == 31:
            hours[r["date"], r["hour"]][r["segment"]] = r["speed"] < 50
    found = defaultdict(list)
    jammed_hours = defaultdict(int)
    for segments in hours.values():
        for segment in (s for s, jammed in segments.items() if jammed):
            jammed_hours[segment] += 1
            ahead = [jammed for s, jammed in segments.items() if s.split("-")[0] == segment.split("-")[1]]
            if not ahead or any(ahead):
                continue
            queue, edge = {segment}, {segment}
            while edge:
                edge = {s for s, jammed in segments.items() if jammed and any(s.split("-")[1] == e.split("-")[0] for e in edge)} - queue
                queue |= edge
            found[segment].append(len(queue))
    return {(s, jammed_hours[s], len(q), max(q), sum(q)) for s, q in found.items()}


def test_bottlenecks_match_a_walk_back(spark, small_dir, tmp_out):
    day = dt.date(2020, 2, 29)
    cells = [("A-B", 9), ("B-C", 9), ("C-D", 90), ("X-B", 9), ("C-A", 9), ("E-F", 9), ("G-H", 9), ("H-G", 9), ("H-I", 90), ("I-I", 9)]
    made = spark.createDataFrame([(day, 7, s, 0, 31, 1, float(v)) for s, v in cells], HOURLY)
    cells = [("A-B", 9), ("B-C", 90), ("X-A", 9), ("A-X", 9)]
    made = made.union(spark.createDataFrame([(day, 8, s, 0, 31, 1, float(v)) for s, v in cells], HOURLY))
    want = plain_bottlenecks(made.collect())
    assert {tuple(r) for r in jams.bottlenecks(made, tmp_out).collect()} == want == {("A-B", 2, 1, 3, 3)}
    assert {tuple(r) for r in reports.bottlenecks(spark, small_dir).collect()} == plain_bottlenecks(yearly.hourly_rollup(spark, small_dir).collect())
