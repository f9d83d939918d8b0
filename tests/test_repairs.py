"""Repaired observations and detours against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter

import pytest

from roadflow.operators.detours import detours
from roadflow.operators.repairs import repair
from roadflow.plans import repairs as R
from roadflow.plans.star import STG_TRIPS_SQL
from tests.compare import duck

COLUMNS = ("route", "link", "direction", "tcs1", "tcs2")


def _repaired(rows, links):
    by_four = {}
    for link in links:
        for at in range(5):
            by_four.setdefault((at, link[:at] + link[at + 1:]), []).append(link[at])
    out = Counter()
    for stamp, route, link, direction, stt, acc, tcs1, tcs2 in rows:
        place, name = (route, link, direction, tcs1, tcs2), None
        if place not in links:
            near = [(at, value) for at in range(5) for value in by_four.get((at, place[:at] + place[at + 1:]), ())]
            if len(near) == 1:
                [(at, value)] = near
                place, name = place[:at] + (value,) + place[at + 1:], COLUMNS[at]
        out[stamp, *place[:3], stt, acc, *place[3:], name] += 1
    return out


def test_repairs_equal_comparing_with_every_link(spark, odd_dir):
    con = duck(odd_dir)
    sites = {site for site, in con.execute("SELECT SiteID FROM junctions").fetchall()} - {None}
    links = {row for row in con.execute("SELECT route, link, direction, tcs1, tcs2 FROM routes").fetchall()
             if None not in row and 1 <= row[2] <= 4 and {row[3], row[4]} <= sites}
    wanted = _repaired(con.execute("SELECT * FROM trips_raw").fetchall(), links)
    found = R.repair_observations(spark, odd_dir)
    assert Counter(map(tuple, found.collect())) == wanted
    assert len({row[-1] for row in wanted}) > 3
    listed = spark.createDataFrame(sorted(links), ", ".join(f"{name} int" for name in COLUMNS))
    again = repair(found.drop("repaired_column"), listed)
    assert again.where("repaired_column is not null").count() == 0


def test_detours_equal_relaxing_all_roads(spark, sf_small):
    found = {(r.tcs1, r.tcs2): r for r in R.road_closure_detours(spark, sf_small).collect()}
    roads = {(a, b): (n, t) for a, b, n, t in duck(sf_small).execute(f"""
        SELECT tcs1, tcs2, count(*), avg(stt) FROM ({STG_TRIPS_SQL})
        WHERE stt IS NOT NULL AND tcs1 <> tcs2 AND tcs1 IN (SELECT SiteID FROM junctions) AND tcs2 IN (SELECT SiteID FROM junctions)
        GROUP BY ALL""").fetchall()}
    assert found.keys() == roads.keys()
    for section in sorted(roads)[::40]:
        times = {section[0]: 0.0}
        for _ in roads:
            better = {b: times[a] + t for (a, b), (_, t) in roads.items()
                      if (a, b) != section and a in times and times[a] + t < times.get(b, float("inf")) - 1e-9}
            if not better:
                break
            times |= better
        row = found[section]
        assert row.observations == roads[section][0]
        assert row.detour_time == (pytest.approx(times[section[1]]) if section[1] in times else None)


def test_a_detour_may_be_faster_and_may_not_exist(spark):
    network = spark.createDataFrame([(1, 2, 3, 50.0), (2, 1, 1, 0.0), (1, 3, 1, 10.0), (3, 2, 1, 10.0)],
                                    "tcs1 int, tcs2 int, observations long, travel_time double")
    got = {(r.tcs1, r.tcs2): (r.detour_time, r.detour_ratio) for r in detours(network).collect()}
    assert got == {(1, 2): (20.0, 0.4), (2, 1): (None, None), (1, 3): (None, None), (3, 2): (None, None)}
    assert detours(network.limit(0)).count() == 0
