"""Congestion episodes and their spread against a minute-by-minute scan in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from roadflow import schemas
from roadflow.operators import congestion as CG
from roadflow.operators import staging as ST
from roadflow.plans import links as L
from roadflow.plans.links import OBSERVED_LINKS_SQL
from tests.compare import duck


def _scan(rows, factor=1.5, hold=60):
    """(tcs1, tcs2, start, end, slow minutes, usual, largest) by going through each section in order."""
    sections = defaultdict(lambda: defaultdict(list))
    for a, b, moment, stt in rows:
        sections[a, b][moment].append(stt)
    out = []
    for section, minutes in sections.items():
        times = sorted(t for values in minutes.values() for t in values)
        usual = times[(len(times) + 1) // 2 - 1]
        moments, until = sorted(minutes), None
        for at, following in zip(moments, [*moments[1:], None]):
            if min(minutes[at]) <= factor * usual:
                continue
            end = at + dt.timedelta(minutes=hold)
            end = min(end, following) if following else end
            if until == at:
                out[-1][3], out[-1][4], out[-1][6] = end, out[-1][4] + 1, max(out[-1][6], *minutes[at])
            else:
                out.append([*section, at, end, 1, usual, max(minutes[at])])
            until = end
    return sorted(map(tuple, out))


def _pairs(found):
    return sorted(
        (a, b, d, s, t, int((min(e, f) - max(s, t)).total_seconds() // 60))
        for a, b, s, e, *_ in found for c, d, t, f, *_ in found
        if b == c and d != a and s < f and t < e)


def _check(spark, tables_dir):
    rows = duck(tables_dir).execute(
        OBSERVED_LINKS_SQL.replace("AND route IS NOT NULL AND link IS NOT NULL AND direction IS NOT NULL",
                                   "AND tcs1 IS NOT NULL AND tcs2 IS NOT NULL")).fetch_df()
    wanted = _scan((int(r.tcs1), int(r.tcs2), r.moment.to_pydatetime(), r.stt) for r in rows.itertuples())
    assert wanted and sorted(map(tuple, L.congestion_episodes(spark, tables_dir).collect())) == wanted
    return wanted


def test_episodes_and_spread_equal_a_plain_scan(spark, odd_dir, sf_small):
    _check(spark, odd_dir)
    wanted = _check(spark, sf_small)
    assert sorted(map(tuple, L.congestion_spread(spark, sf_small).collect())) == _pairs(wanted)


def test_episode_over_midnight_and_the_hold(spark):
    slow = ["20310501-2330", "20310502-0029", "20310502-0129",  # each at or within an hour of the one before
            "20310502-0230"]                                    # 61 minutes later: an episode of its own
    normal = [f"203105{day:02}-1200" for day in range(3, 9)]
    # Made-up observations of two adjoining sections; the second is slow for ten minutes.
    rows = [(s, 1, 1, 1, 100.0, None, 7, 8) for s in slow] + [(s, 1, 1, 1, 10.0, None, 7, 8) for s in normal] + \
           [("20310502-0000", 1, 2, 1, 90.0, None, 8, 9), ("20310502-0010", 1, 2, 1, 5.0, None, 8, 9)] + \
           [(s, 1, 2, 1, 5.0, None, 8, 9) for s in normal]
    found = CG.episodes(ST.stg_trips(spark.createDataFrame(rows, schemas.TRIPS_RAW)))

    def at(day, hour, minute):
        return dt.datetime(2031, 5, day, hour, minute)

    assert sorted(tuple(r)[2:5] for r in CG.dated(found).collect()) == [
        (at(1, 23, 30), at(2, 2, 29), 3), (at(2, 0, 0), at(2, 0, 10), 1), (at(2, 2, 30), at(2, 3, 30), 1)]
    assert [tuple(r) for r in CG.spread(found).collect()] == [(7, 8, 9, at(1, 23, 30), at(2, 0, 0), 10)]
