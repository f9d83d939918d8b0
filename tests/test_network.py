"""Approximate aggregates against exact answers, and graph jobs against
brute-force versions computed in plain Python."""

from __future__ import annotations

import heapq
from collections import defaultdict

from roadflow.plans import network as N
from roadflow.plans import star as S
from roadflow.plans.dashboard import JUNCTION_PAIR_COUNTS_SQL
from tests.compare import duck, spark_rows


def test_quantiles_within_rank_error(spark, sf_mid):
    got = {r[0]: r for r in spark_rows(N.approx_travel_time_quantiles(spark, sf_mid))}
    con = duck(sf_mid)
    values = defaultdict(list)
    for route, stt in con.execute("WITH " + S.STAR_CTES_SQL +
                                  " SELECT route, stt FROM stg_trips_raw WHERE route IS NOT NULL AND stt IS NOT NULL"
                                  ).fetchall():
        values[route].append(stt)
    assert set(got) == set(values)
    for route, vs in values.items():
        vs.sort()
        n = len(vs)
        _, obs, p50, p90 = got[route]
        assert obs == n
        for q, v in ((0.5, p50), (0.9, p90)):
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            ranks = [i for i, x in enumerate(vs) if x == v]
            assert ranks, (route, v)
            assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 0), (route, q)


def test_observed_minutes_close_and_small_exact(spark, sf_mid):
    got = dict(spark_rows(N.approx_observed_minutes(spark, sf_mid)))
    exact = dict(duck(sf_mid).execute("""
        SELECT route, count(DISTINCT "timestamp") FROM trips_raw
        WHERE route IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{8}-[0-9]{4}')
          AND try_strptime("timestamp", '%Y%m%d-%H%M') IS NOT NULL GROUP BY route""").fetchall())
    assert set(got) == set(exact)
    for route, n in exact.items():
        if n < 100:
            assert got[route] == n
        else:
            assert abs(got[route] - n) <= 0.05 * n


def test_frequent_pairs_bounds(spark, sf_mid):
    got = {(a, b): n for a, b, n in spark_rows(N.approx_junction_pair_counts(spark, sf_mid))}
    exact = {(a, b): n for a, b, n in duck(sf_mid).execute(JUNCTION_PAIR_COUNTS_SQL).fetchall()}
    total = sum(exact.values())
    for pair, n in exact.items():
        if n >= 0.001 * total:
            assert pair in got
    for pair, n in got.items():
        assert abs(n - exact[pair]) <= 0.0005 * total
        assert exact[pair] >= 0.0005 * total


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_components_match_union_find(spark, odd_dir):
    got = {r[0]: (r[1], r[2]) for r in spark_rows(N.junction_components(spark, odd_dir))}
    edges = duck(odd_dir).execute("WITH " + S.STAR_CTES_SQL +
                                  " SELECT tcs1, tcs2 FROM dim_routes WHERE tcs1 IS NOT NULL AND tcs2 IS NOT NULL"
                                  ).fetchall()
    assert got == _components(edges)


def test_shortest_times_match_dijkstra(spark, sf_small):
    edges = duck(sf_small).execute("WITH " + S.STAR_CTES_SQL + """
        SELECT tcs1, tcs2, avg(stt) FROM stg_trips_raw
        WHERE tcs1 IS NOT NULL AND tcs2 IS NOT NULL AND stt IS NOT NULL GROUP BY tcs1, tcs2""").fetchall()
    graph = defaultdict(list)
    for a, b, w in edges:
        graph[a].append((b, w))
    source = min(a for a, _, _ in edges)
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist.get(u, float("inf")):
            continue
        for v, w in graph[u]:
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    got = dict(spark_rows(N.shortest_travel_times(spark, sf_small)))
    assert set(got) == set(dist)
    for node, d in dist.items():
        assert abs(got[node] - d) <= 1e-6 * max(1.0, d)
