"""Follow-graph jobs on a small invented graph, and iterative jobs against plain Python."""

import collections
import heapq
import math
import random

import numpy as np

from tessera.plans import follow_graph as G
from tests.tables import social_graph


def _by_id(df, *cols):
    return {r[0]: tuple(r[c] for c in cols) for r in df.collect()}


def test_views_and_degrees(spark, tmp_dir):
    social_graph(tmp_dir)
    assert sorted(r.name for r in G.older_members(spark, tmp_dir).collect()) == ["Uma", "Wes", "Xia", "Yan"]
    heavy = sorted((r.src_name, r.dst_name) for r in G.heavy_follow_triplets(spark, tmp_dir).collect())
    assert heavy == [("Uma", "Wes"), ("Wes", "Yan"), ("Yan", "Xia")]
    deg = _by_id(G.member_degrees(spark, tmp_dir), "in_degree", "out_degree")
    assert [deg[i] for i in range(1, 7)] == [(2, 2), (0, 1), (2, 1), (2, 2), (1, 2), (1, 0)]
    best = {r.kind: (r.member_id, r.degree) for r in G.max_degree_members(spark, tmp_dir).collect()}
    assert best == {"out": (1, 2), "total": (1, 4), "in": (1, 2)}
    assert sorted(r.name for r in G.balanced_members(spark, tmp_dir).collect()) == ["Uma", "Xia"]
    sub = sorted((r.src, r.dst) for r in G.adult_subgraph(spark, tmp_dir).collect())
    assert sub == [(1, 3), (1, 4), (3, 5), (4, 3), (5, 1), (5, 4)]
    assert sorted(r.name for r in G.adult_graph(spark, tmp_dir)[0].collect()) == ["Uma", "Wes", "Xia", "Yan"]
    ages = _by_id(G.shifted_member_ages(spark, tmp_dir), "age")
    assert ages[1] == (44,)
    assert sorted(r.weight for r in G.doubled_follow_weights(spark, tmp_dir).collect()) == [2, 4, 4, 6, 8, 12, 14, 18]
    assert G.sample_triplets(spark, tmp_dir).count() == 5


def test_oldest_follower(spark, tmp_dir):
    social_graph(tmp_dir)
    got = {r.name: r.follower_name for r in G.oldest_follower(spark, tmp_dir).collect()}
    assert got == {"Uma": "Yan", "Vic": None, "Wes": "Xia", "Xia": "Yan", "Yan": "Wes", "Zoe": "Xia"}


def test_completed_vertices(spark, tmp_dir):
    social_graph(tmp_dir, edges=[(1, 2, 1), (2, 9, 3), (9, 9, 1)])
    got = _by_id(G.graph_vertices_completed(spark, tmp_dir), "name", "age", "is_member")
    assert got[9] == ("unknown", None, False) and got[1] == ("Uma", 34, True) and len(got) == 7


def test_shortest_paths(spark, tmp_dir):
    social_graph(tmp_dir)
    d = _by_id(G.shortest_path_distances(spark, tmp_dir), "distance")
    assert [d[i][0] for i in range(1, 7)] == [0, math.inf, 3, 2, 12, 6]
    d = _by_id(G.shortest_path_distances(spark, tmp_dir, source=2), "distance")
    assert [d[i][0] for i in range(1, 7)] == [3, 0, 6, 5, 15, 9]
    cyclic = [(1, 2, 5), (2, 3, 1), (1, 3, 8), (3, 4, 2), (4, 2, 3), (3, 1, 4)]
    social_graph(tmp_dir, edges=cyclic)
    d = _by_id(G.shortest_path_distances(spark, tmp_dir, source=1), "distance")
    assert [d[i][0] for i in range(1, 5)] == [0, 5, 6, 8]


def _random_edges(n=60, m=400, seed=3):
    rng = random.Random(seed)
    return [(rng.randint(1, n), rng.choice([1, 2, 3, rng.randint(1, n)]), rng.randint(1, 9)) for _ in range(m)]


def test_iterative_jobs_against_plain_python(spark, tmp_dir):
    edges = _random_edges()
    social_graph(tmp_dir, edges=edges)
    ids = sorted({1, 2, 3, 4, 5, 6} | {e[0] for e in edges} | {e[1] for e in edges})
    pos = {v: i for i, v in enumerate(ids)}
    out = collections.Counter(e[0] for e in edges)
    r = np.full(len(ids), 0.15)
    for _ in range(2000):
        nr = np.full(len(ids), 0.15)
        for s, t, _w in edges:
            nr[pos[t]] += 0.85 * r[pos[s]] / out[s]
        if np.max(np.abs(nr - r)) < 1e-13:
            break
        r = nr
    pr = _by_id(G.pagerank_scores(spark, tmp_dir), "pagerank")
    assert all(abs(pr[v][0] - r[pos[v]]) <= 0.01 * r[pos[v]] for v in ids)
    top = G.pagerank_top_titles(spark, tmp_dir).collect()
    assert [t.pos for t in top] == list(range(1, 11))

    src = min(out, key=lambda v: (-out[v], v))
    adj = collections.defaultdict(list)
    for s, t, w in edges:
        adj[s].append((t, w))
    dist = {v: math.inf for v in ids}
    dist[src] = 0.0
    heap = [(0.0, src)]
    while heap:
        dd, u = heapq.heappop(heap)
        if dd > dist[u]:
            continue
        for v, w in adj[u]:
            if dd + w < dist[v]:
                dist[v] = dd + w
                heapq.heappush(heap, (dist[v], v))
    got = _by_id(G.shortest_path_distances(spark, tmp_dir), "distance")
    assert {k: v[0] for k, v in got.items()} == dist

    nb = collections.defaultdict(set)
    for s, t, _w in edges:
        if s != t:
            nb[s].add(t)
            nb[t].add(s)
    alive = set(nb)
    changed = True
    while changed:
        changed = False
        for v in list(alive):
            if len(nb[v] & alive) < 3:
                alive.discard(v)
                changed = True
    core = _by_id(G.k_core_members(spark, tmp_dir), "core_degree")
    assert {k: v[0] for k, v in core.items()} == {v: len(nb[v] & alive) for v in alive}

    two = collections.defaultdict(set)
    es = {(s, t) for s, t, _w in edges}
    for a, b in es:
        for b2, c in es:
            if b == b2:
                two[(a, c)].add(b)
    got = {(r.src, r.dst2): r.n_via for r in G.grandparent_follows(spark, tmp_dir).collect()}
    assert got == {k: len(v) for k, v in two.items()}


def test_normalized_pagerank_sums_to_vertex_count(spark, tmp_dir):
    from tessera.operators import graph
    social_graph(tmp_dir)
    e = spark.read.parquet(f"{tmp_dir}/follows.parquet")
    ids = graph.vertex_ids(spark.read.parquet(f"{tmp_dir}/members.parquet"), e, "member_id")
    ranks = graph.pagerank(ids, e, normalize=True).collect()
    assert abs(sum(r["rank"] for r in ranks) - 6) < 1e-9


def test_suggestions_through_a_widely_followed_member(spark, tmp_dir, capfd):
    """Followed members don't crowd out new ones, and no table of all two-step pairs is made."""
    # Members 100-139 follow 1, who follows 2-31. Member 100 also follows 2-31, and 2 follows 50.
    edges = [(i, 1) for i in range(100, 140)] + [(1, i) for i in range(2, 32)] + [(100, i) for i in range(2, 32)] + [(2, 50)]
    spark.createDataFrame([(*e, 1) for e in edges], "src long, dst long, weight int").write.parquet(f"{tmp_dir}/follows.parquet")
    found = G.follow_suggestions(spark, tmp_dir)
    found.explain("extended")
    assert "mid#" not in capfd.readouterr().out
    got = collections.defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r.member_id].append((r.suggested_id, r.n_via))
    assert got.pop(1) == got.pop(100) == [(50, 1)]
    assert got == {i: [(j, 1) for j in range(2, 12)] for i in range(101, 140)}
