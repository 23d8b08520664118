"""Graph analytics and citing lists against brute-force versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.operators.citations import citing_lists_array, sorted_pieces
from plover.operators.graph import (
    NotConverged,
    _bucketed,
    _citing,
    _frequent,
    _joined,
    _lowest,
    _next_gains,
    _received,
    citation_cores,
    citation_cycles,
    citing_generations,
    connected_components,
    pagerank,
    stored_by_key,
)
from plover.plans import queries as q
from plover.sources.edges import edges_strict


def _edges(spark, folder):
    rows = edges_strict(q.lines(spark, folder, "citation_lines")).select("citing", "cited").collect()
    return [(r.citing, r.cited) for r in rows]


def _brute_pagerank(pairs, d=0.85):
    edges = sorted(set(pairs))
    names = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    src = np.array([idx[s] for s, _ in edges])
    dst = np.array([idx[t] for _, t in edges])
    for _ in range(2000):
        contrib = np.zeros(n)
        np.add.at(contrib, dst, r[src] / out[src])
        nxt = (1 - d) / n + d * (contrib + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    return dict(zip(names, r))


def test_pagerank_matches_power_iteration(spark, sf001, scratch_dir):
    pairs = _edges(spark, sf001)
    want = _brute_pagerank(pairs)
    edges = spark.createDataFrame(pairs, "citing string, cited string")
    got = {r.patent: r.rank for r in pagerank(edges, os.path.join(scratch_dir, "pr")).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    worst = max(abs(got[v] - want[v]) / want[v] for v in want)
    assert worst < 1e-3


def test_pagerank_resumes_from_saved_rounds(spark, sf001, scratch_dir):
    pairs = _edges(spark, sf001)
    edges = spark.createDataFrame(pairs, "citing string, cited string")
    work = os.path.join(scratch_dir, "pr")
    with pytest.raises(NotConverged):
        pagerank(edges, work, max_rounds=3)
    resumed = {r.patent: r.rank for r in pagerank(edges, work).collect()}
    want = _brute_pagerank(pairs)
    assert max(abs(resumed[v] - want[v]) / want[v] for v in want) < 1e-3


def test_ranks_of_long_chains_and_rings(spark, scratch_dir):
    # Made-up chains, along which all but the ends look settled from the start, rings and a patent citing itself.
    pairs = [(f"c{c}-{i}", f"c{c}-{i + 1}") for c in range(3) for i in range(10)]
    pairs += [("r0", "r1"), ("r1", "r0"), ("s", "s"), ("", "s"), ("s", "s")]
    edges = spark.createDataFrame(pairs, "citing string, cited string")
    got = [tuple(r) for r in pagerank(edges, scratch_dir).collect()]
    want = _brute_pagerank(pairs)
    assert len(got) == len(want)
    assert max(abs(rank - want[v]) / want[v] for v, rank in got) < 1e-4


def test_a_rank_round_moves_only_what_the_last_one_added(spark, scratch_dir):
    # x0 to x99 are never cited, and a is cited by them alone.
    pairs = [(f"x{i}", "a") for i in range(100)] + [("a", "b"), ("b", "c"), ("b", "c")]
    pagerank(spark.createDataFrame(pairs, "citing string, cited string"), scratch_dir)
    rounds = [{r.id for r in spark.read.parquet(f"{scratch_dir}/ranks/round={k}").collect()} for k in (1, 2, 3)]
    assert [len(r) for r in rounds] == [103, 3, 2]  # a patent is final in the first round that adds nothing to it

    stored = stored_by_key(spark, f"{scratch_dir}/edges", None, "src")
    latest = _bucketed(spark, f"{scratch_dir}/ranks/round=2", None, "id", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _next_gains(stored, latest, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1, plan  # what is passed on, by cited patent


def _brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    return {v: find(v) for v in list(parent)}


def test_components_match_union_find(spark, sf001, scratch_dir):
    pairs = _edges(spark, sf001)
    want = _brute_components(pairs)
    edges = spark.createDataFrame(pairs, "citing string, cited string")
    got = {r.patent: r.component for r in connected_components(edges, os.path.join(scratch_dir, "cc")).collect()}
    assert got == want


def test_components_of_a_long_chain(spark, scratch_dir):
    # A made-up path graph 0-1-...-59 written in shuffled direction: one component.
    pairs = [(f"v{i:03d}", f"v{i + 1:03d}") if i % 2 else (f"v{i + 1:03d}", f"v{i:03d}") for i in range(59)]
    pairs.append(("z", "z"))
    edges = spark.createDataFrame(pairs, "citing string, cited string")
    got = {r.patent: r.component for r in connected_components(edges, os.path.join(scratch_dir, "cc")).collect()}
    assert got["z"] == "z"
    assert {c for v, c in got.items() if v != "z"} == {"v000"}


def test_components_refuse_an_unfinished_result(spark, scratch_dir):
    # A made-up chain that one round cannot contract.
    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(40)], "citing string, cited string")
    work = os.path.join(scratch_dir, "cc")
    with pytest.raises(NotConverged):
        connected_components(edges, work, max_rounds=1)
    assert {r.component for r in connected_components(edges, work).collect()} == {"v000"}


def test_links_of_a_common_vertex_stay_spread(spark):
    pairs = spark.range(20000).selectExpr("string(id + 1) a", "if(id % 4 = 0, string(id), '0') b").filter("a > b")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = _joined(pairs, _lowest(pairs).toDF("b", "low"), "b", _frequent(pairs, "b"), "left")
        rows = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(rows) == pairs.count() and max(rows) < sum(rows) / 3


def test_components_without_edges(spark, scratch_dir):
    edges = spark.createDataFrame([], "citing string, cited string")
    assert connected_components(edges, os.path.join(scratch_dir, "cc")).collect() == []


def test_half_written_round_is_redone(spark, scratch_dir):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "citing string, cited string")
    work = os.path.join(scratch_dir, "pr")
    whole = {r.patent: r.rank for r in pagerank(edges, work).collect()}
    rounds = os.path.join(work, "ranks")
    last = max(int(d.partition("=")[2]) for d in os.listdir(rounds))
    # A round cut off before its end: some rows, no marker.
    spark.read.parquet(f"{rounds}/round={last}").limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{rounds}/round={last + 1}")
    assert not os.path.exists(f"{rounds}/round={last + 1}/_SUCCESS")
    again = {r.patent: r.rank for r in pagerank(edges, work).collect()}
    assert set(again) == set(whole)


def test_generations_take_the_shortest_way_through_cycles(spark, scratch_dir):
    # d reaches a in one step and in three; a and b cite each other; x and y lead elsewhere.
    edges = [("b", "a"), ("c", "b"), ("d", "c"), ("d", "a"), ("e", "d"), ("a", "b"), ("a", "a"), ("e", "d"), ("x", "y"), ("a", "x")]
    df = spark.createDataFrame(edges, "citing string, cited string")
    path = os.path.join(scratch_dir, "generations")
    want = {"a": 0, "b": 1, "d": 1, "c": 2, "e": 2}
    for _ in range(2):  # the second call goes on from what the first one wrote
        assert {r.patent: r.generation for r in citing_generations(df, "a", path).collect()} == want


def test_cycles_equal_mutual_reach(spark, scratch_dir):
    rng = random.Random(8)
    for trial, (n, m) in enumerate([(30, 40), (12, 30)]):
        edges = [(f"{rng.randrange(n):02}", f"{rng.randrange(n):02}") for _ in range(m)] + [("", "1"), ("a", "b"), ("b", "c")]
        after = {v: {d for s, d in edges if s == v} for v in {v for e in edges for v in e if v}}

        def reach(v):
            seen, todo = set(), [v]
            while todo:
                for d in after.get(todo.pop(), ()):
                    if d and d not in seen:
                        seen.add(d)
                        todo.append(d)
            return seen

        far = {v: reach(v) for v in after}
        groups = {v: sorted({u for u in far[v] if v in far[u]}) for v in far if v in far[v]}
        want = {(v, g[0], len(g)) for v, g in groups.items()}
        df = spark.createDataFrame(edges, "citing string, cited string")
        got = citation_cycles(df, f"{scratch_dir}/{trial}")
        assert {tuple(r) for r in got.collect()} == want
        assert {tuple(r) for r in citation_cycles(df, f"{scratch_dir}/{trial}").collect()} == want  # resumed


def test_cycle_rounds_follow_only_what_changed(spark, scratch_dir):
    # A made-up ring, a chain leading to it and a pair that one start does not reach.
    ring = [(f"r{i}", f"r{(i + 1) % 4}") for i in range(4)]
    df = spark.createDataFrame(ring + [("x0", "x1"), ("x1", "r3"), ("y0", "y1"), ("y1", "y0")], "citing string, cited string")
    got = {tuple(r) for r in citation_cycles(df, scratch_dir, first_starts=1).collect()}
    assert got == {(f"r{i}", "r0", 4) for i in range(4)} | {("y0", "y0", 2), ("y1", "y0", 2)}
    reached = spark.read.parquet(f"{scratch_dir}/round=0/reached")
    assert sorted(r.patent for r in reached.collect()) == [f"r{i}" for i in range(4)]


def test_cores_equal_peeling_one_by_one(spark, scratch_dir):
    rng = random.Random(9)
    edges = [(f"{min(rng.randrange(40), rng.randrange(40))}", f"{rng.randrange(40)}") for _ in range(160)] + [("x", "x"), ("", "y"), ("z", "0")]
    near = {}
    for s, d in edges:
        if s and d:
            near.setdefault(s, set()).update({d} - {s})
            near.setdefault(d, set()).update({s} - {d})
    want, left, k = {}, {v: set(n) for v, n in near.items()}, 0
    while left:
        v = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[v]))
        want[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    df = spark.createDataFrame(edges, "citing string, cited string")
    assert {r.patent: r.core for r in citation_cores(df, scratch_dir).collect()} == want
    assert {r.patent: r.core for r in citation_cores(df, scratch_dir).collect()} == want


def test_a_rank_round_leaves_the_edges_where_they_are(spark, scratch_dir):
    edges = spark.range(1000).selectExpr("string(id) src", "string(id % 7) dst")
    stored_by_key(spark, f"{scratch_dir}/edges", edges, "src")
    for table in spark.catalog.listTables():
        if table.name.startswith("plover_edges_"):
            spark.sql(f"DROP TABLE {table.name}")  # as in a new session
    stored = stored_by_key(spark, f"{scratch_dir}/edges", None, "src")
    ranks = spark.range(1000).selectExpr("string(id) id", "1L out", "0.5D rank").hint("merge")
    lines = _received(stored, ranks)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line)
    assert "Bucketed: true" in lines[scan] and not any("Exchange" in line for line in lines[join:scan]), lines


def test_long_citing_lists_are_sorted_in_pieces(spark):
    edges = spark.range(40000).selectExpr("string(id * 7919 % 40000) citing", "if(id % 4 = 0, 'cold' || id % 100, 'hot') cited")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = sorted_pieces(edges).filter("cited = 'hot'").selectExpr("size(citing) n").collect()
        assert len(pieces) > 3 and max(r.n for r in pieces) < 15000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot = citing_lists_array(edges).filter("cited = 'hot'").first().citing
    assert hot == sorted(r.citing for r in edges.filter("cited = 'hot'").collect())


def test_a_generation_leaves_the_edges_where_they_are(spark, scratch_dir):
    edges = spark.range(1000).selectExpr("string(id) citing", "string(id % 7) cited")
    citing_generations(edges, "3", scratch_dir)
    stored = stored_by_key(spark, f"{scratch_dir}/edges", None, "cited")
    before = spark.range(1000).selectExpr("string(id) cited").hint("merge")
    lines = _citing(stored, before)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line)
    assert "Bucketed: true" in lines[scan] and not any("Exchange" in line for line in lines[join:scan]), lines


def test_core_rounds_look_again_only_at_patents_that_lost_support(spark, scratch_dir):
    # A made-up chain, which is peeled from both ends, beside a group of six that keeps its links.
    group = [(f"g{a}", f"g{b}") for a in range(6) for b in range(a)]
    df = spark.createDataFrame([(f"c{i:02}", f"c{i + 1:02}") for i in range(12)] + group, "citing string, cited string")
    got = {r.patent: r.core for r in citation_cores(df, scratch_dir).collect()}
    assert got == {f"c{i:02}": 1 for i in range(13)} | {f"g{i}": 5 for i in range(6)}
    looked_at = spark.read.parquet(f"{scratch_dir}/changed")
    assert looked_at.filter("patent like 'c%'").count() and not looked_at.filter("patent like 'g%'").count()
