"""Graph queries against breadth-first search in plain Python."""

from collections import deque

import pytest

from jobgov import runners
from jobgov.operators import graph
from tests import brute
from tests.compare import assert_same_rows, spark_rows


def bfs(adj, start):
    """Least hops from start to every node reachable by one or more edges."""
    dist = {}
    q = deque((n, 1) for n in adj.get(start, ()))
    while q:
        n, d = q.popleft()
        if n in dist:
            continue
        dist[n] = d
        q.extend((m, d + 1) for m in adj.get(n, ()))
    return dist


def current_tasks(base):
    w = brute.World(base)
    jobs = {r["job_id"] for r in w.tasks}
    return {j: w.current_tasks(j) for j in jobs}


def task_graphs(base, known_only):
    out = {}
    for job, cur in current_tasks(base).items():
        if not cur:
            continue
        adj = {}
        for key, row in cur.items():
            deps = {d for d in (row["depends_on_keys"] or []) if d is not None}
            if known_only:
                deps &= set(cur)
            adj[key] = deps
        out[job] = adj
    return out


def table_graph(base):
    adj = {}
    for r in brute.load(base, "table_lineage"):
        jid = ((r["entity_metadata"] or {}).get("job_info") or {}).get("job_id")
        s, t = r["source_table_full_name"], r["target_table_full_name"]
        if r["entity_type"] == "JOB" and jid is not None and s and t:
            adj.setdefault(s, set()).add(t)
    return adj


def cycles(adj):
    nodes = set(adj) | {m for v in adj.values() for m in v}
    reach = {n: bfs(adj, n) for n in nodes}
    out = {}
    for n in nodes:
        if n in reach[n]:
            out[n] = sum(1 for u in nodes if u in reach[n] and n in reach[u])
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_task_upstream_closure(spark, base):
    want = [(j, t, u, h) for j, adj in task_graphs(base, False).items()
            for t in adj for u, h in bfs(adj, t).items()]
    assert_same_rows(spark_rows(runners.task_upstream_closure(spark, base)), want)


def test_task_dependency_cycles(spark, base):
    want = [(j, t, n) for j, adj in task_graphs(base, True).items()
            for t, n in cycles(adj).items()]
    assert_same_rows(spark_rows(runners.task_dependency_cycles(spark, base)), want)


def test_task_dependency_levels(spark, base):
    want = []
    for j, adj in task_graphs(base, True).items():
        memo = {}

        def level(t, stack=()):
            if t in memo:
                return memo[t]
            if t in stack:
                return None
            subs = [level(d, stack + (t,)) for d in adj[t]]
            memo[t] = None if any(s is None for s in subs) else (1 + max(subs) if subs else 0)
            return memo[t]
        for t in adj:
            if t in bfs(adj, t):
                memo[t] = None
        want += [(j, t, level(t)) for t in adj]
    assert_same_rows(spark_rows(runners.task_dependency_levels(spark, base)), want)


def test_lineage_downstream_impact(spark, base):
    adj = table_graph(base)
    want = []
    for s in adj:
        d = bfs(adj, s)
        want.append((s, len(d), max(d.values())))
    assert_same_rows(spark_rows(runners.lineage_downstream_impact(spark, base)), want)


def test_reach_is_the_same_in_blocks(spark):
    # A made-up graph for the test: a ring with a tail.
    edges = [(i, (i + 1) % 12) for i in range(12)] + [(5, 20), (20, 21)]
    df = spark.createDataFrame(edges, "src int, dst int")
    want = [(i, 14, max(12, (5 - i) % 12 + 2)) for i in range(12)] + [(20, 1, 1)]
    for block in (5, 100):
        assert_same_rows(spark_rows(graph.reach(df, block)), want)


def test_reach_takes_no_more_jobs_for_more_sources(spark):
    def jobs(pairs):
        group = f"reach-{pairs}"
        spark.sparkContext.setJobGroup(group, group)
        got = graph.reach(spark.range(pairs).selectExpr("id * 2 as src", "id * 2 + 1 as dst"))
        assert got.where("reached = 1 and farthest = 1").count() == pairs
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        assert jobs(30_000) <= 1.5 * jobs(300)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_lineage_cycles(spark, base):
    want = list(cycles(table_graph(base)).items())
    assert_same_rows(spark_rows(runners.lineage_cycles(spark, base)), want)


def test_table_lineage_depth(spark, base):
    adj = table_graph(base)
    nodes = set(adj) | {m for v in adj.values() for m in v}
    targets = {m for v in adj.values() for m in v}
    roots = nodes - targets
    best = {r: 0 for r in roots}
    for r in roots:
        for n, d in bfs(adj, r).items():
            best[n] = min(best.get(n, d), d)
    want = [(n, best.get(n)) for n in nodes]
    assert_same_rows(spark_rows(runners.table_lineage_depth(spark, base)), want)


def test_job_flow_components(spark, base):
    writes, reads = {}, {}
    for r in brute.load(base, "table_lineage"):
        jid = ((r["entity_metadata"] or {}).get("job_info") or {}).get("job_id")
        if r["entity_type"] != "JOB" or jid is None:
            continue
        if r["target_table_full_name"]:
            writes.setdefault(r["target_table_full_name"], set()).add(jid)
        if r["source_table_full_name"]:
            reads.setdefault(r["source_table_full_name"], set()).add(jid)
    adj = {}
    for t, ws in writes.items():
        for a in ws:
            for b in reads.get(t, ()):
                if a != b:
                    adj.setdefault(a, set()).add(b)
                    adj.setdefault(b, set()).add(a)
    want = []
    for n in adj:
        comp = set(bfs(adj, n)) | {n}
        want.append((n, min(comp), len(comp)))
    assert_same_rows(spark_rows(runners.job_flow_components(spark, base)), want)


def test_components_of_long_chains(spark):
    from jobgov.operators.graph import connected_components

    # Made-up graph for the test: two chains of 120 nodes and one separate pair.
    edges = [(f"a{i:03d}", f"a{i + 1:03d}") for i in range(119)]
    edges += [(f"b{i + 1:03d}", f"b{i:03d}") for i in range(119)]
    edges += [("z1", "z0")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert len(got) == 242
    assert all(v == ("a000", 120) for k, v in got.items() if k.startswith("a"))
    assert all(v == ("b000", 120) for k, v in got.items() if k.startswith("b"))
    assert got["z1"] == ("z0", 2) and got["z0"] == ("z0", 2)
