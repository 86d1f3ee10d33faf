"""Graph algorithms on edge DataFrames, as rounds of joins and aggregations.

Graphs are edge lists ``(*group, src, dst)``; ``group`` columns (such as a
job id) split the edges into independent graphs processed side by side.
Each algorithm runs a loop of distributed rounds; every round's result is
checkpointed to the session's checkpoint folder, which keeps plans short and
lets a lost executor recompute only the current round.  The driver sees only
row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgov.session import checkpoint_dir, stored


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def closure(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """All pairs (src, dst) with dst reachable from src by one or more edges,
    with the least number of edges ``hops``.

    Breadth-first from every source at once: round k extends the pairs found
    in round k-1 by one edge and keeps those not seen before, so each pair
    is first found at its shortest distance.
    """
    group = list(group)
    e = edges.select(*group, "src", "dst").distinct()
    e = cut(e)
    known = cut(e.withColumn("hops", F.lit(1)))
    frontier = known
    hops = 1
    while True:
        hops += 1
        f = frontier.select(*group, "src", F.col("dst").alias("mid"))
        step = (f.join(e.select(*group, F.col("src").alias("mid"), F.col("dst")),
                       [*group, "mid"])
                .select(*group, "src", "dst").distinct())
        new = cut(step.join(known.select(*group, "src", "dst"), [*group, "src", "dst"],
                             "left_anti").withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            return known
        known = cut(known.unionByName(new))
        frontier = new


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges`` with numbers for their ends, which take less room than names in repeated rounds.

    Returns the nodes (node, number) and the edges, which also say whether their source is ever
    a target (``src_reached``) and their target ever a source (``dst_leads``).
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(True).alias("leads"), F.lit(False).alias("reached")),
        F.struct(F.col("dst").alias("node"), F.lit(False).alias("leads"), F.lit(True).alias("reached")))))
    nodes = stored(ends.groupBy("node").agg(F.max("leads").alias("leads"), F.max("reached").alias("reached"))
                   .withColumn("number", F.monotonically_increasing_id()))
    sources = nodes.select(F.col("node").alias("src"), F.col("number").alias("src_number"), F.col("reached").alias("src_reached"))
    targets = nodes.select(F.col("node").alias("dst"), F.col("number").alias("dst_number"), F.col("leads").alias("dst_leads"))
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return nodes.select("node", "number"), stored(edges.join(sources, "src").join(targets, "dst").select(
        F.col("src_number").alias("src"), F.col("dst_number").alias("dst"), *others, "src_reached", "dst_leads"))


#: Sources that share a row of marks in :func:`reach`, a bit each.
MARKS = 64


def reach(edges: DataFrame, block: int | None = None) -> DataFrame:
    """(node, reached, farthest) for every source: how many nodes it leads to, and the greatest of their least distances.

    Breadth-first from all sources at once, or from about ``block`` at a time.  A node keeps one row
    for every MARKS sources of which any leads to it, with a bit for each.
    """
    nodes, e = numbered(edges.select("src", "dst").distinct())
    groups = F.shiftright("src", 6)
    blocks = max(ceil(e.select("src").distinct().count() / block), 1) if block else 1
    counts = [_marked(e, e.where(F.pmod(F.xxhash64(groups), F.lit(blocks)) == i) if block else e) for i in range(blocks)]
    return reduce(DataFrame.unionByName, counts).join(nodes, "number").select("node", "reached", "farthest")


def _marked(edges: DataFrame, first: DataFrame) -> DataFrame:
    """:func:`reach` by number, from the sources of the edges ``first``."""
    marks = stored(first.select(F.shiftright("src", 6).alias("group"), F.col("dst").alias("node"),
                                F.expr("shiftleft(1L, cast(src & 63 as int))").alias("new"))
                   .groupBy("group", "node").agg(F.bit_or("new").alias("new")).withColumn("seen", F.col("new")))
    rounds = []
    found = marks
    while not rounds or not found.isEmpty():
        rounds.append(found.groupBy("group").agg(F.bit_or("new").alias("new")).withColumn("hops", F.lit(len(rounds) + 1)))
        passed = (found.select("group", F.col("node").alias("src"), "new").join(edges.select("src", "dst"), "src")
                  .select("group", F.col("dst").alias("node"), "new", F.lit(0).cast("bigint").alias("seen")))
        marks = stored(marks.select("group", "node", F.lit(0).cast("bigint").alias("new"), "seen").unionByName(passed)
                       .groupBy("group", "node").agg(F.bit_or("new").alias("new"), F.bit_or("seen").alias("seen"))
                       .select("group", "node", F.expr("new & ~seen").alias("new"), F.expr("new | seen").alias("seen")))
        found = marks.where("new <> 0")

    def per_source(rows: DataFrame, values: list[Column], name: str) -> DataFrame:
        return rows.groupBy("group").agg(F.array(*values).alias("all")).select("group", F.posexplode("all").alias("bit", name))

    reached = per_source(marks, [F.sum(F.getbit("seen", F.lit(i)).cast("bigint")) for i in range(MARKS)], "reached")
    farthest = per_source(reduce(DataFrame.unionByName, rounds),
                          [F.max(F.getbit("new", F.lit(i)) * F.col("hops")) for i in range(MARKS)], "farthest")
    return (reached.where("reached > 0").join(farthest, ["group", "bit"])
            .select(F.expr("group * 64 + bit").alias("number"), "reached", "farthest"))


def cyclic_core(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Edges among nodes that have both an incoming and an outgoing edge,
    repeatedly.  Every node on a cycle survives; acyclic fringes vanish."""
    group = list(group)
    e = cut(edges.select(*group, "src", "dst").distinct())
    size = e.count()
    while size:
        outs = e.select(*group, F.col("src").alias("node")).distinct()
        ins = e.select(*group, F.col("dst").alias("node")).distinct()
        alive = outs.join(ins, [*group, "node"], "left_semi")
        trimmed = (e.join(alive.withColumnRenamed("node", "src"), [*group, "src"], "left_semi")
                   .join(alive.withColumnRenamed("node", "dst"), [*group, "dst"], "left_semi"))
        trimmed = cut(trimmed)
        new_size = trimmed.count()
        e = trimmed
        if new_size == size:
            break
        size = new_size
    return e


def _least_ancestors(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """``(*group, node, label)``: the least node that leads to each node, itself included."""
    labels = cut(edges.select(*group, F.explode(F.array("src", "dst")).alias("node")).distinct()
                  .withColumn("label", F.col("node")))
    while True:
        passed = (edges.join(labels.withColumnRenamed("node", "src"), [*group, "src"])
                  .select(*group, F.col("dst").alias("node"), "label"))
        merged = cut(labels.withColumn("old", F.col("label"))
                      .unionByName(passed, allowMissingColumns=True)
                      .groupBy(*group, "node").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        labels = merged.drop("old")
        if merged.where("label <> old").isEmpty():
            return labels


def cycle_members(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Nodes on a directed cycle (self-loops included) with the size of
    their strongly connected set: ``(*group, node, cycle_size)``.

    Forward, every node takes the least node that leads to it as its label;
    backward, the nodes of a label that lead to the label's own node form one
    strongly connected set.  These are taken out and the rest goes on, so
    state is a row per node, never a pair of nodes.
    """
    group = list(group)
    left = cyclic_core(edges, group)
    loops = left.where("src = dst").select(*group, F.col("src").alias("node"), F.lit(True).alias("loop"))
    found = left.select(*group, F.col("src").alias("node"), F.lit(0).cast("bigint").alias("cycle_size")).limit(0)
    while not left.isEmpty():
        labels = _least_ancestors(left, group)
        same = cut(left.join(labels.withColumnRenamed("node", "src"), [*group, "src"])
                    .join(labels.withColumnRenamed("node", "dst"), [*group, "dst", "label"])
                    .select(*group, "src", "dst"))
        members = frontier = cut(labels.where("node = label"))
        while not frontier.isEmpty():
            back = (same.join(frontier.withColumnRenamed("node", "dst"), [*group, "dst"])
                    .select(*group, F.col("src").alias("node"), "label").distinct())
            frontier = cut(back.join(members, [*group, "node"], "left_anti"))
            members = cut(members.unionByName(frontier))
        sizes = members.groupBy(*group, "label").agg(F.count(F.lit(1)).alias("cycle_size"))
        cycles = (members.join(sizes, [*group, "label"]).join(loops, [*group, "node"], "left")
                  .where("cycle_size > 1 or loop").select(*group, "node", "cycle_size"))
        found = cut(found.unionByName(cycles))
        rest = left
        for end in ("src", "dst"):
            rest = rest.join(members.withColumnRenamed("node", end), [*group, end], "left_anti")
        left = cyclic_core(rest, group)
    return found


def distance_from_roots(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Least number of edges from any root (a node that is never a target)
    to every node: ``(*group, node, depth)``, depth null when no root
    reaches the node.  One frontier of nodes per round, not of pairs."""
    group = list(group)
    e = cut(edges.select(*group, "src", "dst").distinct())
    nodes = (e.select(*group, F.col("src").alias("node"))
             .unionByName(e.select(*group, F.col("dst").alias("node"))).distinct())
    roots = nodes.join(e.select(*group, F.col("dst").alias("node")), [*group, "node"],
                       "left_anti")
    known = cut(roots.withColumn("depth", F.lit(0)))
    frontier = known
    depth = 0
    while True:
        depth += 1
        nxt = (frontier.select(*group, F.col("node").alias("src"))
               .join(e, [*group, "src"]).select(*group, F.col("dst").alias("node")).distinct())
        new = cut(nxt.join(known, [*group, "node"], "left_anti")
                   .withColumn("depth", F.lit(depth)))
        if new.isEmpty():
            break
        known = cut(known.unionByName(new))
        frontier = new
    return nodes.join(known, [*group, "node"], "left")


def nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node that a source reaches, sources included: ``(node, hops, label)``
    with the least number of edges from any source and the smallest label
    among the sources that many edges away.  ``sources`` has (node, label)."""
    e = cut(edges.select("src", "dst").distinct())
    least = F.min("label").alias("label")
    known = cut(sources.groupBy("node").agg(least).withColumn("hops", F.lit(0)))
    frontier, hops = known, 0
    while not frontier.isEmpty():
        hops += 1
        reached = (frontier.select(F.col("node").alias("src"), "label").join(e, "src")
                   .groupBy(F.col("dst").alias("node")).agg(least))
        frontier = cut(reached.join(known, "node", "left_anti").withColumn("hops", F.lit(hops)))
        known = cut(known.unionByName(frontier))
    return known.select("node", "hops", "label")


def longest_path_levels(nodes: DataFrame, edges: DataFrame,
                        group: Sequence[str] = ()) -> DataFrame:
    """Level of every node: 0 without outgoing edges, else 1 plus the
    greatest level among its targets; null on or above a cycle.

    Rounds resolve every node whose targets all have levels; nodes never
    resolved are on a cycle or depend on one.
    """
    group = list(group)
    e = cut(edges.select(*group, "src", "dst").distinct())
    out_deg = e.groupBy(*group, F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("deg"))
    nodes = nodes.select(*group, "node").distinct()
    known = cut(nodes.join(out_deg, [*group, "node"], "left_anti")
                 .withColumn("level", F.lit(0)))
    while True:
        lv = known.select(*group, F.col("node").alias("dst"), "level")
        agg = (e.join(lv, [*group, "dst"])
               .groupBy(*group, F.col("src").alias("node"))
               .agg(F.count(F.lit(1)).alias("done"), F.max("level").alias("top")))
        ready = (agg.join(out_deg, [*group, "node"]).where(F.col("done") == F.col("deg"))
                 .select(*group, "node", (F.col("top") + 1).alias("level")))
        new = cut(ready.join(known, [*group, "node"], "left_anti"))
        if new.isEmpty():
            break
        known = cut(known.unionByName(new))
    return nodes.join(known, [*group, "node"], "left").select(
        *group, "node", F.col("level").cast("int").alias("level"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components by minimum-label propagation:
    ``(node, component, size)`` where component is the smallest node id.

    Each round every node takes the smallest label among itself and its
    neighbours, then the label of its label (a label is always a node of the
    same component, so this only shortcuts long chains); the loop stops when
    no label changes.
    """
    e = edges.select("src", "dst")
    und = cut(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
               .distinct())
    labels = cut(und.select(F.col("src").alias("node")).distinct()
                  .withColumn("label", F.col("node")))
    while True:
        pulled = (und.join(labels.select(F.col("node").alias("dst"), "label"), "dst")
                  .select(F.col("src").alias("node"), "label"))
        merged = (labels.unionByName(pulled).groupBy("node")
                  .agg(F.min("label").alias("label")))
        jumped = (merged.join(merged.select(F.col("node").alias("label"),
                                            F.col("label").alias("label2")), "label", "left")
                  .select("node", F.least("label", F.coalesce("label2", "label")).alias("label")))
        merged = cut(jumped)
        changed = (merged.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = merged
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
