"""Iterative graph algorithms on the co-star graph, as DataFrame loops.

Two actors are linked when they appear in one film.  Connected components
and hop distances do not need the actor-to-actor edges: they are computed on
the bipartite actor-film graph (membership rows), where a co-star hop is two
bipartite steps.  That keeps each round linear in the membership rows; no
film's cast is expanded into pairs.  PageRank works from per-film sums too,
corrected by the pairs of actors who share two or more films.

Each round's result is checkpointed to the session's checkpoint folder
(``spark.checkpoint.dir``), which cuts the lineage: the plan of round k does
not contain the k rounds before it, and a lost executor costs one round,
not the whole loop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.operators.similarity import overlap_pairs
from reelcount.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bipartite_components(memberships: DataFrame, vertex: str, group: str) -> DataFrame:
    """Connected components of vertices linked through shared groups.

    ``memberships`` holds ``(vertex, group)`` rows.  Returns ``(vertex,
    component_id)`` with the smallest vertex id of each component.  Labels
    spread by alternating minimums vertex -> group -> vertex until no label
    changes; the number of rounds is the graph's diameter.
    """
    m = _cut(memberships.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct())
    labels = _cut(m.select("v").distinct().withColumn("label", F.col("v")))
    while True:
        group_min = m.join(labels, "v").groupBy("g").agg(F.min("label").alias("gl"))
        offered = m.join(group_min, "g").groupBy("v").agg(F.min("gl").alias("offer"))
        updated = _cut(labels.join(offered, "v", "left").select(
            "v", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.col("offer") < F.col("label")).alias("_changed")))
        labels = updated.select("v", "label")
        if updated.where(F.col("_changed")).limit(1).count() == 0:
            break
    return labels.select(F.col("v").alias(vertex), F.col("label").alias("component_id"))


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of direct links: rows ``(vertex, component_id)``.

    Alternating star contraction: every vertex points its neighbours at the
    smallest vertex it knows, first those larger than itself, then all.  The
    number of rounds grows with the logarithm of the longest chain, where
    spreading labels would take as many rounds as the chain has links.  Only
    vertices that have a link to another appear.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = _cut(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("_least"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.least("u", "_least").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("_least"))
        pointed = larger.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("_least").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("_least").alias("v")))).alias("_e"))
        edges = _cut(pointed.select("_e.*").where("u != v").distinct())
        before, now = now, state(edges)
    roots = edges.select(F.col("v").alias("vertex")).distinct()
    return (edges.select(F.col("u").alias("vertex"), F.col("v").alias("component_id"))
            .unionByName(roots.withColumn("component_id", F.col("vertex"))))


def bipartite_hops(memberships: DataFrame, vertex: str, group: str, source) -> DataFrame:
    """Fewest co-member hops from ``source`` to every reachable vertex.

    Breadth-first search over the bipartite graph, one frontier per round;
    visited vertices and groups are removed with anti joins.  Returns
    ``(vertex, hops)`` including the source at 0.
    """
    m = _cut(memberships.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct())
    spark = m.sparkSession
    start = m.select("v").where(F.col("v") == F.lit(source)).distinct()
    reached = _cut(start.withColumn("hops", F.lit(0)))
    frontier = start
    seen_groups = _cut(spark.createDataFrame([], m.select("g").schema))
    for k in count(1):
        groups = (m.join(frontier, "v", "left_semi").select("g").distinct()
                  .join(seen_groups, "g", "left_anti"))
        groups = _cut(groups)
        nxt = _cut(m.join(groups, "g", "left_semi").select("v").distinct()
                   .join(reached.select("v"), "v", "left_anti"))
        if nxt.limit(1).count() == 0:
            break
        seen_groups = _cut(seen_groups.unionByName(groups))
        reached = _cut(reached.unionByName(nxt.withColumn("hops", F.lit(k))))
        frontier = nxt
    return reached.select(F.col("v").alias(vertex), F.col("hops").cast("int"))


def co_member_pagerank(memberships: DataFrame, vertex: str, group: str,
                       damping: float = 0.85, tol: float = 1e-7) -> DataFrame:
    """PageRank of the graph linking vertices that share a group, without its edges.

    The neighbours of ``v`` are the other members of its groups, each
    counted once however many groups they share.  With ``x(u) = rank(u) /
    deg(u)`` and ``S_g`` the sum of ``x`` over a group's members,

        Σ over neighbours u of x(u) = Σ over v's groups g of (S_g - x(v))
                                      - Σ over u sharing s ≥ 2 groups of (s - 1) x(u),

    and ``deg(v)`` follows the same way from group sizes.  So each round is
    two aggregations over the membership rows plus one over the pairs that
    share two or more groups (found by the exact overlap join); the pairs
    within a group are never listed, however large the group.  Vertices
    with no neighbour spread their rank evenly.  Rounds go on until no rank
    changes by more than ``tol`` of itself.  Returns ``(vertex, rank)``, no rows
    for no memberships.
    """
    m = _cut(memberships.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct())
    sizes = m.groupBy("g").agg(F.count(F.lit(1)).alias("_c"))
    multi = overlap_pairs(m, "v", "g", min_overlap=2)
    twice = _cut(multi.select(F.col("a").alias("v"), F.col("b").alias("u"),
                              (F.col("common") - 1).alias("_extra"))
                 .unionByName(multi.select(F.col("b").alias("v"), F.col("a").alias("u"),
                                           (F.col("common") - 1).alias("_extra"))))
    raw = (m.join(sizes, "g").groupBy("v")
           .agg((F.sum("_c") - F.count(F.lit(1))).alias("_raw"),
                F.count(F.lit(1)).alias("_groups")))
    extra = twice.groupBy("v").agg(F.sum("_extra").alias("_dup"))
    vertices = _cut(raw.join(extra, "v", "left").select(
        "v", "_groups", (F.col("_raw") - F.coalesce("_dup", F.lit(0))).alias("deg")))
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("v").alias(vertex), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    ranks = _cut(vertices.select("v", "deg", "_groups", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("deg") == 0).select(
        F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        x = ranks.select("v", F.when(F.col("deg") > 0, F.col("rank") / F.col("deg"))
                         .otherwise(F.lit(0.0)).alias("x"))
        group_sums = m.join(x, "v").groupBy("g").agg(F.sum("x").alias("_s"))
        via_groups = m.join(group_sums, "g").groupBy("v").agg(F.sum("_s").alias("_in"))
        repeated = (twice.join(x.withColumnRenamed("v", "u"), "u")
                    .groupBy("v").agg(F.sum(F.col("_extra") * F.col("x")).alias("_rep")))
        incoming = (F.coalesce("_in", F.lit(0.0)) - F.col("_groups") * F.col("x")
                    - F.coalesce("_rep", F.lit(0.0)))
        new = _cut(ranks.join(x, "v").join(via_groups, "v", "left").join(repeated, "v", "left")
                   .select("v", "deg", "_groups",
                           (F.lit(base) + F.lit(damping) * (incoming + F.lit(dangling) / n))
                           .alias("rank"), F.col("rank").alias("_old")))
        # One pass gives both the convergence test and the next round's dangling mass.
        delta, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0))).first()
        ranks = new.drop("_old")
        if delta is None or delta < tol:
            break
    return ranks.select(F.col("v").alias(vertex), "rank")
