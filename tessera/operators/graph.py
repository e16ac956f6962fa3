"""Property-graph operators on two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Iterative algorithms run as a driver loop of DataFrame joins and aggregations; only a
convergence figure returns to the driver each round, and the working table is
checkpointed to the shared checkpoint folder so that the plan stays flat and an
executor loss costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import RoundKeeper, cut_lineage


def vertex_ids(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Every id of the vertex table plus every edge endpoint, once."""
    return (vertices.select(F.col(id_col).alias("id"))
            .union(edges.select(F.col("src").alias("id")))
            .union(edges.select(F.col("dst").alias("id")))
            .where(F.col("id").isNotNull()).distinct())


def degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree per endpoint in one shuffle; repeated edges count each time."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )).alias("e")).select("e.*")
    d = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree"))
    return d.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def triplets(edges: DataFrame, vertices: DataFrame, attrs: list[str]) -> DataFrame:
    """Edges with both endpoints' attributes (``src_<a>``, ``dst_<a>``); missing endpoints give NULL."""
    s = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(s, "src", "left").join(d, "dst", "left")


def _by_source(links: DataFrame) -> DataFrame:
    """The link table, cached and partitioned by ``src`` for the join of every round."""
    laid = links.repartition("src").persist()
    laid.count()  # plans built on it then know its partitioning
    return laid


def pagerank(ids: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 0.001,
             rounds_per_job: int = 4, checkpoint_every: int = 3,
             normalize: bool = False) -> DataFrame:
    """Unnormalised PageRank: r(v) = reset + (1 - reset) * sum over u->v of r(u) / outdeg(u).

    Starts every vertex at ``reset`` and iterates until no rank changes by more than
    ``tol`` in a round. Rank of vertices without out-edges is lost, as in the formula.
    Repeated edges and self-loops count as separate edges; they are collapsed into one
    edge with a multiplicity so the per-round join is as small as possible.

    Every vertex also gets a marked link to itself, so a single join of the link table
    with the current ranks yields both each vertex's inflow and its previous rank: each
    round reads the rank table once and the plan grows linearly. ``rounds_per_job``
    rounds are chained into one Spark job and the change is checked after the last of
    them (so up to ``rounds_per_job - 1`` extra rounds run, which only tightens the
    result); the tables are cached and checkpointed every ``checkpoint_every`` jobs.
    With ``normalize`` the ranks are rescaled to sum to the number of vertices.
    """
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    outdeg = links.groupBy("src").agg(F.sum("mult").alias("outdeg"))
    real = links.join(outdeg, "src").select("src", "dst", (F.col("mult") / F.col("outdeg")).alias("share"),
                                            F.lit(False).alias("own"))
    own = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("share"),
                     F.lit(True).alias("own"))
    links = _by_source(real.unionByName(own))

    def one_round(ranks: DataFrame) -> DataFrame:
        step = (links.join(ranks.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.sum(F.when(~F.col("own"), F.col("rank") * F.col("share"))).alias("inflow"),
            F.max(F.when(F.col("own"), F.col("rank"))).alias("prev")))
        return step.select(F.col("dst").alias("id"),
                           (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("inflow", F.lit(0.0))).alias("rank"), "prev")

    keeper = RoundKeeper(checkpoint_every)
    ranks = cut_lineage(ids.select("id", F.lit(reset).alias("rank")))
    while True:
        cur = ranks
        for i in range(rounds_per_job):
            cur = one_round(cur if i == 0 else cur.select("id", "rank"))
        new = keeper.start(cur)
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        keeper.keep(new)
        ranks = new.select("id", "rank")
        if change is None or change <= tol:
            links.unpersist()
            if normalize:
                total = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s"))
                ranks = ranks.join(F.broadcast(total), how="inner", on=F.lit(True)).select(
                    "id", (F.col("rank") * F.col("n") / F.col("s")).alias("rank"))
            return ranks


def shortest_paths(ids: DataFrame, edges: DataFrame, source, weight: str = "weight",
                   rounds_per_job: int = 4, checkpoint_every: int = 3) -> DataFrame:
    """Single-source weighted distances (Bellman-Ford with an active set).

    Only vertices whose distance improved in the previous round send offers; the loop
    ends when a round improves nothing. Unreachable vertices get +Infinity. Weights must
    not be negative.

    As in :func:`pagerank`, every vertex has a marked link to itself that carries its
    current distance, so a round reads the distance table once; ``rounds_per_job``
    rounds are chained into one Spark job (extra rounds after convergence change
    nothing) and the table is checkpointed every ``checkpoint_every`` jobs.
    """
    real = edges.groupBy("src", "dst").agg(F.min(weight).cast("double").alias("w")).withColumn("own", F.lit(False))
    own = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("w"), F.lit(True).alias("own"))
    links = _by_source(real.unionByName(own))

    def one_round(state: DataFrame) -> DataFrame:
        sent = (links.join(state.withColumnRenamed("id", "src"), "src")
                .where(F.col("own") | F.col("improved")))
        best = sent.groupBy("dst").agg(
            F.max(F.when(F.col("own"), F.col("distance"))).alias("current"),
            F.min(F.when(~F.col("own"), F.col("distance") + F.col("w"))).alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("current"), F.lit(False))
        return best.select(F.col("dst").alias("id"),
                           F.when(better, F.col("offer")).otherwise(F.col("current")).alias("distance"),
                           better.alias("improved"))

    keeper = RoundKeeper(checkpoint_every)
    state = cut_lineage(ids.select(
        "id", F.when(F.col("id") == F.lit(source), 0.0).otherwise(float("inf")).alias("distance"),
        (F.col("id") == F.lit(source)).alias("improved")))
    while True:
        cur = state
        for _ in range(rounds_per_job):
            cur = one_round(cur)
        new = keeper.start(cur)
        settled = new.where(F.col("improved")).isEmpty()
        keeper.keep(new)
        state = new
        if settled:
            links.unpersist()
            return state.select("id", "distance")


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Vertices of the k-core of the undirected simple graph, with their degree inside it.

    Each round drops the vertices with fewer than ``k`` neighbours among the remaining
    edges, and the edges that touch them, until a round drops nothing.
    """
    links = cut_lineage(edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    while True:
        deg = (links.select(F.explode(F.array("a", "b")).alias("id"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("core_degree")))
        weak = deg.where(F.col("core_degree") < k).select("id")
        if weak.isEmpty():
            return deg
        links = cut_lineage(
            links.join(weak.withColumnRenamed("id", "a"), "a", "left_anti")
            .join(weak.withColumnRenamed("id", "b"), "b", "left_anti").select("a", "b"))


def neighbour_links(edges: DataFrame) -> DataFrame:
    """The undirected simple graph: each pair of linked vertices once, as ``a`` < ``b``."""
    return edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def triangle_counts(links: DataFrame) -> DataFrame:
    """(``id``, ``n_neighbours``, ``n_triangles``) for each vertex of an undirected simple graph.

    Each link is held by the end with fewer neighbours. Of all triangles, one vertex then holds two
    links, and no vertex holds more than about the root of twice the number of links, so that one
    with very many neighbours doesn't form all their pairs. Write ``links`` to a table first.
    """
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    end = lambda name: degree.select(F.col("id").alias(name), F.struct("n", "id").alias(f"{name}_place"))
    placed = links.join(end("a"), "a").join(end("b"), "b")
    first = F.col("a_place") < F.col("b_place")
    held = placed.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("holder"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("other"))
    pairs = (held.join(held.withColumnRenamed("other", "another"), "holder").where("other < another")
             .join(links.toDF("other", "another"), ["other", "another"]))
    triangles = (pairs.select(F.explode(F.array("holder", "other", "another")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles")))
    return degree.join(triangles, "id", "left").select("id", F.col("n").alias("n_neighbours"), F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
