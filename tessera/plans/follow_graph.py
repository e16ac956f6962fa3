"""Jobs over the member follow graph: vertex views, degrees, subgraphs, neighbours,
PageRank, shortest paths and k-cores.

Vertices are ``members(member_id, name, age)``; edges are ``follows(src, dst, weight)``,
a directed multigraph with self-loops. A few members draw about a tenth of all
edges, so per-vertex aggregates are pre-aggregated before their shuffle and joins on
the hot endpoints rely on adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.overlap import most_shared
from tessera.operators.ranking import top_n_per_group
from tessera.sources.tables import read_table
from tessera.workspace import materialize, run_dir


def _members(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "members")


def _follows(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "follows")


def _vertices(spark, data_dir) -> DataFrame:
    return _members(spark, data_dir).withColumnRenamed("member_id", "id")


# ---------------------------------------------------------------- vertex and edge views

def graph_vertices_completed(spark: SparkSession, data_dir: str, default_name: str = "unknown") -> DataFrame:
    """All vertex ids; endpoints without a members row get ``default_name`` and no age."""
    m = _members(spark, data_dir).withColumn("_member", F.lit(True))
    ids = graph.vertex_ids(m, _follows(spark, data_dir), "member_id")
    j = ids.join(m.withColumnRenamed("member_id", "id"), "id", "left")
    is_member = F.col("_member").isNotNull()
    return j.select(
        F.col("id").alias("member_id"),
        F.when(is_member, F.col("name")).otherwise(F.lit(default_name)).alias("name"),
        F.when(is_member, F.col("age")).alias("age"),
        is_member.alias("is_member"),
    )


GRAPH_VERTICES_COMPLETED_SQL = """
WITH ids AS (SELECT member_id AS id FROM members UNION SELECT src FROM follows UNION SELECT dst FROM follows)
SELECT ids.id AS member_id, CASE WHEN m.member_id IS NULL THEN 'unknown' ELSE m.name END AS name, m.age,
       m.member_id IS NOT NULL AS is_member
FROM ids LEFT JOIN members m ON m.member_id = ids.id
"""


def older_members(spark: SparkSession, data_dir: str, age: int = 30) -> DataFrame:
    return _members(spark, data_dir).where(F.col("age") > age).select("member_id", "name", "age")


OLDER_MEMBERS_SQL = "SELECT member_id, name, age FROM members WHERE age > 30"


def shifted_member_ages(spark: SparkSession, data_dir: str, shift: int = 10) -> DataFrame:
    return _members(spark, data_dir).select("member_id", "name", (F.col("age") + shift).cast("int").alias("age"))


SHIFTED_MEMBER_AGES_SQL = "SELECT member_id, name, CAST(age + 10 AS INTEGER) AS age FROM members"


def doubled_follow_weights(spark: SparkSession, data_dir: str, factor: int = 2) -> DataFrame:
    return _follows(spark, data_dir).select("src", "dst", (F.col("weight") * factor).cast("int").alias("weight"))


DOUBLED_FOLLOW_WEIGHTS_SQL = "SELECT src, dst, CAST(2 * weight AS INTEGER) AS weight FROM follows"


def heavy_follow_triplets(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    e = _follows(spark, data_dir).where(F.col("weight") > min_weight)
    t = graph.triplets(e, _vertices(spark, data_dir).select("id", "name"), ["name"])
    return t.select("src", "dst", "weight", "src_name", "dst_name")


HEAVY_FOLLOW_TRIPLETS_SQL = """
SELECT f.src, f.dst, f.weight, a.name AS src_name, b.name AS dst_name
FROM follows f LEFT JOIN members a ON a.member_id = f.src LEFT JOIN members b ON b.member_id = f.dst
WHERE f.weight > 5
"""


def sample_triplets(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` edges with both endpoints' names: a quick look at the graph."""
    e = _follows(spark, data_dir).limit(n)
    t = graph.triplets(e, _vertices(spark, data_dir).select("id", "name"), ["name"])
    return t.select("src", "dst", "weight", "src_name", "dst_name")


# ---------------------------------------------------------------- degrees

def member_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    d = graph.degrees(_follows(spark, data_dir)).withColumnRenamed("id", "member_id")
    j = _members(spark, data_dir).select("member_id").join(d, "member_id", "left")
    return j.select(
        "member_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("in_degree", "out_degree", "degree")],
    )


MEMBER_DEGREES_SQL = """
WITH o AS (SELECT src AS id, COUNT(*) AS n FROM follows GROUP BY src),
     i AS (SELECT dst AS id, COUNT(*) AS n FROM follows GROUP BY dst)
SELECT m.member_id, COALESCE(i.n, 0) AS in_degree, COALESCE(o.n, 0) AS out_degree,
       COALESCE(i.n, 0) + COALESCE(o.n, 0) AS degree
FROM members m LEFT JOIN i ON i.id = m.member_id LEFT JOIN o ON o.id = m.member_id
"""


def max_degree_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex of highest in-, out- and total degree (ties to the lowest id)."""
    d = graph.degrees(_follows(spark, data_dir))
    best = d.agg(*[
        F.min(F.struct((-F.col(c)).alias("neg"), F.col("id").alias("id"))).alias(k)
        for k, c in (("in", "in_degree"), ("out", "out_degree"), ("total", "degree"))
    ])
    return best.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(f"{k}.id").alias("member_id"), (-F.col(f"{k}.neg")).alias("degree"))
        for k in ("in", "out", "total")
    ])).alias("x")).select("x.kind", "x.member_id", F.col("x.degree").cast("long").alias("degree"))


MAX_DEGREE_MEMBERS_SQL = """
WITH e AS (SELECT src AS id, 0 AS i, 1 AS o FROM follows UNION ALL SELECT dst, 1, 0 FROM follows),
d AS (SELECT id, SUM(i) AS ind, SUM(o) AS outd, COUNT(*) AS tot FROM e GROUP BY id)
SELECT 'in' AS kind, arg_min(id, (-ind, id)) AS member_id, MAX(ind)::BIGINT AS degree FROM d
UNION ALL SELECT 'out', arg_min(id, (-outd, id)), MAX(outd)::BIGINT FROM d
UNION ALL SELECT 'total', arg_min(id, (-tot, id)), MAX(tot)::BIGINT FROM d
"""


def balanced_members(spark: SparkSession, data_dir: str) -> DataFrame:
    d = member_degrees(spark, data_dir).where(F.col("in_degree") == F.col("out_degree"))
    return d.join(_members(spark, data_dir).select("member_id", "name"), "member_id").select(
        "member_id", "name", F.col("in_degree").alias("degree"))


BALANCED_MEMBERS_SQL = """
WITH o AS (SELECT src AS id, COUNT(*) AS n FROM follows GROUP BY src),
     i AS (SELECT dst AS id, COUNT(*) AS n FROM follows GROUP BY dst)
SELECT m.member_id, m.name, COALESCE(i.n, 0) AS degree
FROM members m LEFT JOIN i ON i.id = m.member_id LEFT JOIN o ON o.id = m.member_id
WHERE COALESCE(i.n, 0) = COALESCE(o.n, 0)
"""


# ---------------------------------------------------------------- subgraphs and neighbours

def adult_graph(spark: SparkSession, data_dir: str, min_age: int = 30) -> tuple[DataFrame, DataFrame]:
    """The members aged ``min_age`` or more, and the edges between them."""
    keep = _members(spark, data_dir).where(F.col("age") >= min_age).select("member_id", "name", "age")
    ids = keep.select("member_id")
    e = (_follows(spark, data_dir)
         .join(ids.withColumnRenamed("member_id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("member_id", "dst"), "dst", "left_semi"))
    return keep, e.select("src", "dst", "weight")


def adult_subgraph(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """The edges of :func:`adult_graph`."""
    return adult_graph(spark, data_dir, min_age)[1]


ADULT_SUBGRAPH_SQL = """
SELECT src, dst, weight FROM follows
WHERE src IN (SELECT member_id FROM members WHERE age >= 30) AND dst IN (SELECT member_id FROM members WHERE age >= 30)
"""


def oldest_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each member, the oldest follower (ties to the lowest id).

    Followers are joined to their age, then the arg-max is a plain aggregate on the
    followed id, combined map-side, so a heavily followed member costs one partial
    row per task.
    """
    m = _members(spark, data_dir)
    ages = m.where(F.col("age").isNotNull()).select(F.col("member_id").alias("src"), F.col("age").alias("a"))
    best = (_follows(spark, data_dir).select("src", "dst").join(ages, "src")
            .groupBy("dst").agg(F.min(F.struct((-F.col("a")).alias("neg_age"), F.col("src").alias("id"))).alias("b"))
            .select(F.col("dst").alias("member_id"), F.col("b.id").alias("follower_id")))
    f = m.select(F.col("member_id").alias("follower_id"), F.col("name").alias("follower_name"),
                 F.col("age").alias("follower_age"))
    return (m.select("member_id", "name").join(best, "member_id", "left").join(f, "follower_id", "left")
            .select("member_id", "name", "follower_id", "follower_name", "follower_age"))


OLDEST_FOLLOWER_SQL = """
WITH b AS (
  SELECT f.dst, arg_min(f.src, (-m.age, f.src)) AS follower_id FROM follows f
  JOIN members m ON m.member_id = f.src WHERE m.age IS NOT NULL GROUP BY f.dst)
SELECT m.member_id, m.name, b.follower_id, x.name AS follower_name, x.age AS follower_age
FROM members m LEFT JOIN b ON b.dst = m.member_id LEFT JOIN members x ON x.member_id = b.follower_id
"""


def grandparent_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(a, c) with a -> b -> c for some b, and the number of distinct middles b.

    Edges are de-duplicated before the self-join so the join emits each
    (a, b, c) once and the count needs no distinct.
    """
    e = _follows(spark, data_dir).select("src", "dst").distinct()
    second = e.select(F.col("src").alias("mid"), F.col("dst").alias("dst2"))
    return (e.join(second, e["dst"] == second["mid"]).groupBy("src", "dst2")
            .agg(F.count(F.lit(1)).alias("n_via")))


GRANDPARENT_FOLLOWS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows)
SELECT a.src, b.dst AS dst2, COUNT(*) AS n_via FROM e a JOIN e b ON a.dst = b.src GROUP BY 1, 2
"""


def follow_suggestions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` people whom a member doesn't follow yet, but most of those they follow do.

    Self-loops, repeated edges and weights don't matter; equal counts go by the lower id.
    """
    e = materialize(_follows(spark, data_dir).select("src", "dst").where("src != dst").distinct(), run_dir(spark, "follow-pairs"))
    follows = e.join(e.groupBy("src").agg(F.count(F.lit(1)).alias("size")), "src")
    # Of the best n + size, no more than size are followed already.
    askers = follows.select(F.col("dst").alias("via"), F.col("src").alias("id"), "size", (F.col("size") + n).alias("keep"))
    reached = most_shared(askers, e.select(F.col("src").alias("via"), F.col("dst").alias("item"), F.lit(0).alias("item_size")), lambda shared, size, other: shared)
    new = (reached.select(F.col("id").alias("member_id"), F.col("item").alias("suggested_id"), F.col("shared").alias("n_via"))
           .join(e.toDF("member_id", "suggested_id"), ["member_id", "suggested_id"], "left_anti"))
    ranked = top_n_per_group(new, ["member_id"], [F.col("n_via").desc(), F.col("suggested_id").asc()], n)
    return ranked.select("member_id", "suggested_id", "rank", "n_via")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
r AS (SELECT a.src, b.dst, COUNT(*) AS n_via FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2)
SELECT src AS member_id, dst AS suggested_id, row_number() OVER (PARTITION BY src ORDER BY n_via DESC, dst) AS rank, n_via
FROM r ANTI JOIN e USING (src, dst) QUALIFY rank <= 10
"""


def follow_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the pairs of people linked to a member are linked to each other.

    Links count in either direction and once. Members with one neighbour have no such pair, and
    a null ``clustering``.
    """
    links = materialize(graph.neighbour_links(_follows(spark, data_dir)), run_dir(spark, "neighbour-links"))
    n = F.col("n_neighbours")
    return graph.triangle_counts(links).select(
        F.col("id").alias("member_id"), "n_neighbours", "n_triangles", F.when(n > 1, 2 * F.col("n_triangles") / (n * (n - 1))).alias("clustering"))


FOLLOW_CLUSTERING_SQL = """
WITH e AS (SELECT src AS a, dst AS b FROM follows WHERE src <> dst UNION SELECT dst, src FROM follows WHERE src <> dst),
d AS (SELECT a, COUNT(*) AS n FROM e GROUP BY a),
t AS (SELECT x.a, COUNT(*) AS n FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT d.a AS member_id, d.n AS n_neighbours, COALESCE(t.n, 0) AS n_triangles,
       CASE WHEN d.n > 1 THEN 2.0 * COALESCE(t.n, 0) / (d.n * (d.n - 1)) END AS clustering
FROM d LEFT JOIN t USING (a)
"""


# ---------------------------------------------------------------- iterative jobs

def pagerank_scores(spark: SparkSession, data_dir: str, reset: float = 0.15, tol: float = 0.001) -> DataFrame:
    f = _follows(spark, data_dir)
    ids = graph.vertex_ids(_members(spark, data_dir), f, "member_id")
    return graph.pagerank(ids, f, reset, tol).select(F.col("id").alias("member_id"), F.col("rank").alias("pagerank"))


def pagerank_top_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    pr = pagerank_scores(spark, data_dir)
    top = pr.orderBy(F.col("pagerank").desc(), F.col("member_id").asc()).limit(k)
    named = top.join(_members(spark, data_dir).select("member_id", "name"), "member_id", "left")
    # At most k rows reach this window, so ordering them in one partition is cheap.
    ranked = named.withColumn("pos", F.row_number().over(
        Window.orderBy(F.col("pagerank").desc(), F.col("member_id"))))
    return ranked.select(F.col("pos").cast("int").alias("pos"), "member_id", "name", "pagerank")


def default_source(follows: DataFrame):
    """The vertex with the most out-edges (repeats counted), lowest id on a tie."""
    best = (follows.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("src").alias("id"))).alias("b")).first())
    return None if best is None or best[0] is None else best[0]["id"]


def shortest_path_distances(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    f = _follows(spark, data_dir)
    src = default_source(f) if source is None else source
    ids = graph.vertex_ids(_members(spark, data_dir), f, "member_id")
    return graph.shortest_paths(ids, f, src).select(F.col("id").alias("member_id"), "distance")


def k_core_members(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    core = graph.k_core(_follows(spark, data_dir), k)
    return core.select(F.col("id").alias("member_id"), F.col("core_degree").cast("long").alias("core_degree"))
