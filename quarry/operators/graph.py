"""Graph operators over two DataFrames: ``vertices(id)`` and ``edges(src, dst)``.

Iterative jobs run a driver loop of joins and aggregates; only scalars
(a change count, a norm) come back to the driver.  Lineage is cut with
``checkpoint()`` every few rounds, into the session's checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

CHECKPOINT_EVERY = 5


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, each ordered pair once, no self loops."""
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def simple_pairs(edges: DataFrame) -> DataFrame:
    """One row (a, b) with a < b per unordered adjacent pair."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    out_d = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    nb = undirected(edges).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    v = vertices.select("id").join(out_d, "id", "left").join(in_d, "id", "left").join(nb, "id", "left")
    return v.select("id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                            for c in ("out_degree", "in_degree", "degree")])


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Weak components labelled by their smallest vertex id.

    Alternates two rewrites of the edge set until it is a set of stars: each
    vertex hands its larger neighbours, then its smaller ones, to the smallest
    vertex it knows.  The rounds grow with the logarithm of the longest path."""
    stars = component_stars(edges, max_rounds)
    labels = vertices.select("id").join(stars, "id", "left").select(
        "id", F.coalesce("root", F.col("id")).alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")


def component_stars(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, root)`` of every vertex that is not the smallest of its component."""
    e = cut_lineage(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    for _ in range(max_rounds):
        both = e.union(e.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        e = cut_lineage(small.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(least.select("a", F.col("m").alias("b"))).distinct())
        # Done when every vertex either has one edge to its root or is a root itself.
        ends = e.select("a", F.lit(1).alias("up"), F.lit(0).alias("root")).union(e.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("root").alias("root")).where("up + root > 1").isEmpty():
            return e.select(F.col("a").alias("id"), F.col("b").alias("root"))
    raise RuntimeError(f"components did not converge within {max_rounds} rounds")


def bfs_distances(vertices: DataFrame, edges: DataFrame, source, max_rounds: int = 10_000) -> DataFrame:
    """Least number of directed edges from ``source`` to every reachable vertex."""
    spark = vertices.sparkSession
    e = cut_lineage(edges.select("src", "dst").distinct())
    dist = cut_lineage(vertices.where(F.col("id") == F.lit(source)).select("id", F.lit(0).alias("distance")))
    frontier = dist
    for r in range(1, max_rounds + 1):
        nxt = frontier.join(e, frontier.id == e.src).select(F.col("dst").alias("id")).distinct()
        nxt = cut_lineage(nxt.join(dist, "id", "left_anti").select("id", F.lit(r).alias("distance")))
        if nxt.count() == 0:
            return dist
        dist = cut_lineage(dist.unionByName(nxt))
        frontier = nxt
    raise RuntimeError("distance search did not finish")


class _Rounds:
    """Materializes the state of an iterative job once per round: persisted
    in memory, and checkpointed (lineage cut) every few rounds.  The
    previous round's state is released."""

    def __init__(self):
        self._held = []

    def keep(self, df: DataFrame, round_no: int) -> DataFrame:
        if round_no % CHECKPOINT_EVERY == 0:
            out = cut_lineage(df)
        else:
            out = df.persist()
            out.count()
        for old in self._held:
            old.unpersist()
        self._held = [out]
        return out

    def release(self):
        for old in self._held:
            old.unpersist()
        self._held = []


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_rounds: int = 1000) -> DataFrame:
    """Power iteration with dangling mass spread evenly; ranks sum to 1.

    Every round is one join and one aggregate; a single action per round
    returns the dangling mass and the largest relative change."""
    e = edges.select("src", "dst").distinct()
    outd = e.groupBy("src").agg(F.count(F.lit(1)).alias("od"))
    we = cut_lineage(e.join(outd, "src").select("src", "dst", (1.0 / F.col("od")).alias("w")))
    n = vertices.count()
    state = vertices.join(outd.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left") \
        .select("id", F.coalesce("dangling", F.lit(True)).alias("dangling"), F.lit(1.0 / n).alias("rank"))
    rounds = _Rounds()
    state = rounds.keep(state, 1)
    dangling = state.where("dangling").select(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for r in range(1, max_rounds + 1):
        contrib = we.join(state.select(F.col("id").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        new = state.join(contrib, "id", "left").select(
            "id", "dangling",
            (F.lit((1 - damping) / n) + damping * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            F.col("rank").alias("old"))
        new = rounds.keep(new, r + 1)
        d, delta = new.select(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)),
                              F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()
        state = new.select("id", "dangling", "rank")
        dangling = d or 0.0
        if delta is not None and delta < tol:
            return state.select("id", "rank")
    raise RuntimeError("pagerank did not converge")


def hits(vertices: DataFrame, edges: DataFrame, tol: float = 1e-10, max_rounds: int = 5000) -> DataFrame:
    """Hub and authority scores, each normalized by its Euclidean norm per round."""
    e = cut_lineage(edges.select("src", "dst").distinct())
    v = vertices.select("id")
    rounds = _Rounds()
    state = rounds.keep(v.select("id", F.lit(1.0).alias("hub"), F.lit(0.0).alias("authority")), 1)
    for r in range(1, max_rounds + 1):
        a = e.join(state.select(F.col("id").alias("src"), "hub"), "src").groupBy(F.col("dst").alias("id")) \
             .agg(F.sum("hub").alias("a"))
        a = state.join(a, "id", "left").select("id", "hub", "authority", F.coalesce("a", F.lit(0.0)).alias("a"))
        a = rounds.keep(a, 2 * r)
        an = a.select(F.sqrt(F.sum(F.col("a") * F.col("a")))).first()[0] or 0.0
        a = a.select("id", F.col("hub").alias("old_hub"), F.col("authority").alias("old_auth"),
                     (F.col("a") / an if an > 0 else F.lit(0.0)).alias("authority"))
        h = e.join(a.select(F.col("id").alias("dst"), "authority"), "dst").groupBy(F.col("src").alias("id")) \
             .agg(F.sum("authority").alias("h"))
        h = a.join(h, "id", "left").select("id", "old_hub", "old_auth", "authority",
                                           F.coalesce("h", F.lit(0.0)).alias("h"))
        h = rounds.keep(h, 2 * r + 1)
        hn, hsq_delta = h.select(F.sqrt(F.sum(F.col("h") * F.col("h"))), F.lit(0.0)).first()
        hn = hn or 0.0
        nxt = h.select("id", (F.col("h") / hn if hn > 0 else F.lit(0.0)).alias("hub"), "authority",
                       "old_hub", "old_auth")
        delta = nxt.select(F.max(F.greatest(F.abs(F.col("hub") - F.col("old_hub")),
                                            F.abs(F.col("authority") - F.col("old_auth"))))).first()[0]
        state = nxt.select("id", "hub", "authority")
        if r > 1 and delta is not None and delta < tol:
            return state
    raise RuntimeError("hits did not converge")


def label_propagation(vertices: DataFrame, edges: DataFrame, max_rounds: int = 30) -> DataFrame:
    """Synchronous label propagation on the undirected graph; ties to the greatest label."""
    und = cut_lineage(undirected(edges))
    labels = cut_lineage(vertices.select("id", F.col("id").alias("label")))
    keeper = _Rounds()
    rounds = 0
    for r in range(1, max_rounds + 1):
        rounds = r
        # Labels are as many as vertices, so they are merged, not sent to every task through the driver.
        votes = und.join(labels.hint("merge"), und.src == labels.id).groupBy(F.col("dst").alias("id"), "label").agg(
            F.count(F.lit(1)).alias("n"))
        best = votes.groupBy("id").agg(F.max_by("label", F.struct("n", "label")).alias("nl"))
        new = labels.join(best.hint("merge"), "id", "left").select(
            "id", F.coalesce("nl", F.col("label")).alias("label"),
            (F.col("nl").isNotNull() & (F.col("nl") != F.col("label"))).alias("_ch"))
        new = keeper.keep(new, r)
        changed = new.where("_ch").count()
        labels = new.select("id", "label")
        if changed == 0:
            break
    return labels.withColumn("rounds", F.lit(rounds))


def _oriented(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orient every undirected edge from lower to higher (degree, id)."""
    und = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    deg = und.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    e = pairs.join(deg.select(F.col("id").alias("a"), F.col("d").alias("da")), "a") \
             .join(deg.select(F.col("id").alias("b"), F.col("d").alias("db")), "b")
    lo_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    o = e.select(F.when(lo_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                 F.when(lo_first, F.col("b")).otherwise(F.col("a")).alias("v"))
    return o, deg


def triangles(pairs: DataFrame) -> DataFrame:
    """Every triangle (a < b < c) by degree-ordered wedges closed by an edge."""
    o, _ = _oriented(pairs)
    o = cut_lineage(o)
    w = o.alias("x").join(o.alias("y"), F.col("x.u") == F.col("y.u")).where(F.col("x.v") < F.col("y.v")) \
         .select(F.col("x.u").alias("p"), F.col("x.v").alias("q"), F.col("y.v").alias("r"))
    closed = w.join(pairs, (F.least("q", "r") == pairs.a) & (F.greatest("q", "r") == pairs.b))
    arr = F.array_sort(F.array("p", "q", "r"))
    return closed.select(arr[0].alias("a"), arr[1].alias("b"), arr[2].alias("c"))


#: Open shapes of three vertices by what their middle vertex has: outgoing (o), incoming (i) and mutual (m) edges.
OPEN_TRIADS = {"oo": "021D", "ii": "021U", "io": "021C", "im": "111D", "mo": "111U", "mm": "201"}
#: One-way and mutual pairs of each shape with two or three linked pairs.
LINKED_PAIRS = {"021D": (2, 0), "021U": (2, 0), "021C": (2, 0), "111D": (1, 1), "111U": (1, 1), "201": (0, 2), "030T": (3, 0),
                "030C": (3, 0), "120D": (2, 1), "120U": (2, 1), "120C": (2, 1), "210": (1, 2), "300": (0, 3)}


def _triangle_shape(ab: str, ac: str, bc: str) -> tuple[str, list[str]]:
    """The name of a triangle and, for each corner, its two edges; ``o`` means first to second vertex."""
    turned = {"o": "i", "i": "o", "m": "m"}
    corners = ["".join(sorted(x)).replace("om", "mo") for x in (ab + ac, turned[ab] + bc, turned[ac] + turned[bc])]
    mutual = (ab + ac + bc).count("m")
    if mutual > 1:
        return {2: "210", 3: "300"}[mutual], corners
    if mutual:
        return {"oo": "120D", "ii": "120U", "io": "120C"}[next(c for c in corners if "m" not in c)], corners
    return "030C" if corners == ["io"] * 3 else "030T", corners


def triad_census(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """How many sets of three vertices form each of the 16 directed shapes.

    Only triangles are listed.  Open shapes are counted from the degrees of their middle
    vertices, less what triangles contribute; shapes with one linked pair or none follow
    from the number of vertices.  ``edges`` holds each ``src, dst`` once and no loops."""
    forth = F.when(F.col("src") < F.col("dst"), 1).otherwise(2)
    pairs = edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.sum(forth).alias("ways"))
    kind = F.element_at(F.array(*map(F.lit, "oim")), F.col("ways").cast("int"))
    pairs = cut_lineage(pairs.select("a", "b", kind.alias("kind")))
    ends = pairs.select(F.col("a").alias("id"), "kind").unionByName(
        pairs.select(F.col("b").alias("id"), F.translate("kind", "oi", "io").alias("kind")))
    o, i, m = (F.count_if(F.col("kind") == k).alias(k) for k in "oim")
    two = lambda c: F.sum(F.expr(f"{c} * ({c} - 1) div 2"))
    middle = ends.groupBy("id").agg(o, i, m).agg(
        two("o").alias("oo"), two("i").alias("ii"), two("m").alias("mm"), F.sum(F.expr("i * o")).alias("io"),
        F.sum(F.expr("i * m")).alias("im"), F.sum(F.expr("m * o")).alias("mo")).first().asDict()
    counts = {name: middle[edges_] or 0 for edges_, name in OPEN_TRIADS.items()} | dict.fromkeys(
        ("030T", "030C", "120D", "120U", "120C", "210", "300"), 0)
    side = lambda x, y, name: pairs.select(F.col("a").alias(x), F.col("b").alias(y), F.col("kind").alias(name))
    closed = triangles(pairs.select("a", "b")).join(side("a", "b", "ab"), ["a", "b"]).join(side("a", "c", "ac"), ["a", "c"]) \
        .join(side("b", "c", "bc"), ["b", "c"])
    for ab, ac, bc, n in closed.groupBy("ab", "ac", "bc").count().collect():
        name, corners = _triangle_shape(ab, ac, bc)
        counts[name] += n
        for corner in corners:
            counts[OPEN_TRIADS[corner]] -= n
    v = vertices.count()
    linked = {k: n for k, n in pairs.groupBy((F.col("kind") == "m").alias("mutual")).count().collect()}
    for name, mutual in (("012", False), ("102", True)):
        counts[name] = linked.get(mutual, 0) * max(0, v - 2) - sum(counts[t] * LINKED_PAIRS[t][mutual] for t in LINKED_PAIRS)
    counts["003"] = v * (v - 1) * (v - 2) // 6 - sum(counts.values())
    return vertices.sparkSession.createDataFrame(sorted(counts.items()), "triad string, n long")


def neighbourhood_similarity(pairs: DataFrame, min_shared: int = 2, min_jaccard: float = 0.3) -> DataFrame:
    """Vertex pairs with at least ``min_shared`` common neighbours and Jaccard
    at least ``min_jaccard``, found by exact prefix filtering.

    Each neighbour list is ordered rarest neighbour first (by degree, then
    id).  Two lists that qualify share at least s = max(min_shared, ceil(t*|N|))
    entries, hence one within their first |N| - s + 1, so only those prefix
    entries propose candidates, and only lists of similar length do; high-degree
    hubs sort last and rarely enter a prefix.
    Every candidate is then scored exactly."""
    und = pairs.select(F.col("a").alias("v"), F.col("b").alias("w")).unionByName(
        pairs.select(F.col("b").alias("v"), F.col("a").alias("w")))
    deg = und.groupBy(F.col("v").alias("w")).agg(F.count(F.lit(1)).alias("dw"))
    nd = und.join(deg, "w")
    vdeg = deg.select(F.col("w").alias("v"), F.col("dw").alias("dv"))
    from quarry.operators.sequence import position_in_key
    # Positions in each neighbour list come from a range-partitioned scan,
    # so a hub's list is not sorted by one task.
    nd = position_in_key(nd.join(vdeg, "v"), ["v"], [F.col("dw"), F.col("w")], out="pos0")
    nd = nd.withColumn("pos", F.col("pos0") + 1)
    least = F.greatest(F.lit(min_shared), F.ceil(F.col("dv") * min_jaccard - 1e-9))
    pref = nd.where(F.col("pos") <= F.col("dv") - least + 1).select("v", "w", "dv")
    alike = F.least("x.dv", "y.dv") >= F.greatest("x.dv", "y.dv") * min_jaccard - 1e-9
    cand = pref.alias("x").join(pref.alias("y"), F.col("x.w") == F.col("y.w")) \
               .where((F.col("x.v") < F.col("y.v")) & alike).select(F.col("x.v").alias("a"), F.col("y.v").alias("b")).distinct()
    shared = (cand.join(und.select(F.col("v").alias("a"), "w"), "a")
                  .join(und.select(F.col("v").alias("b"), "w"), ["b", "w"])
                  .join(deg, "w")
                  .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"),
                                         F.sum(1.0 / F.log(F.col("dw"))).alias("adamic_adar")))
    s = shared.join(vdeg.select(F.col("v").alias("a"), F.col("dv").alias("da")), "a") \
              .join(vdeg.select(F.col("v").alias("b"), F.col("dv").alias("db")), "b")
    jac = F.col("shared") / (F.col("da") + F.col("db") - F.col("shared"))
    return s.select("a", "b", F.col("shared").cast("long"), jac.alias("jaccard"), "adamic_adar") \
            .where((F.col("shared") >= min_shared) & (F.col("jaccard") >= min_jaccard))
