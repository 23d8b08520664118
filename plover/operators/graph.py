"""Iterative graph analytics over the citation graph: PageRank, weakly
connected components, generations of citing patents, cycles and cores.

All run as a loop of ordinary DataFrame jobs (join + aggregate per round).
Each round's vertex table is written as Parquet under a work folder and read
back for the next round, which cuts the lineage (a lost executor only costs
the current round) and lets a stopped run resume from its last finished
round.  Only one number per round (a convergence measure) reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plover.session import finished_steps, saved


class NotConverged(RuntimeError):
    """A caller's round limit was reached before the result was final."""


def _latest_round(spark: SparkSession, path: str) -> int | None:
    """Highest completely written round under ``path`` (``round=N`` folders)."""
    return max(finished_steps(spark, path, "round"), default=None)


def graph_of(edges: DataFrame, src: str = "citing", dst: str = "cited") -> tuple[DataFrame, DataFrame]:
    """Distinct directed edges (``src``, ``dst``) and the vertex ids (``id``)
    of an edge list; repeated edges collapse, self-loops stay."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    v = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
    return e, v


def _bucketed(spark: SparkSession, path: str, rows: DataFrame | None, key: str, buckets: int) -> DataFrame:
    """``rows`` written to the folder ``path`` in buckets of ``key``.  Without ``rows``,
    those written there before."""
    name = f"plover_edges_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    if rows is not None:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        rows.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name, format="parquet")
    elif not spark.catalog.tableExists(name):
        schema = spark.read.parquet(path).schema
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        clustered = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clustered} LOCATION '{path}'")
    return spark.table(name)


def stored_by_key(spark: SparkSession, path: str, edges: DataFrame | None, key: str) -> DataFrame:
    """``edges`` stored in buckets of ``key`` under ``path``, so that joins on it
    leave them where they are.  Without ``edges``, those stored there before.

    Repeated edges are stored once.  The number of buckets is that of shuffle
    partitions when they are written; one task writes each bucket.
    """
    if edges is None:
        buckets = max(finished_steps(spark, path, "buckets"))
    else:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        edges = edges.repartition(buckets, key).distinct()
    return _bucketed(spark, f"{path}/buckets={buckets}", edges, key, buckets)


def _frequent(df: DataFrame, column: str) -> list:
    """Every value found in more than a hundredth of the rows, perhaps with others;
    about a hundred at most."""
    return df.freqItems([column], 0.01).first()[0] or []


def _joined(rows: DataFrame, one_each: DataFrame, key: str, frequent: list, how: str = "inner") -> DataFrame:
    """``rows`` joined with the one row for its ``key``.  Rows with a ``frequent`` key
    stay where they are, since a shuffle would bring all of them to one task."""
    if not frequent:
        return rows.join(one_each, key, how)
    often = F.col(key).isin(frequent)
    near = rows.filter(often).join(F.broadcast(one_each.filter(often)), key, how)
    return rows.filter(~often).join(one_each, key, how).union(near)


# ------------------------------------------------------------------ pagerank


def _received(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """What every cited vertex gets from the ranks of those citing it."""
    shares = ranks.filter(F.col("out") > 0).select(F.col("id").alias("src"), (F.col("rank") / F.col("out")).alias("share"))
    return edges.join(shares, "src").groupBy("dst").agg(F.sum("share").alias("s"))


def _next_gains(edges: DataFrame, before: DataFrame, damping: float, how: str = "left") -> DataFrame:
    """One more round for the patents in ``before`` (``id``, ``out``, ``rank``, ``gain``):
    each passes on what it gained last, which is kept as ``_before``."""
    told = _received(edges, before.select("id", "out", F.col("gain").alias("rank")))
    gain = F.lit(damping) * F.coalesce("s", F.lit(0.0))
    return before.join(told, before["id"] == told["dst"], how).select(
        F.coalesce("id", "dst").alias("id"),
        F.coalesce("out", F.lit(0)).cast("bigint").alias("out"),
        (F.coalesce("rank", F.lit(1.0)) + gain).alias("rank"),
        gain.alias("gain"),
        F.coalesce("gain", F.lit(1.0)).alias("_before"),
    )


def _expected(kept: float) -> Column:
    """The rank after all further rounds, if each gains ``kept`` times the one before."""
    return F.col("rank") + F.col("gain") * (kept / (1.0 - kept))


def pagerank(
    edges: DataFrame,
    work_path: str,
    *,
    damping: float = 0.85,
    tol: float = 1e-5,
    max_rounds: int | None = None,
) -> DataFrame:
    """PageRank of every vertex: ``patent``, ``rank``.

    Solves r(v) = (1-d)/N + d * (sum over u->v of r(u)/out(u) + sum over
    dangling u of r(u)/N); the ranks sum to 1.  All but the sum over u->v is the
    same for every vertex, so r is x(v) = 1 + d * (sum over u->v of x(u)/out(u))
    scaled to the sum 1.  Every vertex starts with 1, and a round passes on only
    what the round before added.  A vertex that gains nothing more is final and
    takes no part in later rounds; never cited ones are after the first.

    What is still to come is estimated from the share of all gains that a round
    keeps.  Rounds stop when another one would change no estimate by more than
    ``tol`` relative, which bounds the remaining relative error by about
    ``tol * d / (1 - d)``.  With ``max_rounds``, :class:`NotConverged` is raised if
    that many rounds do not get there; the finished rounds stay, and a later call
    goes on from them.

    ``damping`` must be below 1.  Edges without a citing vertex do not count.
    ``work_path`` keeps the prepared graph and every finished round; calling again
    with the same folder resumes after the last one.
    """
    spark = edges.sparkSession
    work = work_path.rstrip("/")
    last = _latest_round(spark, f"{work}/ranks") or 0
    new = None if last else edges.filter("citing is not null").select(F.col("citing").alias("src"), F.col("cited").alias("dst"))
    e = stored_by_key(spark, f"{work}/edges", new, "src")
    buckets = max(finished_steps(spark, f"{work}/edges", "buckets"))
    if last:
        latest = _bucketed(spark, f"{work}/ranks/round={last}", None, "id", buckets)
    elif e.isEmpty():
        return spark.createDataFrame([], "patent STRING, rank DOUBLE")
    else:
        citing = e.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out"))
        latest = citing.withColumns({"rank": F.lit(1.0), "gain": F.lit(1.0)})
    kept = share = 0.0  # of the gains of a round, what the next one gains
    unsettled = not latest.filter("gain > 0").isEmpty()
    while unsettled:
        if max_rounds is not None and last >= max_rounds:
            raise NotConverged(f"PageRank still changes after {max_rounds} rounds")
        # Patents that cite none join in the first round.
        gains = _next_gains(e, latest.filter("gain > 0"), damping, "left" if last else "full")
        last, kept = last + 1, share
        change = F.abs(F.col("gain") - kept * F.col("_before")) / (1.0 - kept) / _expected(kept)
        seen = Observation()
        gains = gains.observe(seen, F.max(change).alias("change"), (F.sum("gain") / F.sum("_before")).alias("share"))
        latest = _bucketed(spark, f"{work}/ranks/round={last}", gains.drop("_before"), "id", buckets)
        share = seen.get["share"]
        unsettled = share > 0 and seen.get["change"] >= tol
    rounds = spark.read.schema("id STRING, rank DOUBLE, gain DOUBLE, round INT").parquet(f"{work}/ranks")
    final = rounds.filter((F.col("round") == last) | ((F.col("round") < last) & (F.col("gain") == 0)))
    total = final.agg(F.sum(_expected(kept))).first()[0]
    return final.select(F.col("id").alias("patent"), (_expected(kept) / total).alias("rank"))


# ---------------------------------------------------------------- components


def _lowest(pairs: DataFrame) -> DataFrame:
    """The smallest ``b`` linked to each ``a``, as ``low``."""
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` with every larger neighbour of a vertex linked to the
    smallest vertex around it."""
    near = _joined(pairs, _lowest(pairs).toDF("b", "low"), "b", _frequent(pairs, "b"), "left")
    return near.select("a", F.coalesce("low", "b").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` with every vertex's smaller neighbours linked to the
    smallest of them."""
    lowest = _lowest(pairs)
    lower = _joined(pairs, lowest, "a", _frequent(pairs, "a")).filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lower.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def smallest_reachable(pairs: DataFrame, work_path: str, *, max_rounds: int | None = None) -> DataFrame:
    """For undirected links, the smallest vertex each vertex can reach.

    ``pairs`` has two columns of one orderable type.  Returns ``id`` and
    ``component`` for every vertex that has a smaller one in its component;
    any other vertex is the smallest of its own.  Links with a null end or two
    equal ends link nothing.

    The links are contracted round by round until each component is a star
    around its smallest vertex.  Rounds are written under ``work_path``, which
    cuts the lineage and lets a stopped run resume.  With ``max_rounds``,
    :class:`NotConverged` is raised if that many rounds are not enough.
    """
    spark = pairs.sparkSession
    rounds = f"{work_path.rstrip('/')}/links"
    left, right = (F.col(f"`{c}`") for c in pairs.columns)
    last = _latest_round(spark, rounds)
    if last is None:
        pairs.filter(left != right).select(
            F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
        ).distinct().write.mode("overwrite").parquet(f"{rounds}/round=0")
        last = 0

    def content(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = spark.read.parquet(f"{rounds}/round={last}")
    seen = content(links)
    for r in count(last + 1):
        if not seen[0]:
            break
        if max_rounds is not None and r > max_rounds:
            raise NotConverged(f"components still change after {max_rounds} rounds")
        # Components stay as they are; chains roughly halve.
        _large_star(links).write.mode("overwrite").parquet(f"{rounds}/large={r}")
        _small_star(spark.read.parquet(f"{rounds}/large={r}")).write.mode("overwrite").parquet(f"{rounds}/round={r}")
        links = spark.read.parquet(f"{rounds}/round={r}")
        before, seen = seen, content(links)
        if seen == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def connected_components(edges: DataFrame, work_path: str, *, max_rounds: int | None = None) -> DataFrame:
    """Weakly connected components: ``patent``, ``component`` (the smallest
    vertex id of the component by UTF-8 bytes), one row per vertex; no rows
    for an edge list without edges.  See :func:`smallest_reachable` for
    ``work_path`` and ``max_rounds``."""
    e, v = graph_of(edges)
    found = smallest_reachable(e, work_path, max_rounds=max_rounds)
    return v.join(found, "id", "left").select(
        F.col("id").alias("patent"), F.coalesce("component", "id").alias("component")
    )


# --------------------------------------------------------------- generations


def _citing(links: DataFrame, cited: DataFrame) -> DataFrame:
    """The patents that cite any of ``cited``."""
    return links.join(cited, "cited").select(F.col("citing").alias("patent")).distinct()


def citing_generations(edges: DataFrame, root: str, work_path: str) -> DataFrame:
    """Every patent that cites ``root`` directly or through others: ``patent``
    and ``generation``, the fewest citations between them; ``root`` itself is 0.

    One round finds one generation from the one before and writes it under
    ``work_path``; a later call with the same folder resumes there.
    """
    spark = edges.sparkSession
    work = work_path.rstrip("/")
    rounds = f"{work}/generations"
    last = _latest_round(spark, rounds)
    if last is None:
        links = stored_by_key(spark, f"{work}/edges", edges.select("citing", "cited"), "cited")
        spark.createDataFrame([(root,)], "patent STRING").write.mode("overwrite").parquet(f"{rounds}/round=0")
        last = 0
    else:
        links = stored_by_key(spark, f"{work}/edges", None, "cited")

    def reached() -> DataFrame:
        return spark.read.schema("patent STRING, round INT").parquet(rounds)

    for r in count(last + 1):
        before = reached().filter(F.col("round") == r - 1).select(F.col("patent").alias("cited"))
        citing = _citing(links, before)
        known = reached().filter(F.col("round") < r).select("patent")
        citing.join(known, "patent", "left_anti").write.mode("overwrite").parquet(f"{rounds}/round={r}")
        if spark.read.schema("patent STRING").parquet(f"{rounds}/round={r}").isEmpty():
            return reached().select("patent", F.col("round").alias("generation"))


# ------------------------------------------------------------- cycles, cores


def _kept_by_key(spark: SparkSession, path: str, make: Callable[[], DataFrame], key: str) -> DataFrame:
    """The edges ``make`` gives, stored by ``key``, unless an earlier run stored them whole."""
    return stored_by_key(spark, path, None if finished_steps(spark, path, "buckets") else make(), key)


def _trimmed(spark: SparkSession, left: DataFrame, path: str) -> DataFrame:
    """``left`` without patents that cite none or that none cites, as long as that
    removes a good part of the edges."""
    size = left.count()
    while size:
        cited, citing = left.select(F.col("dst").alias("src")).distinct(), left.select(F.col("src").alias("dst")).distinct()
        trimmed = saved(spark, f"{path}/trimmed={size}", lambda: _joined(left.join(cited, "src", "left_semi"), citing, "dst", _frequent(left, "dst"), "left_semi"))
        before, left, size = size, trimmed, trimmed.count()
        if size > 0.9 * before:
            break
    return left


def _starts(left: DataFrame, most: int | None) -> DataFrame:
    """Patents that cite and are cited, each with itself as ``label``.  Labels of those
    with many links either way are smaller.  With ``most``, only that many of them."""
    cites = left.groupBy(F.col("src").alias("patent")).agg(F.count("*").alias("cites"))
    cited = left.groupBy(F.col("dst").alias("patent")).agg(F.count("*").alias("cited"))
    label = F.struct((-F.least("cites", "cited")).alias("links"), F.col("patent").alias("start"))
    starts = cites.join(cited, "patent").select("patent", label.alias("label"))
    return starts if most is None else starts.orderBy("label").limit(most)


def _spread(spark: SparkSession, left: DataFrame, starts: Callable[[], DataFrame], path: str) -> DataFrame:
    """The smallest label that reaches each patent along ``left``: ``patent``, ``start``.

    A round follows only the edges of patents whose label became smaller.
    """
    new = saved(spark, f"{path}/round=0", starts)
    rounds = spark.read.schema("patent STRING, label STRUCT<links: BIGINT, start: STRING>, round INT")

    def lowest(before: int) -> DataFrame:
        return rounds.parquet(path).filter(F.col("round") < before).groupBy("patent").agg(F.min("label").alias("label"))

    for k in count(1):
        told = left.join(new.withColumnRenamed("patent", "src"), "src").groupBy(F.col("dst").alias("patent")).agg(F.min("label").alias("told"))
        lower = told.join(lowest(k), "patent", "left").filter("label is null or told < label")
        new = saved(spark, f"{path}/round={k}", lambda: lower.select("patent", F.col("told").alias("label")))
        if new.isEmpty():
            return lowest(k).select("patent", F.col("label.start").alias("start"))


def _alike(left: DataFrame, reached: DataFrame) -> DataFrame:
    """The edges of ``left`` between patents with the same ``start``, or with none,
    that end at a patent that cites others."""
    citing = left.select(F.col("src").alias("patent")).distinct().join(reached, "patent", "left").toDF("dst", "dst_start")
    both = _joined(left.join(reached.toDF("src", "start"), "src", "left"), citing, "dst", _frequent(left, "dst"))
    return both.filter("start <=> dst_start").select("src", "dst", "start")


def _returning(spark: SparkSession, alike: DataFrame, path: str) -> DataFrame:
    """Patents that reach the start they were reached from: ``patent``, ``start``."""
    new = saved(spark, f"{path}/round=0", lambda: alike.filter("start is not null").select(F.col("start").alias("patent"), "start").distinct())
    rounds = spark.read.schema("patent STRING, start STRING, round INT")
    for k in count(1):
        citing = alike.join(new.select(F.col("patent").alias("dst")), "dst").select(F.col("src").alias("patent"), "start").distinct()
        known = rounds.parquet(path).filter(F.col("round") < k)
        new = saved(spark, f"{path}/round={k}", lambda: citing.join(known, "patent", "left_anti"))
        if new.isEmpty():
            return known.select("patent", "start")


def citation_cycles(edges: DataFrame, work_path: str, *, first_starts: int = 1000) -> DataFrame:
    """Patents on a circle of citations: ``patent``, ``circle`` (the smallest id
    of those it shares circles with) and ``patents`` (their number).

    Patents are followed from some starts along the citations.  Those that also lead
    back to the start that reached them are on circles with it; edges between others
    with the same start, or with none, are looked at again.  Large groups are found
    from the ``first_starts`` patents with most links; then patents that cite none or
    that none cites are trimmed, and all that are left are starts.  All steps are
    saved under ``work_path``, and a later call with the same folder goes on from there.
    """
    spark = edges.sparkSession
    work = work_path.rstrip("/")
    named = edges.filter("citing != '' and cited != ''").select(F.col("citing").alias("src"), F.col("cited").alias("dst"))
    given = _kept_by_key(spark, f"{work}/edges", lambda: named, "src")
    left = given.filter("src != dst")
    found = spark.createDataFrame([], "patent STRING, start STRING")
    for r in count():
        step = f"{work}/round={r}"
        if r:
            left = _trimmed(spark, left, step)
        if left.isEmpty():
            break
        reached = _spread(spark, left, lambda: _starts(left, None if r else first_starts), f"{step}/reached")
        alike = _kept_by_key(spark, f"{step}/alike", lambda: _alike(left, reached), "dst")
        members = _returning(spark, alike, f"{step}/members")
        gone = members.select("patent")
        rest = alike.join(gone.toDF("dst"), "dst", "left_anti").join(gone.toDF("src"), "src", "left_anti").select("src", "dst")
        left = saved(spark, f"{step}/left", lambda: rest)
        found = found.union(members)
    groups = found.groupBy("start").agg(F.min("patent").alias("circle"), F.count("*").alias("patents")).filter("patents > 1")
    circles = found.join(groups, "start").select("patent", "circle", "patents")
    alone = given.filter("src = dst").select(F.col("src").alias("patent")).join(circles, "patent", "left_anti")
    return circles.union(alone.select("patent", F.col("patent").alias("circle"), F.lit(1).cast("bigint")))


def _h_index(near: DataFrame) -> DataFrame:
    """From the neighbours' numbers of each patent (``patent``, ``core`` and how many
    have it, ``n``): ``core``, the largest k such that k of them have k or more, and
    ``support``, how many those are."""
    ordered = near.groupBy("patent").agg(F.sort_array(F.collect_list(F.struct("core", "n")), asc=False).alias("near"))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("k"))
    highest = F.aggregate(
        "near", start, lambda s, x: F.struct((s["n"] + x["n"]).alias("n"), F.greatest(s["k"], F.least(s["n"] + x["n"], x["core"])).alias("k"))
    )["k"]
    support = F.aggregate("near", F.lit(0).cast("bigint"), lambda s, x: s + F.when(x["core"] >= F.col("core"), x["n"]).otherwise(0))
    return ordered.select("patent", "near", highest.alias("core")).select("patent", "core", support.alias("support"))


def citation_cores(edges: DataFrame, work_path: str) -> DataFrame:
    """``patent`` and ``core``: the largest number k for which the patent belongs
    to a set where each has k neighbours or more.

    Every patent starts from its number of neighbours and keeps the largest k such
    that k of its neighbours still stand at k or more, until nothing changes.  Each
    patent knows its support, the neighbours that stand no lower than itself.  A
    round tells only the neighbours of patents that fell, and looks again only at
    patents whose support no longer carries them.  All steps are saved under
    ``work_path``, and a later call with the same folder goes on from there.
    """
    spark = edges.sparkSession
    work = work_path.rstrip("/")
    both = None
    if not finished_steps(spark, f"{work}/links", "buckets"):
        ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
        named = edges.filter("citing != '' and cited != ''").select(F.col("citing").alias("src"), F.col("cited").alias("dst"))
        both = named.select(F.explode(ends).alias("e")).select("e.*")
    links = stored_by_key(spark, f"{work}/links", both, "src")

    def first() -> DataFrame:
        degrees = links.groupBy(F.col("src").alias("patent")).agg(F.count_if(F.col("src") != F.col("dst")).alias("links"))
        told = links.filter("src != dst").join(degrees.withColumnRenamed("patent", "src"), "src")
        near = told.groupBy(F.col("dst").alias("patent"), F.col("links").alias("core")).agg(F.count("*").alias("n"))
        zero = F.lit(0).cast("bigint")
        return degrees.join(_h_index(near), "patent", "left").select("patent", F.coalesce("core", zero).alias("core"), F.coalesce("support", zero).alias("support"), "links")

    def few(df: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(df) if rows < 200_000 else df

    # What changed is kept beside the whole table until it is a good part of it.
    whole = now = saved(spark, f"{work}/cores/round=0", first)
    size, moved, latest = whole.count(), 0, None
    fell = whole.filter("core < links").withColumn("before", F.col("links"))
    for r in count(1):
        told = fell.agg(F.sum("links")).first()[0]
        if not told:
            return now.select("patent", "core")
        news = links.join(fell.select(F.col("patent").alias("src"), "before", F.col("core").alias("after")), "src").filter("src != dst")
        news = news.groupBy(F.col("dst").alias("patent"), "before", "after").agg(F.count("*").alias("n"))
        lost = now.join(few(news, told), "patent").filter("after < core and core <= before").groupBy("patent", "core", "support", "links").agg(F.sum("n").alias("n"))
        less = saved(spark, f"{work}/less/round={r}", lambda: lost.select("patent", "core", (F.col("support") - F.col("n")).alias("support"), "links"))
        weak = less.filter("support < core")
        rows, asked = less.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col("support") < F.col("core"), F.col("links"))), F.lit(0))).first()
        if not asked:
            return now.select("patent", "core")
        around = links.join(weak.select(F.col("patent").alias("src")), "src").filter("src != dst").select("src", F.col("dst").alias("patent"))
        near = now.join(few(around, asked), "patent").groupBy(F.col("src").alias("patent"), "core").agg(F.count("*").alias("n"))
        lower = _h_index(near).toDF("patent", "_core", "_support")
        changed = less.join(lower, "patent", "left").select(
            "patent", F.coalesce("_core", "core").alias("core"), F.coalesce("_support", "support").alias("support"), "links", F.when(F.col("_core").isNotNull(), F.col("core")).alias("before")
        )
        if latest is not None:
            earlier = latest.join(few(less, rows), "patent", "left_anti")
            changed = changed.union(earlier.withColumn("before", F.lit(None).cast("bigint")))
        changed = saved(spark, f"{work}/changed/round={r}", lambda: changed)
        fell, latest = changed.filter("before is not null"), changed.drop("before")
        moved += rows
        now = whole.join(few(latest, moved), "patent", "left_anti").union(latest)
        if moved > size / 20:
            whole = now = saved(spark, f"{work}/cores/round={r}", lambda: now)
            moved, latest = 0, None
