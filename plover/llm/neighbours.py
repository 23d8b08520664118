"""Approximate nearest neighbours by cosine with an inverted multi-index.

Both halves of every unit vector are quantised separately, so a few centroids
for each half make many cells.  A query visits centroid pairs in the order of
their summed distance, taken from a heap, until the cells hold the share of all
vectors that was enough to find its neighbours on a sample.  Everything in the
visited cells is reranked by the exact cosine in double precision.

Large cells and the queries that visit them are cut into blocks of bounded size,
and each pair of blocks is one small matrix product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.llm.sampling import bounded_sample
from plover.session import run_dir

BLOCK = 2048  # vectors or queries in one block


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the first and second halves, and the share to visit."""

    halves: tuple[np.ndarray, np.ndarray]
    share: float

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Cell of each row of ``unit``."""
        near = [_distances(part, c).argmin(axis=1) for part, c in zip(_split(unit), self.halves, strict=True)]
        return near[0] * len(self.halves[1]) + near[1]


def _split(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half = unit.shape[1] // 2
    return unit[:, :half], unit[:, half:]


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # very large or small values stay finite
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _centroids(x: np.ndarray, n: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    c = x[rng.choice(len(x), size=min(n, len(x)), replace=False)]
    for _ in range(rounds):
        own = _distances(x, c).argmin(axis=1)
        size = np.bincount(own, minlength=len(c))
        total = np.zeros_like(c)
        np.add.at(total, own, x)
        c = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], c)
    return c


def visit_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> list[int]:
    """Cells by ascending ``first[i] + second[j]`` until they hold ``wanted`` vectors."""
    a, b = np.argsort(first), np.argsort(second)
    heap, seen, found = [(first[a[0]] + second[b[0]], 0, 0)], 0.0, []
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if held[cell]:
            found.append(cell)
            seen += held[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return found


def fit_index(sample: np.ndarray, centroids: int, k: int, recall: float, seed: int = 5) -> MultiIndex:
    """Learn centroids, and from up to 300 of the sample's vectors how large a
    share must be visited to meet the ``recall`` of their ``k`` neighbours."""
    rng = np.random.default_rng(seed)
    unit = _unit(sample)
    index = MultiIndex(tuple(_centroids(part, centroids, rng) for part in _split(unit)), 1.0)
    cells = index.cells(unit)
    held = np.bincount(cells, minlength=len(index.halves[0]) * len(index.halves[1]))
    asked = rng.choice(len(unit), size=min(300, len(unit)), replace=False)
    near = unit[asked] @ unit.T
    near[np.arange(len(asked)), asked] = -2
    first, second = (_distances(p, c) for p, c in zip(_split(unit[asked]), index.halves, strict=True))
    needed = []
    for row, a, b in zip(near, first, second, strict=True):
        order = visit_cells(a, b, held, len(unit))
        within = dict(zip(order, np.cumsum(held[order]) / len(unit), strict=True))
        needed += [within[c] for c in cells[np.argsort(-row)[:k]]]
    return MultiIndex(index.halves, min(1.0, float(np.quantile(needed, recall)) + 1e-9))


def _rerank(k: int):
    def run(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(entries):
            ids = entries["id"].to_numpy()
            e, q = (_unit(np.stack(f["vector"].to_numpy()).astype(np.float64)) for f in (entries, queries))
            for own, vector, near in zip(queries["id"], q, q @ e.T, strict=True):
                near[ids == own] = -2
                least = np.partition(near, -k)[-k] if len(near) > k else -1.5
                close = np.flatnonzero((near >= least - 1e-9) & (near > -1.5))
                # Row by row, so that equal vectors get equal scores.
                score = np.clip((e[close] * vector).sum(axis=1), -1, 1)
                for i in np.lexsort((ids[close], -score))[:k]:
                    out.append((own, ids[close[i]], score[i]))
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    return run


def nearest(
    vectors: DataFrame,
    queries: str,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    per_cell: int = 200,
) -> DataFrame:
    """The ``k`` nearest other vectors of each one that the SQL condition
    ``queries`` selects: ``query_id``, ``rank`` from 1, ``key`` and ``score``.

    Equal scores are ordered by key; a query with fewer than ``k`` others gets
    all that were found.  Keys are integers.  Rows with a null key, and vectors
    that are null, zero, of another length than most or hold a null or
    non-finite value take no part; a row repeated entirely counts once.

    The index is fitted to about ``sample_rows`` vectors chosen by hash and holds all
    vectors, about ``per_cell`` to a cell and in at most 65,536 cells.
    ``recall`` is what the search aims for on the sample.
    """
    spark = vectors.sparkSession
    work = run_dir(spark, "neighbours")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    sound = vectors.filter(F.col(key).isNotNull() & usable & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.expr(queries).alias("asked")
    )
    sound.distinct().write.parquet(f"{work}/vectors")
    rows = spark.read.parquet(f"{work}/vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    result = f"query_id bigint, rank int, `{key}` bigint, score double"
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == lengths["length"])
    sample = sorted(bounded_sample(rows.select("id", "vector"), sample_rows, "id", "vector").collect())
    centroids = int(np.clip(np.sqrt(lengths["count"] / per_cell), 1, 256))
    index = fit_index(np.array([r.vector for r in sample], dtype=np.float64), centroids, k, recall)

    @F.pandas_udf("int")
    def cell_of(batch: pd.Series) -> pd.Series:
        return pd.Series(index.cells(_unit(np.stack(batch.to_numpy()).astype(np.float64))) if len(batch) else [], dtype="int32")

    rows.withColumn("cell", cell_of("vector")).write.parquet(f"{work}/cells")
    placed = spark.read.parquet(f"{work}/cells")
    held = np.zeros(len(index.halves[0]) * len(index.halves[1]), dtype=np.int64)
    for r in placed.groupBy("cell").count().collect():
        held[r["cell"]] = r["count"]

    @F.pandas_udf("array<int>")
    def visited(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            unit = _unit(np.stack(batch.to_numpy()).astype(np.float64)) if len(batch) else np.zeros((0, lengths["length"]))
            first, second = (_distances(p, c) for p, c in zip(_split(unit), index.halves, strict=True))
            wanted = index.share * held.sum()
            yield pd.Series([visit_cells(a, b, held, wanted) for a, b in zip(first, second, strict=True)], dtype=object)

    placed.filter("asked").select("id", "vector", F.explode(visited("vector")).alias("cell")).write.parquet(f"{work}/visits")
    visits = spark.read.parquet(f"{work}/visits")
    # One row per cell, so at most 65,536: how many blocks its vectors and visitors make.
    blocks = [F.ceil(F.count("*") / BLOCK).cast("int").alias(n) for n in ("entry_blocks", "visit_blocks")]
    shape = placed.groupBy("cell").agg(blocks[0]).join(visits.groupBy("cell").agg(blocks[1]), "cell")

    def dealt(df: DataFrame, own: str, other: str, names: list[str]) -> DataFrame:
        """Each row in one of its own blocks, once for every block of the other side."""
        return df.join(F.broadcast(shape), "cell").select(
            "cell",
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(names[0]),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[1]),
            "id",
            "vector",
        )

    group = ["cell", "e", "v"]
    left = dealt(visits, "visit_blocks", "entry_blocks", ["v", "e"]).groupBy(*group)
    right = dealt(placed, "entry_blocks", "visit_blocks", ["e", "v"]).groupBy(*group)
    scored = left.cogroup(right).applyInPandas(_rerank(k), "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = scored.withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
