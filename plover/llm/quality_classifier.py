"""Document quality from labelled examples.

Each text is described by a few statistics (shares of character classes,
repetition, line and word shapes).  Random Fourier features of the standardised
statistics approximate a Gaussian kernel; ridge regression on them is solved
from normal equations that every partition sums on its own; isotonic regression
turns the raw scores into probabilities.  All labelled rows take part in the
fit: only the sums, whose size is fixed, reach the driver.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import run_dir

# Character classes whose shares describe a text, as bytes of UTF-8.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&@^~",
    b"|<>{}[]()=+/\\_",
    b"\n",
    b" \t",
)
_CLASS_OF = np.zeros((256, len(BYTE_CLASSES)), dtype=np.float64)
for _i, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF[list(_members), _i] = 1
N_STATISTICS = len(BYTE_CLASSES) + 8


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    out = np.zeros(N_STATISTICS)
    k = len(BYTE_CLASSES)
    words = data.split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    out[:k] = np.sqrt(counts @ _CLASS_OF / len(data))
    n = len(words)
    distinct = len(set(words))
    same = sum(map(operator.eq, words, words[1:])) / n
    lines = data.split(b"\n")
    spaces = counts[9:14].sum() + counts[32]
    out[k:] = (
        math.log1p(n) / 5,
        distinct / n,
        math.log(distinct + 1) / math.log(n + 2),
        math.sqrt(same),
        (len(data) - spaces) / n / 10,
        math.log1p(n / len(lines)) / 5,
        1 - len(set(lines)) / len(lines),
        counts[128:].sum() / len(data),
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores at which the calibrated score is known
    levels: np.ndarray


def fourier_features(x: np.ndarray, model: QualityModel) -> np.ndarray:
    """Cosines at random frequencies, and a constant."""
    z = np.cos((x - model.mean) / model.scale @ model.frequencies + model.phases)
    return np.hstack([z * math.sqrt(2 / len(model.phases)), np.ones((len(x), 1))])


def pool_adjacent(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the closest non-decreasing sequence to ``values``."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _sums(model: QualityModel):
    """Per partition, the normal equations' matrix and right side, by row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                z = fourier_features(np.stack(batch["x"].to_numpy()), model)
                part = z.T @ np.hstack([z, batch["y"].to_numpy(dtype=float)[:, None]])
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    return run


def _add_rows(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"row": group["row"].iloc[:1], "sums": [np.sum(np.stack(group["sums"].to_numpy()), axis=0)]})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    *,
    features: int = 256,
    width: float = 6.0,
    ridge: float = 1e-4,
    bins: int = 1000,
    seed: int = 11,
) -> QualityModel | None:
    """Fit to all ``docs`` that have a label of 0 or 1 under the same ``key``.

    ``width`` is the kernel's width in standard deviations, ``ridge`` the
    penalty per labelled row.  Scores are calibrated over ``bins`` equal steps.
    Null keys and labels are left out; a repeated row counts each time.  None
    if no labelled document is left.
    """
    spark = docs.sparkSession

    @F.pandas_udf("array<double>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics(t) for t in batch])

    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("y")).filter("y in (0, 1)")
    path = f"{run_dir(spark, 'quality')}/labelled"
    described = docs.select(F.col(key).alias("_key"), describe(text).alias("x"))
    described.join(known, "_key").select("x", "y").write.parquet(path)
    rows = spark.read.parquet(path)
    parts = [f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]
    n, *moments = rows.agg(F.count("y"), *parts).first()
    if not n:
        return None
    mean, scale = np.array(moments).reshape(2, -1)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean,
        np.where(scale > 1e-9, scale, 1.0),
        rng.normal(0, 1 / width, (N_STATISTICS, features)),
        rng.uniform(0, 2 * math.pi, features),
        np.zeros(features + 1),
        np.array([0.0]),
        np.array([1.0]),
    )
    schema = "row int, sums array<double>"
    summed = rows.mapInPandas(_sums(model), schema).groupBy("row").applyInPandas(_add_rows, schema)
    system = np.stack([r.sums for r in sorted(summed.collect(), key=lambda r: r.row)])
    gram = system[:, :-1] + ridge * n * np.diag([1.0] * features + [0.0])
    model = QualityModel(**{**vars(model), "weights": np.linalg.lstsq(gram, system[:, -1], rcond=None)[0]})

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(fourier_features(np.stack(x.to_numpy()), model) @ model.weights if len(x) else [], dtype=float)

    step = F.least(F.greatest(F.floor((raw("x") + 0.5) / 2 * bins), F.lit(0)), F.lit(bins - 1))
    found = rows.select(step.alias("step"), "y").groupBy("step").agg(F.count("y").alias("n"), F.avg("y").alias("y"))
    curve = sorted(found.collect(), key=lambda r: r.step)
    levels = pool_adjacent(np.array([r.y for r in curve]), np.array([r.n for r in curve], dtype=float))
    steps = (np.array([r.step for r in curve]) + 0.5) / bins * 2 - 0.5
    return QualityModel(**{**vars(model), "steps": steps, "levels": levels})


def quality_of(text: Column | str, model: QualityModel | None) -> Column:
    """Column ``double``: the probability, 0 to 1, that a whole text is good.

    A null text is scored like an empty one.  Without a model nothing speaks
    against a text, and the score is 1.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if model is None or not len(batch):
                yield pd.Series(np.ones(len(batch)))
                continue
            raw = fourier_features(np.stack([statistics(t) for t in batch]), model) @ model.weights
            yield pd.Series(np.clip(np.interp(raw, model.steps, model.levels), 0, 1))

    return score(text)
