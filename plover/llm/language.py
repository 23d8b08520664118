"""Language identification with a byte-level convolutional network.

A text is lower-cased, encoded as UTF-8 and cut into windows of a fixed number
of bytes that overlap by the widest filter, so no byte sequence is lost at an
edge.  Filters of several widths slide over each window, the strongest response
of each filter is kept (max pooling), and a softmax layer turns the responses
into language probabilities.  A document's probabilities are the mean of those
of all its windows, weighted by the letters they hold.

The network is small, so it is trained in NumPy on a bounded sample; prediction
is a Spark column function over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
WINDOW_BYTES = 256
# Bytes that belong to letters: a to z (texts are lower-cased) and all of UTF-8 beyond ASCII.
LETTER_BYTE = np.array([97 <= b <= 122 or b >= 128 for b in range(256)], dtype=np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``taps[k]`` gives each byte's contribution to every filter wider than
    ``k`` when it stands ``k`` places after the filter's start; filters are
    ordered from the widest to the narrowest."""

    languages: tuple[str, ...]
    taps: tuple[np.ndarray, ...]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def windows_of(text: str) -> np.ndarray:
    """All windows of a text, one per row, padded with spaces."""
    data = text.lower().encode("utf-8", "replace")
    step = WINDOW_BYTES - max(WIDTHS) + 1
    n = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.full((n - 1) * step + WINDOW_BYTES, 32, dtype=np.uint8)
    padded[: len(data)] = np.frombuffer(data, dtype=np.uint8)
    return np.lib.stride_tricks.as_strided(padded, (n, WINDOW_BYTES), (step, 1))


def _responses(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Response of every filter at every start, shape (window, start, filter)."""
    starts = windows.shape[1] - len(model.taps) + 1
    out = np.take(model.taps[0], windows[:, :starts], axis=0)
    for k, tap in enumerate(model.taps[1:], 1):
        out[:, :, : tap.shape[1]] += np.take(tap, windows[:, k : k + starts], axis=0)
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def window_probabilities(model: LanguageModel, windows: np.ndarray, batch: int = 32) -> np.ndarray:
    """Language probabilities of each window, a few windows at a time so that
    the responses stay in the processor's cache."""
    parts = []
    for i in range(0, len(windows), batch):
        pooled = _responses(model, windows[i : i + batch]).max(axis=1) + model.bias
        parts.append(_softmax(np.maximum(pooled, 0) @ model.weights + model.offset))
    return np.concatenate(parts)


def train(
    texts: list[str], languages: list[str], *, filters: int = 8, epochs: int = 12, rate: float = 0.01, seed: int = 7
) -> LanguageModel | None:
    """Fit the network to labelled texts with Adam; None without any text."""
    names = tuple(sorted(set(languages)))
    if not names:
        return None
    parts = [windows_of(t) for t in texts]
    x = np.concatenate(parts)
    y = np.repeat([names.index(v) for v in languages], [len(p) for p in parts])
    full = LETTER_BYTE[x].sum(axis=1) >= 8
    x, y = (x[full], y[full]) if full.any() else (x, y)
    rng = np.random.default_rng(seed)
    wide = [filters * sum(w > k for w in WIDTHS) for k in range(max(WIDTHS))]
    taps = tuple(rng.normal(0, 0.3, (256, n)).astype(np.float32) for n in wide)
    model = LanguageModel(
        names,
        taps,
        np.zeros(wide[0], np.float32),
        rng.normal(0, 0.1, (wide[0], len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    params = [*taps, model.bias, model.weights, model.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    share = np.bincount(y, minlength=len(names)) / len(y)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 64):
            chosen = order[i : i + 64]
            xb, yb = x[chosen], y[chosen]
            response = _responses(model, xb)
            at = response.argmax(axis=1)
            pooled = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0] + model.bias
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ model.weights + model.offset)
            error[np.arange(len(yb)), yb] -= 1
            error /= (share[yb] * len(names) * len(yb))[:, None]  # every language weighs the same
            back = (error @ model.weights.T) * (pooled > 0)
            grads = []
            for k, tap in enumerate(taps):
                n = tap.shape[1]
                g = np.zeros_like(tap)
                hit = np.take_along_axis(xb, at[:, :n] + k, axis=1)
                np.add.at(g, (hit, np.arange(n)[None, :]), back[:, :n])
                grads.append(g)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def in_no_language(text: str, seed: int) -> str:
    """``text`` with its letters exchanged at random: it has words of the same
    lengths, and spells none of them as its language does."""
    letters = sorted({c for c in text.lower() if c.isalpha()})
    other = np.random.default_rng(seed).permutation(letters or [""])
    return text.lower().translate({ord(a): str(b) for a, b in zip(letters, other)})


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", *, per_language: int = 500, with_others: bool = False
) -> LanguageModel | None:
    """Train on a bounded sample of labelled documents.

    For each language, ``per_language`` whole texts are chosen by a hash.  Rows
    without text or language teach nothing.  None if no row is left.  The network
    ``with_others`` also learns to tell texts in none of the languages, for which
    it gives ``UNDETERMINED``.
    """
    given = docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    labelled = given.select(F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(text, F.lit(1)).alias("draw"))
    sizes = labelled.groupBy("language").agg(F.count("*").alias("rows"))
    # Each task passes on about its share of twice the sample, however many tasks there are.
    share = F.lit(2.0 * per_language + 50) / F.col("rows")
    # The network has an output for every language, so they are few.
    drawn = labelled.join(F.broadcast(sizes), "language").filter(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30))
    first = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    chosen = drawn.withColumn("n", first).filter(F.col("n") <= per_language)
    rows = chosen.select("language", "text").collect()
    rows.sort()
    texts, languages = [r.text for r in rows], [r.language for r in rows]
    if with_others and texts:
        few = range(0, len(texts), len(set(languages)))
        texts += [in_no_language(texts[i], i) for i in few]
        languages += [UNDETERMINED] * len(few)
    return train(texts, languages)


def _identify(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    names, scores = [], []
    held: list[tuple[int, np.ndarray]] = []

    def flush() -> None:
        if not held:
            return
        every = np.concatenate([w for _, w in held])
        p = window_probabilities(model, every) * (LETTER_BYTE[every].sum(axis=1)[:, None] + 1e-6)
        ends = np.cumsum([len(w) for _, w in held])
        sums = np.add.reduceat(p, np.concatenate([[0], ends[:-1]]), axis=0)
        for (i, _), row in zip(held, sums / sums.sum(axis=1, keepdims=True), strict=True):
            names[i], scores[i] = model.languages[int(row.argmax())], min(1.0, float(row.max()))
        held.clear()

    size = 0
    for i, t in enumerate(texts):
        names.append(UNDETERMINED)
        scores.append(0.0)
        if model is None or t is None or not any(map(str.isalpha, t)):
            continue
        held.append((i, windows_of(t)))
        size += len(held[-1][1])
        if size >= 4096:
            flush()
            size = 0
    flush()
    return names, scores


def language_of(text: Column | str, model: LanguageModel | None) -> Column:
    """Column ``struct<lang string, score double>`` for each whole text.

    ``score`` is the probability of ``lang``.  A null text, one without any
    letter, and every text if ``model`` is None give ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = _identify(model, list(batch))
            yield pd.DataFrame({"lang": names, "score": scores})

    return predict(text)
