"""Finding personal data: addresses of mail and machines, card and phone numbers.

Patterns find what is written in the usual way.  A character-level network finds
other spellings, such as ``name [at] host.org`` or a phone number without its
country code: two LSTMs read each window from either side, and a conditional
random field picks the best sequence of tags.  It is trained in NumPy on labelled
spans and respelled copies of them.

Texts are read in windows that overlap by half.  Spans found in several windows
are put together, and where different ones still overlap, those with the highest
total score stay.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.sampling import bounded_sample

KINDS = ("email", "ip", "card", "phone")
WINDOW = 128
SYMBOLS = 128  # ASCII; all other characters share the last one
OUTSIDE = 0  # the other tags are two for each kind: its first character, and further ones
TAGS = 1 + 2 * len(KINDS)
SPANS = "array<struct<kind:string,start:int,end:int,added:boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Without one of these, a text has none of the kinds in any spelling.
_SIGNS = re.compile(r"[0-9@]|[(\[]at[)\]]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_address(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by start."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(Span("email", start, m.end()))
            last = m.end()
    found += (Span("ip", *m.span()) for m in _IP.finditer(text) if _is_address(m[0].split(".")))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    found += (Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15)
    return found


def is_plausible(kind: str, start: int, end: int, whole: str) -> bool:
    """Whether a span found by the network can be what it says.  It must not be
    part of a longer word or number."""
    if re.match(r"\w\w", whole[max(0, start - 1) : start + 1]) or re.match(r"\w\w", whole[end - 1 : end + 1]):
        return False
    text = whole[start:end]
    digits = _digits(text)
    if kind == "email":
        return re.fullmatch(r"\S+\s?(?:@|[(\[]at[)\]])\s?[^\s@]+\.[^\s@]*\w", text) is not None
    if kind == "ip":
        return _is_address(re.findall("[0-9]+", text))
    return 15 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


# ------------------------------------------------------------------- network


class Tagger(NamedTuple):
    """``reads[d]`` is what a character adds to the gates of direction ``d``,
    ``keeps[d]`` what the state before adds.  Gates come in four equal parts:
    input, forget, output and candidate."""

    reads: np.ndarray
    keeps: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    moves: np.ndarray


def symbols_of(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4"), SYMBOLS - 1).astype(np.uint8)


def _gates(tagger: Tagger, both: np.ndarray, t: int, state: np.ndarray) -> np.ndarray:
    gates = tagger.reads[[[0], [1]], both[:, :, t]] + state @ tagger.keeps
    size = state.shape[2]
    gates[:, :, : 3 * size] *= 0.5
    np.tanh(gates, out=gates)
    gates[:, :, : 3 * size] = 0.5 * gates[:, :, : 3 * size] + 0.5
    return gates


def _read(tagger: Tagger, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[tuple]]:
    """States of both directions for every character, and for training all steps."""
    n, length = windows.shape
    size = tagger.keeps.shape[1]
    both = np.stack([windows, windows[:, ::-1]])
    state = np.zeros((2, n, size), dtype=np.float32)
    cell, steps = np.zeros_like(state), []
    states = np.empty((n, length, 2 * size), dtype=np.float32)
    for t in range(length):
        gates = _gates(tagger, both, t, state)
        i, f, o, g = (gates[:, :, k * size : (k + 1) * size] for k in range(4))
        before = (state, cell)
        cell = f * cell + i * g
        out = np.tanh(cell)
        state = o * out
        states[:, t, :size], states[:, length - 1 - t, size:] = state[0], state[1]
        if keep:
            steps.append((*before, gates, out))
    return states, steps


def _unread(tagger: Tagger, windows: np.ndarray, steps: list[tuple], error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``reads`` and ``keeps`` from those of the states."""
    n, length = windows.shape
    size = tagger.keeps.shape[1]
    both = np.stack([windows, windows[:, ::-1]])
    d_keeps = np.zeros_like(tagger.keeps)
    d_gates = np.empty((2, length, n, 4 * size), dtype=np.float32)
    d_state = np.zeros((2, n, size), dtype=np.float32)
    d_cell = np.zeros_like(d_state)
    for t in reversed(range(length)):
        state, cell, gates, out = steps[t]
        i, f, o, g = (gates[:, :, k * size : (k + 1) * size] for k in range(4))
        d_state = d_state + np.stack([error[:, t, :size], error[:, length - 1 - t, size:]])
        d_cell = d_cell + d_state * o * (1 - out * out)
        d = d_gates[:, t]
        d[:, :, :size] = d_cell * g * i * (1 - i)
        d[:, :, size : 2 * size] = d_cell * cell * f * (1 - f)
        d[:, :, 2 * size : 3 * size] = d_state * out * o * (1 - o)
        d[:, :, 3 * size :] = d_cell * i * (1 - g * g)
        d_keeps += state.transpose(0, 2, 1) @ d
        d_state = d @ tagger.keeps.transpose(0, 2, 1)
        d_cell = d_cell * f
    hot = np.eye(SYMBOLS, dtype=np.float32)[both.transpose(0, 2, 1).reshape(2, -1)]
    return hot.transpose(0, 2, 1) @ d_gates.reshape(2, -1, 4 * size), d_keeps


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _field_errors(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the random field expects of tags and moves, less what was given."""
    n, length, _ = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
    for t in reversed(range(length - 1)):
        behind[:, t] = _log_sum((scores[:, t + 1] + behind[:, t + 1])[:, None, :] + moves, 2)
    total = _log_sum(ahead[:, -1], 1)[:, None, None]
    expected = np.exp(ahead + behind - total)
    np.put_along_axis(expected, tags[:, :, None], np.take_along_axis(expected, tags[:, :, None], 2) - 1, 2)
    pair = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
    moved = np.exp(pair - total[..., None]).sum(axis=(0, 1))
    np.subtract.at(moved, (tags[:, :-1], tags[:, 1:]), 1)
    return expected / n, moved / n


def train(windows: np.ndarray, tags: np.ndarray, *, size: int = 16, epochs: int = 10, rate: float = 0.02, seed: int = 7) -> Tagger:
    """Fit the network to windows of symbols with a tag for each, by Adam."""
    rng = np.random.default_rng(seed)
    reads = rng.normal(0, 0.2, (2, SYMBOLS, 4 * size)).astype(np.float32)
    reads[:, :, size : 2 * size] += 1  # remember at first
    keeps, weights = (rng.normal(0, 0.2, s).astype(np.float32) for s in ((2, size, 4 * size), (2 * size, TAGS)))
    tagger = Tagger(reads, keeps, weights, np.zeros(TAGS, np.float32), np.zeros((TAGS, TAGS), np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in tagger]
    step, last = 0, epochs * -(-len(windows) // 64)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(windows), 64):
            x, y = windows[order[start : start + 64]], tags[order[start : start + 64]]
            states, steps = _read(tagger, x, keep=True)
            error, d_moves = _field_errors(states @ tagger.weights + tagger.offset, tagger.moves, y)
            grads = (
                *_unread(tagger, x, steps, error @ tagger.weights.T),
                np.tensordot(states, error, axes=((0, 1), (0, 1))),
                error.sum(axis=(0, 1)),
                d_moves,
            )
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
            step += 1
            now = rate * (1 - step / (last + 1))
            for p, g, (m, v) in zip(tagger, grads, moments, strict=True):
                g = g / max(1.0, norm)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tagger


def best_tags(tagger: Tagger, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most likely tags of each window, and how much more each character
    speaks for its tag than for none."""
    scores = _read(tagger, windows)[0] @ tagger.weights + tagger.offset
    n, length, _ = scores.shape
    best, back = scores[:, 0], np.empty(scores.shape, dtype=np.int8)
    for t in range(1, length):
        through = best[:, :, None] + tagger.moves
        back[:, t] = through.argmax(axis=1)
        best = through.max(axis=1) + scores[:, t]
    tags = np.empty((n, length), dtype=np.int64)
    tags[:, -1] = best.argmax(axis=1)
    for t in reversed(range(1, length)):
        tags[:, t - 1] = back[np.arange(n), t, tags[:, t]]
    return tags, np.take_along_axis(scores, tags[:, :, None], 2)[:, :, 0] - scores[:, :, OUTSIDE]


# ------------------------------------------------------------------ windows


def _starts(text: str) -> list[int]:
    """Where the windows begin that can hold personal data: those with a sign of
    it and their neighbours, which may hold the rest of it."""
    half = WINDOW // 2
    last = max(0, -(-len(text) // half) - 2)
    blocks = {m.start() // half for m in _SIGNS.finditer(text)}
    return [half * i for i in sorted({i for b in blocks for i in range(b - 2, b + 2) if 0 <= i <= last})]


def reconcile(found: Sequence[tuple[float, int, int, int, bool, bool]]) -> list[tuple[int, int, int]]:
    """Spans of a whole text from those of its windows.

    ``found`` has score, kind, start and end of each, and whether the window's
    edge cuts it off at its start and end.  Cut spans grow together with what
    other windows see of them.  Of spans that still overlap, the set with the
    highest total score stays.
    """
    whole: list[list] = []
    for score, kind, start, end, cut_start, cut_end in sorted(found, key=lambda s: (s[1], s[2], -s[3])):
        one = whole[-1] if whole else None
        if one and one[1] == kind and start < one[3] and (cut_start or one[5] or (start, end) == (one[2], one[3])):
            one[0] = max(one[0], score)
            if end >= one[3]:
                one[3], one[5] = end, cut_end
        else:
            whole.append([score, kind, start, end, cut_start, cut_end])
    whole.sort(key=lambda s: s[3])
    ends = [s[3] for s in whole]
    best: list[tuple[float, tuple | None]] = [(0.0, None)]  # of the first spans: total, and (span, rest)
    for i, (score, kind, start, end, *_) in enumerate(whole):
        rest = best[int(np.searchsorted(ends[:i], start, side="right"))]
        taken = (rest[0] + max(score, 1e-9), ((kind, start, end), rest))
        best.append(max(best[-1], taken, key=lambda b: b[0]))
    chosen, node = [], best[-1]
    while node[1]:
        chosen.append(node[1][0])
        node = node[1][1]
    return chosen[::-1]


def _window_spans(tags: np.ndarray, scores: np.ndarray, start: int, length: int) -> Iterator[tuple[float, int, int, int, bool, bool]]:
    """The spans in one window's tags, with places in the whole text."""
    inside = np.flatnonzero(tags)
    if not len(inside):
        return
    kinds = (tags[inside] - 1) // 2
    new = np.concatenate([[True], (np.diff(inside) > 1) | (np.diff(kinds) != 0) | (tags[inside[1:]] % 2 == 1)])
    first = np.flatnonzero(new)
    for a, b in zip(first, np.append(first[1:], len(inside))):
        low, high = int(inside[a]), int(inside[b - 1]) + 1
        if start + low < length:
            end = min(start + high, length)
            yield float(scores[low:high].sum()), int(kinds[a]), start + low, end, low == 0 and start > 0, high == len(tags) and end < length


def network_spans(tagger: Tagger, texts: Sequence[str], batch: int = 512) -> list[list[Span]]:
    """What the network finds in each text, checked for plausibility."""
    places = [(i, s) for i, text in enumerate(texts) for s in _starts(text)]
    found: list[list] = [[] for _ in texts]
    for low in range(0, len(places), batch):
        part = places[low : low + batch]
        windows = np.full((len(part), WINDOW), 10, dtype=np.uint8)
        for row, (i, start) in zip(windows, part):
            piece = symbols_of(texts[i][start : start + WINDOW])
            row[: len(piece)] = piece
        for (i, start), tags, scores in zip(part, *best_tags(tagger, windows), strict=True):
            found[i].extend(_window_spans(tags, scores, start, len(texts[i])))
    spans = ((Span(KINDS[k], a, b) for k, a, b in reconcile(each)) for each in found)
    return [[s for s in each if is_plausible(*s, text)] for each, text in zip(spans, texts)]


def find_spans(tagger: Tagger | None, texts: Sequence[str | None]) -> list[list[tuple]]:
    """For each text its spans as in ``SPANS``, by kind and then by start.  Spans
    of the network that overlap one of the patterns' are left out."""
    given = [t or "" for t in texts]
    base = [pattern_spans(t) if _SIGNS.search(t) else [] for t in given]
    more = network_spans(tagger, given) if tagger else [[]] * len(given)
    out = []
    for known, new in zip(base, more, strict=True):
        taken = sorted((s.start, s.end) for s in known)
        ends = np.maximum.accumulate([b for _, b in taken]) if taken else []
        added = []
        for s in new:
            before = int(np.searchsorted([a for a, _ in taken], s.end))  # those that start before its end
            if not before or ends[before - 1] <= s.start:
                added.append(s)
        rows = [(*s, False) for s in known] + [(*s, True) for s in added]
        out.append(sorted(rows, key=lambda r: (KINDS.index(r[0]), r[1])))
    return out


# ----------------------------------------------------------------- training


def respell(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same data as people write it to hide it or for readers nearby."""
    digits = _digits(text)
    if kind == "email":
        return text.replace("@", rng.choice([" (at) ", "(at)", " [at] ", "[at]"]))
    if kind == "ip":
        return text.replace(".", rng.choice(["[.]", "(.)", " . "]))
    if kind == "card":
        return rng.choice([" ", ".", "/"]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return str(rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"00{digits}"]))


def harmless(rng: np.random.Generator) -> str:
    """A number or the like that is no personal data."""
    n = [int(v) for v in rng.integers(1, 10, 16)]
    many = "".join(map(str, n))
    forms = {
        "date": f"20{many[:2]}-0{n[2]}-1{n[3]}",
        "time": f"1{n[0]}:{n[1] % 6}{n[2]}",
        "amount": f"{many[:3]},{many[3:6]}.{many[6:8]}",
        "version": f"v{n[0]}.{n[1]}.{n[2]}",
        "years": f"19{many[:2]}-20{many[2:4]}",
        "number": many[: n[0]],
        "book": f"978-{n[0]}-{many[1:3]}-{many[3:9]}-{n[9]}",
        "key": rng.bytes(16).hex(),
        "name": "@" + "".join(chr(96 + d) for d in n[:5]),
    }
    return str(rng.choice(list(forms.values())))


def examples(rows: Sequence[tuple[str, int, int, str]], *, each: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags to learn from.

    ``rows`` are stretches of text with the start, end and kind of the labelled
    span, or an empty kind if there is none.  Every labelled one is also used
    respelled, and with something harmless in the span's place.
    """
    rng = np.random.default_rng(seed)
    windows, tags = [], []

    def add(before: str, span: str, after: str, kind: str) -> None:
        room = max(0, 64 - len(span))
        left = min(len(before), int(rng.integers(0, room + 1)))
        text = (before[len(before) - left :] + span + after)[:64].ljust(64, "\n")
        y = np.zeros(64, dtype=np.int64)
        if kind:
            y[left : left + len(span)] = 2 + 2 * KINDS.index(kind)
            y[left] -= 1
        windows.append(symbols_of(text))
        tags.append(y)

    for kind in (*KINDS, ""):
        chosen = [r for r in rows if r[3] == kind][: each if kind else 2 * each]
        for text, start, end, _ in chosen:
            before, span, after = text[:start], text[start:end], text[end:]
            add(before, span, after, kind)
            if kind:
                add(before, respell(kind, span, rng), after, kind)
                add(before, harmless(rng), after, "")
    return np.array(windows, dtype=np.uint8), np.array(tags)


def _stretches(text: str | None, spans: Sequence[Span]) -> list[tuple[str, int, int, str]]:
    """A stretch of text around each labelled span that has no other near it, and
    one around a digit or the like that is in none."""
    text, out = text or "", []
    signs = (Span("", *m.span()) for m in _SIGNS.finditer(text))
    other = (m for m in signs if not any(s.start < m.end + 32 and s.end > m.start - 32 for s in spans))
    for span in [*spans, *islice(other, 1)]:
        low, high = max(0, span.start - 64), span.end + 64
        if not any(s is not span and s.start < high and s.end > low for s in spans):
            out.append((text[low:high], span.start - low, span.end - low, span.kind))
    return out


def labelled_by_patterns(text: Column | str) -> Column:
    """Column ``array<struct<kind, start, end>>``: labelled spans to train on,
    where nobody has labelled any by hand."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def label(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in pattern_spans(t or "")] for t in texts], dtype=object)

    return label(text)


def fit_tagger(
    docs: DataFrame, *, text: str = "text", spans: str = "spans", documents: int = 20_000, per_kind: int = 200
) -> Tagger | None:
    """Train the network on labelled spans, an array of ``kind``, ``start`` and
    ``end`` in characters.

    About ``documents`` rows are looked through, chosen by a hash, and at most
    ``per_kind`` spans of each kind are used.  None if these have no span.
    """

    @F.pandas_udf("array<struct<text:string,start:int,end:int,kind:string>>")
    def stretches(texts: pd.Series, labels: pd.Series) -> pd.Series:
        names = ("text", "start", "end", "kind")
        made = []
        for t, given in zip(texts, labels):
            known = [] if given is None else [Span(s["kind"], s["start"], s["end"]) for s in given]
            made.append([dict(zip(names, row, strict=True)) for row in _stretches(t, known)])
        return pd.Series(made, dtype=object)

    chosen = bounded_sample(docs.select(text, spans), documents, text)
    rows = chosen.select(F.explode(stretches(text, spans)).alias("s")).select("s.*").limit(4 * documents).collect()
    if not any(r.kind for r in rows):
        return None
    order = sorted(map(tuple, rows), key=lambda r: zlib.crc32(r[0].encode("utf-8", "replace")))
    return train(*examples(order, each=per_kind))


def personal_data_in(text: Column | str, tagger: Tagger | None) -> Column:
    """Column ``SPANS``: the personal data in each whole text, by kind in the
    order of ``KINDS`` and then by start, in characters, with ``added`` true for
    what only the network finds.

    Null and empty texts have none.  Without a ``tagger`` only patterns are used.
    """

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "added")
        for batch in batches:
            found = find_spans(tagger, list(batch))
            yield pd.Series([[dict(zip(names, span, strict=True)) for span in each] for each in found], dtype=object)

    return find(text)
