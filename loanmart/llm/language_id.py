"""Language identification by a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows; each
filter's highest answer in the window goes to a softmax over the languages. A
text's answer is the mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.llm.words import text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows of each language that are learned from, at most.
SAMPLE = 2500
UNKNOWN = "und"

#: Input symbols: 0 nothing, 1 any ASCII sign that is no letter, then the letters
#: without their case, then each byte of longer characters.
SYMBOL = np.ones(256, np.int64)
SYMBOL[ord("a"):ord("z") + 1] = SYMBOL[ord("A"):ord("Z") + 1] = np.arange(2, 28)
SYMBOL[128:] = np.arange(28, 156)
SYMBOLS = 156


@dataclass
class Model:
    languages: list[str]
    filters: dict[int, np.ndarray]  # width: (place, symbol, filter)
    weights: np.ndarray             # (feature, language)
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Answers of all filters at all places, by width: (window, place, filter).

        Two neighbouring symbols are looked up at once, in tables made from the filters.
        """
        two, three, four = (self.filters[w] for w in WIDTHS)
        pair = lambda f, k: (f[k][:, None, :] + f[k + 1][None, :, :]).reshape(SYMBOLS * SYMBOLS, FILTERS)
        pairs = windows[:, :-1] * SYMBOLS + windows[:, 1:]
        return [pair(two, 0)[pairs],
                pair(three, 0)[pairs[:, :-1]] + three[2][windows[:, 2:]],
                pair(four, 0)[pairs[:, :-2]] + pair(four, 2)[pairs[:, 2:]]]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.probabilities(np.concatenate([r.max(axis=1) for r in self.responses(windows[k:k + 256])], axis=1))
                 for k in range(0, len(windows), 256)]
        return np.concatenate(parts)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over whole texts as symbols, the text each belongs to, and its filled length."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[:-1][text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    place = start[:, None] + np.arange(WINDOW)
    inside = place < offsets[1:][text][:, None]
    symbols = np.append(SYMBOL[data], 0)
    return np.where(inside, symbols[np.minimum(place, len(data))], 0), text, inside.sum(axis=1)


def fit(texts: list[str], languages: list[str], steps: int = 600, seed: int = 7) -> Model:
    """Train on labelled texts by stochastic gradient steps (Adam)."""
    names = sorted(set(languages))
    windows, text, _ = windows_of(*text_bytes(pa.array(texts, pa.string())))
    place = {name: k for k, name in enumerate(names)}
    label = np.array([place[x] for x in languages])[text]
    rng = np.random.default_rng(seed)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    model = Model(names, {w: small(w, SYMBOLS, FILTERS) for w in WIDTHS},
                  small(len(WIDTHS) * FILTERS, len(names)), np.zeros(len(names), np.float32))
    values = [*model.filters.values(), model.weights, model.bias]
    mean, spread, n = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], np.arange(128)
    for step in range(1, steps + 1):
        rows = rng.integers(len(windows), size=len(n))
        x = windows[rows]
        answers = model.responses(x)
        best = [r.argmax(axis=1) for r in answers]
        features = np.concatenate([r.max(axis=1) for r in answers], axis=1)
        error = model.probabilities(features)
        error[n, label[rows]] -= 1
        error /= len(n)
        back = error @ model.weights.T
        slopes = []
        for i, w in enumerate(WIDTHS):
            slope, part = np.zeros_like(model.filters[w]), back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(w):
                np.add.at(slope[k], (x[n[:, None], best[i] + k], np.arange(FILTERS)[None, :]), part)
            slopes.append(slope)
        for v, m, s, g in zip(values, mean, spread, [*slopes, features.T @ error, error.sum(axis=0)]):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> Model | None:
    """Learn from a sample of labelled texts: up to SAMPLE windows of each language.

    The sample is spread evenly by the key's hash. Each text gives one window, or
    up to eight where there are few texts, from places that the hash decides.
    None if nothing is labelled.
    """
    labelled = labelled.where(F.col(language).isNotNull() & F.col(text).rlike("\\p{L}"))
    counts = labelled.groupBy(language).count().collect()
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for row in counts for x in (row[0], SAMPLE / row[1])))
    draws = labelled.withColumn("_share", F.try_element_at(share, F.col(language))).where(
        F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003 < F.col("_share"))
    places = draws.withColumn("_draw", F.explode(F.expr("sequence(1, cast(greatest(1, least(8, _share)) as int))")))
    place = F.pmod(F.xxhash64(key, "_draw"), F.greatest(F.length(text) - WINDOW // 2, F.lit(1))) + 1
    rows = places.select(
        F.substring(F.col(text), place.cast("int"), F.lit(WINDOW)).alias("text"), F.col(language).alias("language")
    ).orderBy("text", "language").collect()
    return fit([r.text for r in rows], [r.language for r in rows])


def language_of(model: Model | None, text: str = "text") -> Column:
    """struct<language, score> of a text column, over the whole text.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    kind = "struct<language:string,score:double>"
    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
            total = np.zeros((last - first, len(model.languages)))
            # A very long text goes through in stretches of whole windows.
            for start in range(int(offsets[first]), max(int(offsets[last]), int(offsets[first]) + 1), 1 << 20):
                end = min(start + (1 << 20), int(offsets[last])) if last == first + 1 else int(offsets[last])
                at = np.clip(offsets[first:last + 1], start, end) - start
                windows, text, filled = windows_of(data[start:end], at)
                np.add.at(total, text, model.predict(windows) * np.maximum(filled, 1)[:, None])
                if end == offsets[last]:
                    break
            best.append(total.argmax(axis=1))
            score.append(total.max(axis=1) / total.sum(axis=1))
            first = last
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.minimum(np.concatenate(score), 1.0))], ["language", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.when(F.col(text).rlike("\\p{L}"), F.arrow_udf(predict, kind)(text)).otherwise(nothing)
