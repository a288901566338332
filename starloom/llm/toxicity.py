"""A convolutional text classifier for toxicity, trained in numpy.

Words are embedded through a hashed table, as the sum of the word's own entry
and those of its beginnings, so that inflected and compound forms of a word
share what was learnt about it. Filters of several widths slide over the
words, the strongest two responses of each filter in a document are kept (a
second one tells a habit from a chance), and a logistic layer turns these into
a score. The decision threshold is calibrated
for each language, which is recognised from the text itself, and scores are
shifted so that the threshold is always 0.5.

The model is fitted on a bounded sample of labelled rows and then sent to all
tasks, which score whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starloom.llm.arrays import hash_words
from starloom.llm.texts import map_texts

TRAINING_ROWS = 8_000
TABLE_BITS = 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STRONGEST = 2  # responses kept of each filter
BEGINNINGS = (7, 8)  # bytes
EPOCHS = 6
BATCH = 64

# Frequent function words, by which a text's language is recognised.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for on with this be are at as",
    "fr": "le la les des et un une est que pour dans qui sur pas par du",
    "de": "der die und das den von zu mit sich des auf ist im dem nicht ein",
    "es": "el los las que y en un una por con no para su al del es",
}
_SEPARATORS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.decode("utf-8", "replace").lower().encode().translate(_SEPARATORS).split() if text else []


class Vocabulary:
    """The distinct words of some texts, and where they stand."""

    def __init__(self, texts: Sequence[bytes | None]) -> None:
        words = [words_of(t) for t in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        h = np.concatenate([np.empty(0, np.uint64), *(hash_words(w, len(w)) for w in words)])
        every = [w for ws in words for w in ws]
        distinct, first, self.at = np.unique(h, return_index=True, return_inverse=True)
        known = [every[i] for i in first.tolist()]
        self.language = np.array([_LANGUAGE_OF.get(w, -1) for w in known], np.int64)
        beginnings = [hash_words([w[:n] for w in known], len(known)) for n in BEGINNINGS]
        self.entries = np.stack([distinct, *beginnings], axis=1) >> np.uint64(64 - TABLE_BITS)
        self.entries = self.entries.astype(np.int32)
        self.at = self.at.astype(np.int32)

    def languages(self) -> np.ndarray:
        """For each text the language most of its function words belong to."""
        counts = np.zeros((len(self.sizes), len(FUNCTION_WORDS)), np.int64)
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        spoken = self.language[self.at]
        np.add.at(counts, (row[spoken >= 0], spoken[spoken >= 0]), 1)
        return np.where(counts.any(axis=1), counts.argmax(axis=1), len(FUNCTION_WORDS))


_LANGUAGE_OF: dict[bytes, int] = {}
for _i, _words in enumerate(FUNCTION_WORDS.values()):
    for _w in _words.split():
        _LANGUAGE_OF.setdefault(_w.encode(), _i)


@dataclass
class Model:
    """Embeddings, filters (by width), the logistic layer and thresholds."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def pooled(self, v: Vocabulary, locate: bool = False) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The strongest responses of each filter in each text, at least 0,
        and, to learn from, where they are (-1: nowhere)."""
        embedded = self.table[v.entries].sum(axis=1)
        ends = np.cumsum(v.sizes)
        shape = (STRONGEST, len(v.sizes), FILTERS)
        best = {w: np.zeros(shape, np.float32) for w in WIDTHS}
        places = {w: np.full(shape, -1) for w in WIDTHS}
        for width, filters in self.filters.items():
            parts = [np.ascontiguousarray((embedded @ f).T) for f in filters]
            long = np.flatnonzero(v.sizes >= width)
            if not len(long):
                continue
            starts = (ends - v.sizes)[long]
            across = (ends[v.sizes > 0][:, None] - np.arange(1, width)).ravel()
            for unit in range(FILTERS):
                response = parts[0][unit].take(v.at)
                for j in range(1, width):
                    response[:-j] += parts[j][unit].take(v.at[j:])
                response[across[across >= 0]] = 0  # such a window would run into the next text
                for k in range(STRONGEST):
                    top = best[width][k, :, unit]
                    top[long] = np.maximum(np.maximum.reduceat(response, starts), 0)
                    if locate or k + 1 < STRONGEST:
                        at = np.flatnonzero(response == np.repeat(np.where(top > 0, top, np.inf).astype(np.float32), v.sizes))
                        text, first = np.unique(np.searchsorted(ends, at, side="right"), return_index=True)
                        places[width][k, text, unit] = at[first]
                        response[at[first]] = 0
        return np.concatenate([b for w in WIDTHS for b in best[w]], axis=1), places

    def logits(self, v: Vocabulary) -> np.ndarray:
        return self.pooled(v)[0] @ self.weights + self.bias

    def scores(self, texts: Sequence[bytes | None]) -> np.ndarray:
        v = Vocabulary(texts)
        return _logistic(self.logits(v) - self.shifts[v.languages()])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _first_table(batches: list[tuple[Vocabulary, np.ndarray]], rng: np.random.Generator) -> np.ndarray:
    """Embeddings to start from: how far an entry's share of toxic texts lies
    from the mean, in standard errors, and small random numbers."""
    table = rng.normal(0, 0.05, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    seen, toxic = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    for v, labels in batches:
        row = np.repeat(np.arange(len(v.sizes)), v.sizes)
        for column in range(v.entries.shape[1]):
            pairs = np.unique(row * (1 << TABLE_BITS) + v.entries[v.at, column])
            text, entry = pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)
            seen += np.bincount(entry, minlength=len(seen))
            toxic += np.bincount(entry, labels[text], minlength=len(seen))
    mean = np.concatenate([y for _, y in batches]).mean()
    table[:, 0] = (toxic - mean * seen) / (np.sqrt(seen * mean * (1 - mean)) + 3) / 5
    return table * (seen > 0)[:, None]


def train(texts: Sequence[bytes | None], labels: Sequence[int], seed: int = 7) -> Model:
    """Fit the classifier; a fifth of the texts is kept for the thresholds.

    With labels of one kind only there is nothing to learn, and every text
    gets that label.
    """
    y = np.asarray(labels, np.float32)
    rng = np.random.default_rng(seed)
    filters = {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for f in filters.values():
        f[:, 0, :] += 1 / len(f)
    model = Model(np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32), filters, np.full(len(WIDTHS) * STRONGEST * FILTERS, 1 / (len(WIDTHS) * FILTERS), np.float32))
    if len(y) == 0 or y.min() == y.max():
        model.bias = 4.0 if len(y) and y.max() > 0 else -4.0
        return model
    order = rng.permutation(len(y))
    held, fitted = (order[: len(y) // 5], order[len(y) // 5 :]) if 0 < y[order[len(y) // 5 :]].sum() else (order, order)
    batches, kept = ([(Vocabulary([texts[i] for i in part[k : k + BATCH]]), y[part[k : k + BATCH]]) for k in range(0, len(part), BATCH)] for part in (fitted, held))
    model.table = _first_table(batches, rng)
    model.bias = -2.0
    squares: dict[str, np.ndarray] = {}

    def step(name: str, value: np.ndarray, slope: np.ndarray, rate: float) -> np.ndarray:
        """Adagrad: steps shrink with the slopes seen so far."""
        squares[name] = squares.get(name, np.float32(1e-4)) + slope**2
        return value - rate * slope / np.sqrt(squares[name])

    table_squares = np.full((1 << TABLE_BITS, 1), 1e-3, np.float32)
    share = y[fitted].mean()
    for _ in range(EPOCHS):
        for b in rng.permutation(len(batches)).tolist():
            v, target = batches[b]
            pooled, places = model.pooled(v, locate=True)
            weight = np.where(target > 0, 0.5 / share, 0.5 / (1 - share))
            error = ((_logistic(pooled @ model.weights + model.bias) - target) * weight / len(target)).astype(np.float32)
            back = error[:, None] * model.weights
            model.weights = step("weights", model.weights, pooled.T @ error + 1e-4 * model.weights, 0.05)
            model.bias = float(step("bias", np.float32(model.bias), np.float32(error.sum()), 0.05))
            for k, (width, place) in enumerate((w, p) for w in WIDTHS for p in places[w]):
                row, unit = np.nonzero(place >= 0)
                if not len(row):
                    continue
                slope = back[row, k * FILTERS + unit]
                changes = np.zeros_like(model.filters[width])
                for j in range(width):
                    entries = v.entries[v.at[place[row, unit] + j]]
                    np.add.at(changes[j].T, unit, slope[:, None] * model.table[entries].sum(axis=1))
                    into = np.repeat(slope[:, None] * model.filters[width][j][:, unit].T, entries.shape[1], axis=0)
                    touched, which = np.unique(entries.ravel(), return_inverse=True)
                    total = np.zeros((len(touched), DIMENSIONS), np.float32)
                    np.add.at(total, which, into)
                    table_squares[touched] += (total**2).mean(axis=1, keepdims=True)
                    model.table[touched] -= 0.02 * total / np.sqrt(table_squares[touched])
                model.filters[width] = step(f"filters{k}", model.filters[width], changes, 0.02)
    model.shifts = _thresholds(*map(np.concatenate, zip(*((model.logits(v), labels, v.languages()) for v, labels in kept), strict=True)))
    return model


def _thresholds(logits: np.ndarray, labels: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """By language, the middle of the range of thresholds with the fewest
    errors; all texts count a little, so that rare languages stay close."""
    out = np.zeros(len(FUNCTION_WORDS) + 1)
    cuts = np.unique(logits)
    cuts = np.concatenate(([cuts[0] - 1], (cuts[1:] + cuts[:-1]) / 2, [cuts[-1] + 1]))
    toxic, clean = np.sort(logits[labels > 0]), np.sort(logits[labels == 0])
    everywhere = np.searchsorted(toxic, cuts) + len(clean) - np.searchsorted(clean, cuts)
    for language in range(len(out)):
        own = languages == language
        toxic, clean = np.sort(logits[own & (labels > 0)]), np.sort(logits[own & (labels == 0)])
        errors = np.searchsorted(toxic, cuts) + len(clean) - np.searchsorted(clean, cuts) + 0.1 * everywhere
        best = np.flatnonzero(errors == errors.min())
        out[language] = cuts[best[len(best) // 2]]
    return out


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = TRAINING_ROWS) -> Model:
    """Train on ``max_rows`` labelled documents at most, drawn by a hash of
    their ids. Rows without an id, label or text are left out; of several
    labels for one id the highest counts."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
    drawn = known.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text")).where("_text is not null")
    rows = sorted(texts.join(F.broadcast(drawn), "_id").select("_id", "_label", "_text").toLocalIterator(), key=lambda r: (r[0], r[2]))
    return train([bytes(r[2]) for r in rows], [r[1] for r in rows])


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row`` (the columns ``keep``) and ``score``, 0 to 1, of every document.

    A score of 0.5 or more means toxic. The text alone decides, so equal texts
    score alike; null and empty texts count as texts without words. An empty
    table gives an empty result.
    """

    def scores(texts: list[bytes | None]) -> dict[str, list]:
        return {"score": model.scores(texts).astype(np.float64)}

    return map_texts(docs, text_col, list(keep), StructType([StructField("score", DoubleType())]), scores)
