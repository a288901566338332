"""Benchmark passages in training documents, found by winnowing.

Of every run of consecutive k-gram hashes the smallest is kept as a
fingerprint. Equal passages of at least ``window`` words keep equal
fingerprints, so looking up a document's fingerprints among the benchmark's
misses none. Around each match the full window is then compared.

The benchmark is indexed in blocks of bounded size, each sent to all tasks,
and documents pass through one block after the other without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starloom.llm.arrays import covered, hash_words, runs, sliding_minimum, window_hashes
from starloom.llm.texts import map_texts

BLOCK_BYTES = 16 << 20
_FILTER_BITS = 22
# ASCII letters in lower case and digits; every other ASCII character separates words.
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_LETTERS).split() if text else []


def _hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, one after the other, and the words of each."""
    words = [words_of(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    return np.concatenate([np.empty(0, np.uint64), *(hash_words(w, len(w)) for w in words)]), sizes


@dataclass
class _Length:
    """The benchmark's windows of one number of words."""

    words: int
    fingerprints: np.ndarray
    likely: np.ndarray
    windows: np.ndarray
    other: np.ndarray
    owners: list[list[str]]

    def find(self, h: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows that occur here, and which each one is."""
        least = _winnow(h, self.words)
        at = np.flatnonzero(self.likely[least >> np.uint64(64 - _FILTER_BITS)])
        at = at[np.isin(least[at], self.fingerprints)]
        at = at[row[at] == row[at + self.words - 1]]
        if not len(at):
            return at, at
        near = np.lib.stride_tricks.sliding_window_view(h, self.words)[at].ravel()
        full, other = (window_hashes(near, self.words, second)[:: self.words] for second in (False, True))
        which = np.minimum(np.searchsorted(self.windows, full), len(self.windows) - 1)
        same = (self.windows[which] == full) & (self.other[which] == other)
        return at[same], which[same]


def _winnow(h: np.ndarray, words: int) -> np.ndarray:
    """The fingerprint of each window of ``words`` words."""
    k = (words + 1) // 2
    return sliding_minimum(window_hashes(h, k), words - k + 1)


def _index(items: list[tuple[str | None, bytes | None]], window: int) -> list[_Length]:
    h, sizes = _hashes([t for _, t in items])
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = []
    for words in sorted({min(int(n), window) for n in sizes if n}):
        of_length = (sizes >= window) if words == window else (sizes == words)
        full, other, least = window_hashes(h, words), window_hashes(h, words, True), _winnow(h, words)
        at = np.flatnonzero((row[: len(full)] == row[words - 1 :]) & of_length[row[: len(full)]])
        at = at[np.argsort(full[at], kind="stable")]
        first = np.flatnonzero(np.concatenate(([True], full[at][1:] != full[at][:-1])))
        owners = [sorted({items[r][0] for r in rows} - {None}) for rows in (x.tolist() for x in np.split(row[at], first[1:]))]
        likely = np.zeros(1 << _FILTER_BITS, bool)
        prints = np.unique(least[at])
        likely[prints >> np.uint64(64 - _FILTER_BITS)] = True
        out.append(_Length(words, prints, likely, full[at][first], other[at][first], owners))
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    keep: tuple[str, ...] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``row`` (id and the columns ``keep``), ``n_words``, ``hits`` and
    ``items`` of each document.

    ``hits`` are the runs of words, ``start`` to ``end`` (exclusive), that
    ``window`` consecutive words of an item cover, and ``items`` the ids of
    the items these belong to, as strings in order. An item of fewer words
    must occur whole. Words are runs of ASCII letters, digits and characters
    beyond ASCII, with A-Z in lower case.

    Null and empty texts have no words; such items occur nowhere. Items that
    repeat an id count once, and items without one mark words but are not
    listed. Repeated documents stay. An empty benchmark hits nothing.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    results = StructType([
        StructField("n_words", LongType()),
        StructField("hits", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
        StructField("items", ArrayType(StringType())),
    ])

    def scan(index: list[_Length]):
        def find(texts: list[bytes | None]) -> dict[str, list]:
            h, sizes = _hashes(texts)
            row, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
            mask, owners = np.zeros(len(h), bool), [set() for _ in texts]
            for length in index:
                at, which = length.find(h, row)
                if len(at):
                    mask |= covered(at, length.words, len(h))
                    for r, w in np.unique(np.stack((row[at], which), 1), axis=0).tolist():
                        owners[r].update(length.owners[w])
            hits = [[]] * len(texts)
            for r in np.unique(row[mask]).tolist():
                hits[r] = [{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in runs(mask[ends[r] - sizes[r] : ends[r]])), strict=True)]
            return {"n_words": sizes.tolist(), "hits": hits, "items": [sorted(o) for o in owners]}

        return find

    columns, out = list(dict.fromkeys([id_col, *keep])), None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        index = _index([(r["item"], bytes(r["text"])) for r in part.collect()], window)
        if blocks == 1:
            return map_texts(docs, text_col, columns, results, scan(index))
        # The text travels along, and what earlier blocks found is merged in.
        source = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(text_col).alias("text"), F.lit(None).cast(results).alias("found")) if out is None else out
        passed = map_texts(source, "text", ["row", "text", "found"], results, scan(index))
        out = passed.select("row.row", "row.text", F.struct("n_words", _merged("hits"), _union("items")).alias("found"))
    return out.select("row", "found.*")


def _union(name: str):
    earlier = F.coalesce(F.col(f"row.found.{name}"), F.slice(F.col(name), 1, 0))
    return F.array_sort(F.array_union(earlier, F.col(name))).alias(name)


def _merged(name: str):
    """Runs of both lists, those that touch or overlap joined."""
    earlier = F.coalesce(F.col(f"row.found.{name}"), F.slice(F.col(name), 1, 0))
    spans = F.array_sort(F.concat(earlier, F.col(name)))

    def join(done, span):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = F.coalesce(last["end"] >= span["start"], F.lit(False))
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.slice(F.col(name), 1, 0), join).alias(name)
