"""Removal of word passages that an earlier document already holds.

Fixed-block anchors: every document is cut into non-overlapping blocks of
words, the reference blocks. A repeat of ``min_words`` words always holds one
whole reference block of the document it also occurs in, so probing the
blocks with every rolling window of that length finds each repeat. Hits are
then extended: the ``min_words`` windows around them are compared, and those
that match merge into maximal repeats.

Two exchanges of hashes do this, both by ranges of hash values (see
``chunks``). Full windows count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import covered, hash_words, maybe_repeated, order_by, pack_sorted, runs, unpack_sorted, window_hashes
from starloom.llm.chunks import CHUNK_BYTES, by_range, deal_into_chunks

_LAST = np.iinfo(np.int64).max


class _Chunk:
    """The words of a chunk's documents, one after the other."""

    def __init__(self, table: pa.Table) -> None:
        self.ids = table.column("id").to_pylist()
        texts = table.column("text").cast(pa.large_binary()).to_pylist()
        self.words = [t.split() if t else [] for t in texts]
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.ends = np.cumsum(sizes)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *(hash_words(w, len(w)) for w in self.words)])
        order = np.array([_LAST if i is None else i for i in self.ids], np.int64)
        self.doc = np.repeat(order, sizes)  # of each word; no id sorts last
        self.row = np.repeat(np.arange(len(sizes)), sizes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of each window that lies in one document."""
        h = window_hashes(self.hashes, size)
        inside = np.flatnonzero(self.row[: len(h)] == self.row[size - 1 :][: len(h)]) if len(h) else np.empty(0, np.int64)
        return h[inside], inside

    def blocks(self, size: int, starts: np.ndarray) -> np.ndarray:
        """Which of the windows at ``starts`` are reference blocks."""
        first = np.concatenate(([0], self.ends))[self.row[starts]]
        return (starts - first) % size == 0


def _firsts(s: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array starts."""
    return np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1]))) if len(s) else np.empty(0, np.int64)


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 13,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Each row's id, ``n_words``, ``n_removed``, ``kept_text`` and ``spans``.

    A word goes if a run of ``min_words`` words that covers it also occurs in
    a document with a smaller id. Words are what ASCII white space separates;
    ``spans`` are the removed runs as word positions ``start`` and ``end``
    (exclusive), and ``kept_text`` is what remains, joined by single spaces.

    A null or empty text has no words and an empty ``kept_text``. Repeated
    ids count as one document. A row without an id counts as later than every
    document with one, and not as a source for other such rows. Other columns
    are ignored; an empty table gives an empty result.
    """
    block = (min_words + 1) // 2
    parts, bits = deal_into_chunks(docs, id_col, text_col, chunk_bytes)
    down = np.uint64(32 - bits)  # of a block's hash the range and 32 more bits travel

    def keys_of(chunk: _Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        h, starts = chunk.windows(block)
        order = order_by(h, 32 + bits)
        values = h[order] >> down
        first = _firsts(values)
        return order, first, values[first] << down, starts

    def probe(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        order, first, values, starts = keys_of(chunk)
        reference = np.logical_or.reduceat(chunk.blocks(block, starts)[order], first) if len(first) else np.empty(0, bool)
        rows = by_range(values, bits)
        short = ((values >> down) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return pa.table({
            "part": pa.array([r for r, _, _ in rows], pa.int64()),
            "chunk": pa.array([table.column("chunk")[0].as_py()] * len(rows), pa.int64()),
            "keys": pa.array([pack_sorted(short[a:b]) for _, a, b in rows], pa.binary()),
            "blocks": pa.array([_bits(reference[a:b]) for _, a, b in rows], pa.binary()),
        })

    def match_blocks(table: pa.Table) -> pa.Table:
        """Reference blocks that windows of two chunks or more equal."""
        keys = [unpack_sorted(k, np.uint32) for k in table.column("keys").to_pylist()]
        sizes = [len(k) for k in keys]
        every = np.concatenate(keys).astype(np.uint64) << np.uint64(32)
        order = order_by(every, 32)
        first = _firsts(every[order])
        reference = np.concatenate([_flags(b, n) for b, n in zip(table.column("blocks").to_pylist(), sizes, strict=True)])
        hit = np.logical_or.reduceat(reference[order], first)
        counts = np.diff(np.append(first, len(order)))
        shared = np.empty(len(order), bool)
        shared[order] = np.repeat(hit & (counts > 1), counts)
        found = np.split(shared, np.cumsum(sizes)[:-1])
        some = [i for i, f in enumerate(found) if f.any()]
        return pa.table({
            "part": table.column("part").combine_chunks().take(pa.array(some, pa.int64())),
            "chunk": table.column("chunk").combine_chunks().take(pa.array(some, pa.int64())),
            "hits": pa.array([_bits(found[i]) for i in some], pa.binary()),
        })

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        """The full windows around hits, each with the first document here that has it."""
        chunk = _Chunk(table) if table.num_rows else None
        if chunk is None:
            return _NO_WINDOWS
        order, first, values, starts = keys_of(chunk)
        shared = np.zeros(len(values), bool)
        told = dict(zip(hits.column("part").to_pylist(), hits.column("hits").to_pylist(), strict=True))
        for r, a, b in by_range(values, bits):
            if r in told:
                shared[a:b] = _flags(told[r], b - a)
        hit = np.zeros(len(chunk.hashes) + 1, np.int64)
        hit[starts[order[np.repeat(shared, np.diff(np.append(first, len(order))))]] + 1] = 1
        before = np.cumsum(hit)  # hits that start before each word
        h, at = chunk.windows(min_words)
        near = before[at + min_words - block + 1] > before[at]
        h, at = h[near], at[near]
        order = np.lexsort((chunk.doc[at], h))
        first = _firsts(h[order])
        values, docs_here = h[order][first], chunk.doc[at][order][first]
        rows = by_range(values, bits)
        return pa.table({
            "part": pa.array([r for r, _, _ in rows], pa.int64()),
            "chunk": pa.array([table.column("chunk")[0].as_py()] * len(rows), pa.int64()),
            "keys": pa.array([pack_sorted(values[a:b]) for _, a, b in rows], pa.binary()),
            "docs": pa.array([_pack_docs(docs_here[a:b]) for _, a, b in rows], pa.binary()),
        })

    def match_windows(table: pa.Table) -> pa.Table:
        """For each chunk, the windows that an earlier document elsewhere has."""
        keys = [unpack_sorted(k, np.uint64) for k in table.column("keys").to_pylist()]
        docs_there = np.concatenate([_unpack_docs(d) for d in table.column("docs").to_pylist()])
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        first = _firsts(every[order])
        least = np.minimum.reduceat(docs_there[order], first)
        later = np.empty(len(order), bool)
        later[order] = np.repeat(least, np.diff(np.append(first, len(order)))) < docs_there[order]
        out = [k[f] for k, f in zip(keys, np.split(later, np.cumsum([len(k) for k in keys])[:-1]), strict=True)]
        some = [i for i, k in enumerate(out) if len(k)]
        return pa.table({
            "chunk": table.column("chunk").combine_chunks().take(pa.array(some, pa.int64())),
            "keys": pa.array([pack_sorted(out[i]) for i in some], pa.binary()),
        })

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _NO_RESULT
        chunk = _Chunk(table)
        h, at = chunk.windows(min_words)
        elsewhere = np.concatenate([np.empty(0, np.uint64), *(unpack_sorted(k, np.uint64) for k in repeats.column("keys").to_pylist())])
        told = np.isin(h, elsewhere)
        here = maybe_repeated(h)
        here = here[np.lexsort((chunk.doc[at[here]], h[here]))]
        first = _firsts(h[here])
        counts = np.diff(np.append(first, len(here)))
        doc = chunk.doc[at[here]]
        told[here] |= np.repeat(told[here[first]], counts) | (doc > np.repeat(doc[first], counts))
        removed = covered(at[told], min_words, len(chunk.hashes))
        kept, spans, lost = [], [], []
        for words, end in zip(chunk.words, chunk.ends.tolist(), strict=True):
            own = removed[end - len(words) : end]
            lost.append(int(own.sum()))
            kept.append(b" ".join(compress(words, ~own) if lost[-1] else words))
            spans.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in runs(own)), strict=True)] if lost[-1] else [])
        return pa.table([
            pa.array(chunk.ids, pa.int64()), pa.array([len(w) for w in chunk.words], pa.int64()), pa.array(lost, pa.int64()),
            pa.array(kept, pa.binary()).cast(pa.string()), pa.array(spans, _RESULT.field("spans").type),
        ], schema=_RESULT)

    probes = parts.groupBy("chunk").applyInArrow(probe, "part long, chunk long, keys binary, blocks binary")
    hits = probes.groupBy("part").applyInArrow(match_blocks, "part long, chunk long, hits binary")
    windows = parts.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(extend, "part long, chunk long, keys binary, docs binary")
    repeats = windows.groupBy("part").applyInArrow(match_windows, "chunk long, keys binary")
    out = parts.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        remove, "id long, n_words long, n_removed long, kept_text string, spans array<struct<start: long, end: long>>"
    )
    return out.withColumnRenamed("id", id_col)


def _pack_docs(docs: np.ndarray) -> bytes:
    """Ids as small references to their distinct values."""
    ids, at = np.unique(docs, return_inverse=True)
    return np.int64(len(ids)).tobytes() + ids.tobytes() + at.astype(np.uint16 if len(ids) <= 1 << 16 else np.uint32).tobytes()


def _unpack_docs(data: bytes) -> np.ndarray:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    return np.frombuffer(data, np.int64, n, 8)[np.frombuffer(data, np.uint16 if n <= 1 << 16 else np.uint32, -1, 8 + 8 * n)]


_NO_WINDOWS = pa.table({"part": pa.array([], pa.int64()), "chunk": pa.array([], pa.int64()), "keys": pa.array([], pa.binary()), "docs": pa.array([], pa.binary())})
_RESULT = pa.schema([
    ("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
_NO_RESULT = _RESULT.empty_table()
