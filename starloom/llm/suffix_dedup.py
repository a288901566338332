"""Exact removal of repeated byte strings through Burrows-Wheeler transforms.

Every window of ``min_bytes`` bytes holds a smallest hashed gram, which equal
windows share. Runs of windows with the same smallest gram form a piece, and
pieces go where their gram's hash says, so equal windows always meet. Pieces
whose gram occurs once in the corpus are never sent.

Where pieces meet, they are sorted in shards, each of which gives a
Burrows-Wheeler transform. The shards are then merged without sorting their
suffixes again: starting from the shards one after the other, each pass
reorders the interleave by the symbols that stand before each suffix, which
sorts it by that many symbols more. Neighbours that a pass tells apart have a
shorter common prefix than it has reached, so after ``min_bytes`` symbols the
intervals left are the repeated windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import mix, order_by, pack_sorted, runs, sliding_minimum, unpack_sorted
from starloom.llm.chunks import CHUNK_BYTES, by_range, deal_into_chunks

SHARD_BYTES = 1 << 18
PASS_SYMBOLS = 5
_LAST = np.iinfo(np.int64).max
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE_BITS = np.uint64(23)
_BLOCK = 1 << 22


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` bytes, put together from halves."""
    step = np.uint64(0x9E3779B97F4A7C15)
    power, have, whole, covers, shift = _BYTES[data], 1, None, 0, np.uint64(1)
    while True:
        if size & have:
            whole = power if whole is None else whole[: len(power) - covers] * step + power[covers:]
            covers += have
        if covers == size:
            return mix(whole)
        power = power[: len(power) - have] * (step + shift) + power[have:] if len(power) > have else power[:0]
        have *= 2
        shift += np.uint64(2)


def _smallest(data: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the first smallest gram in each window of ``data``."""
    hashes, places = [], []
    for start in range(0, max(0, len(data) - window + 1), _BLOCK):
        h = _grams(data[start : start + _BLOCK + window - 1], gram)
        packed = (h & ~((np.uint64(1) << _PLACE_BITS) - np.uint64(1))) | np.arange(len(h), dtype=np.uint64)
        least = sliding_minimum(packed, window - gram + 1)
        hashes.append(least >> _PLACE_BITS)
        places.append((least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64) + start)
    return (np.concatenate(hashes), np.concatenate(places)) if hashes else (np.empty(0, np.uint64), np.empty(0, np.int64))


class _Chunk:
    """The bytes of a chunk's distinct documents in order, and their pieces."""

    def __init__(self, table: pa.Table, window: int) -> None:
        texts = table.column("text").cast(pa.large_binary()).to_pylist()
        ids = table.column("id").to_pylist()
        self.rows = list(zip(ids, (t or b"" for t in texts), strict=True))
        self.docs = sorted(set(self.rows), key=lambda d: (d[0] is None, d[0] or 0, d[1]))
        sizes = np.array([len(t) for _, t in self.docs], np.int64)
        self.ends = np.cumsum(sizes)
        self.data = b"".join(t for _, t in self.docs)
        self.order = np.array([_LAST if i is None else i for i, _ in self.docs], np.int64)
        h, place = _smallest(np.frombuffer(self.data, np.uint8), window, max(1, window // 3))
        valid = np.ones(len(h), bool)
        for end, n in zip(self.ends.tolist(), sizes.tolist(), strict=True):
            valid[max(end - min(n, window - 1), 0) : end] = False
        new = np.concatenate(([True], (place[1:] != place[:-1]) | (valid[1:] != valid[:-1]))) if len(h) else valid
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(h))
        keep = valid[starts]
        self.starts, self.stops = starts[keep], ends[keep] + window - 1
        self.keys = mix(h[self.starts])
        self.grams = place[self.starts] - self.starts


def _firsts(s: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1]))) if len(s) else np.empty(0, np.int64)


class _Shard:
    """The sorted suffixes of some strings, each closed by a zero byte and
    read in a circle, and what stands before them."""

    def __init__(self, strings: list[bytes]) -> None:
        sizes = np.array([len(s) + 1 for s in strings], np.int64)
        self.text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        self.size = np.repeat(sizes, sizes)
        self.base = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.which = np.repeat(np.arange(len(sizes)), sizes)
        self.at = np.arange(len(self.text)) - self.base
        rank, reach, bits = self._symbols(3, 0), 3, 24
        n_bits = len(self.text).bit_length()
        while True:
            order = order_by(rank << np.uint64(64 - bits), bits)
            sorted_rank = rank[order]
            new = np.concatenate(([0], np.cumsum(sorted_rank[1:] != sorted_rank[:-1])))
            if reach > sizes.max() or new[-1] == len(order) - 1:
                break
            place = np.empty(len(order), np.uint64)
            place[order] = new
            rank, bits = (place << np.uint64(n_bits)) | place[self._moved(reach)], 2 * n_bits
            reach *= 2
        self.suffixes = order
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))

    def _moved(self, by: int) -> np.ndarray:
        at = self.at + by
        if abs(by) < self.size.min():  # one turn at most, which is cheaper than a division
            at += self.size * (at < 0)
            at -= self.size * (at >= self.size)
            return self.base + at
        return self.base + at % self.size

    def _symbols(self, count: int, by: int) -> np.ndarray:
        """``count`` bytes from ``by`` places onwards, as one number."""
        out = np.zeros(len(self.text), np.uint64)
        for i in range(count):
            out = (out << np.uint64(8)) | self.text[self._moved(by + i)]
        return out

    def transform(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """For each sorted suffix the ``count`` symbols before it, and the
        rank of the suffix that starts with them."""
        return self._symbols(count, -count)[self.suffixes], self.rank[self._moved(-count)[self.suffixes]]


def repeated_windows(strings: list[bytes], window: int, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, offset and interval of each window of ``window`` bytes; equal
    windows, and only those, have the same interval."""
    shards, batch, size, first = [], [], 0, 0
    firsts = []
    for i, s in enumerate(strings):
        batch.append(s)
        size += len(s) + 1
        if size >= shard_bytes or i == len(strings) - 1:
            shards.append(_Shard(batch))
            firsts.append(first)
            batch, size, first = [], 0, i + 1
    bases = np.cumsum([0, *(len(s.text) for s in shards)])
    n = int(bases[-1])
    merged, interval = np.arange(n), np.zeros(n, np.int64)
    steps = [PASS_SYMBOLS] * (window // PASS_SYMBOLS) + [window % PASS_SYMBOLS] * (window % PASS_SYMBOLS > 0)
    count = 0
    for step in steps:
        if step != count:
            count = step
            parts = [s.transform(count) for s in shards]
            symbols = np.concatenate([p[0] for p in parts])
            before = np.concatenate([p[1] + b for p, b in zip(parts, bases, strict=False)])
        now = symbols[merged]
        order = order_by(now << np.uint64(64 - 8 * count), 8 * count)
        now, old = now[order], interval[order]
        merged = before[merged][order]
        interval = np.concatenate(([0], np.cumsum((now[1:] != now[:-1]) | (old[1:] != old[:-1]))))
    which = np.concatenate([s.which[s.suffixes] + f for s, f in zip(shards, firsts, strict=True)])[merged]
    offset = np.concatenate([s.at[s.suffixes] for s in shards])[merged]
    full = offset + window < np.concatenate([s.size[s.suffixes] for s in shards])[merged]
    return which[full], offset[full], interval[full]


def _comparable(strings: list[bytes], keys: list[int], grams: list[int], window: int) -> np.ndarray:
    """The pieces that can share a window with another one: they have the same
    gram, and the same bytes next to it on the side where at least half of the
    window's other bytes lie."""
    gram = max(1, window // 3)
    side = (window - gram + 1) // 2
    seen: dict[tuple[int, bytes, bytes], int] = {}
    possible = set()
    for i, (s, key, at) in enumerate(zip(strings, keys, grams, strict=True)):
        before, after = s[max(0, at - side) : at], s[at + gram : at + gram + side]
        for near in ((key, before, b""), (key, b"", after)):
            if len(near[1]) + len(near[2]) == side and seen.setdefault(near, i) != i:
                possible.update((i, seen[near]))
    return np.array(sorted(possible), np.int64)


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 100, chunk_bytes: int = CHUNK_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each row's id, ``n_bytes``, ``n_removed``, ``kept`` (binary) and
    ``spans``, the maximal removed runs of bytes (``end`` is exclusive).

    A byte goes if a string of ``min_bytes`` bytes that covers it also starts
    earlier, in a document with a smaller id or earlier in the same one. Texts
    are taken in UTF-8, and what is kept may end within a character.

    A null or empty text has no bytes. Rows that repeat id and text count as
    one document and give equal results; different texts of one id count as
    documents in the order of their bytes, and rows without an id come last.
    Other columns are ignored; an empty table gives an empty result.
    """
    parts, bits = deal_into_chunks(docs, id_col, text_col, chunk_bytes)
    down = np.uint64(32 - bits)

    def grouped(chunk: _Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = order_by(chunk.keys, 32 + bits)
        values = chunk.keys[order] >> down
        first = _firsts(values)
        return order, first, values[first] << down

    def ask(table: pa.Table) -> pa.Table:
        _, _, values = grouped(_Chunk(table, min_bytes))
        rows = by_range(values, bits)
        short = ((values >> down) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return pa.table({
            "part": pa.array([r for r, _, _ in rows], pa.int64()),
            "chunk": pa.array([table.column("chunk")[0].as_py()] * len(rows), pa.int64()),
            "keys": pa.array([pack_sorted(short[a:b]) for _, a, b in rows], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        """Grams that two chunks or more have."""
        keys = [unpack_sorted(k, np.uint32) for k in table.column("keys").to_pylist()]
        every = np.concatenate(keys).astype(np.uint64) << np.uint64(32)
        order = order_by(every, 32)
        counts = np.diff(np.append(_firsts(every[order]), len(order)))
        shared = np.empty(len(order), bool)
        shared[order] = np.repeat(counts > 1, counts)
        found = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
        some = [i for i, f in enumerate(found) if f.any()]
        return pa.table({
            "part": table.column("part").combine_chunks().take(pa.array(some, pa.int64())),
            "chunk": table.column("chunk").combine_chunks().take(pa.array(some, pa.int64())),
            "shared": pa.array([np.packbits(found[i]).tobytes() for i in some], pa.binary()),
        })

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Pieces whose gram occurs more than once, each distinct one with all its places."""
        if not table.num_rows:
            return _PIECES.empty_table()
        chunk = _Chunk(table, min_bytes)
        order, first, values = grouped(chunk)
        counts = np.diff(np.append(first, len(order)))
        shared = counts > 1
        told = dict(zip(answers.column("part").to_pylist(), answers.column("shared").to_pylist(), strict=True))
        ranges = by_range(values, bits)
        for r, a, b in ranges:
            if r in told:
                shared[a:b] |= np.unpackbits(np.frombuffer(told[r], np.uint8), count=b - a).astype(bool)
        out = []
        bounds = np.append(first, len(order))
        sent = np.repeat(shared, counts)
        for r, a, b in ranges:
            pieces = np.sort(order[bounds[a] : bounds[b]][sent[bounds[a] : bounds[b]]])
            if not len(pieces):
                continue
            starts = chunk.starts[pieces]
            known: dict[bytes, int] = {}
            which = [known.setdefault(chunk.data[s:e], len(known)) for s, e in zip(starts.tolist(), chunk.stops[pieces].tolist(), strict=True)]
            key_of, gram_of = np.zeros(len(known), np.uint64), np.zeros(len(known), np.uint32)
            key_of[which], gram_of[which] = chunk.keys[pieces], chunk.grams[pieces]
            owners = chunk.order[np.searchsorted(chunk.ends, starts, side="right")]
            out.append((r, list(known), key_of.tobytes(), gram_of.tobytes(), np.array(which, np.uint32).tobytes(), starts.astype(np.uint32).tobytes() if chunk.ends[-1] < 1 << 32 else starts.tobytes(), owners.tobytes()))
        me = table.column("chunk")[0].as_py()
        return pa.table([pa.array(c, f.type) for c, f in zip(([r[0] for r in out], [me] * len(out), *([r[i] for r in out] for i in range(1, 7))), _PIECES, strict=True)], schema=_PIECES)

    def compare(table: pa.Table) -> pa.Table:
        """Where each chunk's bytes repeat earlier ones."""
        known: dict[bytes, int] = {}
        keys: list[int] = []
        grams: list[int] = []
        which, chunk, start, owner = [], [], [], []
        for c, texts, k, g, w, s, o in zip(*(table.column(x).to_pylist() for x in _PIECES.names[1:]), strict=True):
            own = np.empty(len(texts), np.int64)
            for i, (text, key, gram) in enumerate(zip(texts, np.frombuffer(k, np.uint64).tolist(), np.frombuffer(g, np.uint32).tolist(), strict=True)):
                own[i] = known.setdefault(text, len(known))
                if own[i] == len(keys):
                    keys.append(key)
                    grams.append(gram)
            w = np.frombuffer(w, np.uint32)
            which.append(own[w])
            chunk.append(np.full(len(w), c))
            start.append(np.frombuffer(s, np.uint32 if len(s) == 4 * len(w) else np.int64).astype(np.int64))
            owner.append(np.frombuffer(o, np.int64))
        which, chunk, start, owner = (np.concatenate(x) for x in (which, chunk, start, owner))
        order = np.lexsort((start, chunk, owner, which))
        which, chunk, start, owner = which[order], chunk[order], start[order], owner[order]
        first = _firsts(which)  # the earliest place of each distinct piece
        strings = list(known)
        length = np.array([len(s) for s in strings])
        copies = np.ones(len(which), bool)
        copies[first] = False
        gone = [(chunk[copies], start[copies], length[which[copies]])]
        mixed = _comparable(strings, keys, grams, min_bytes)
        if len(mixed):
            piece, offset, interval = repeated_windows([strings[i] for i in mixed], min_bytes, shard_bytes)
            place = first[mixed[piece]]
            where = start[place] + offset
            order = np.lexsort((where, chunk[place], owner[place], interval))
            later = np.ones(len(order), bool)
            later[_firsts(interval[order])] = False
            later = order[later]
            gone.append((chunk[place[later]], where[later], np.full(len(later), min_bytes)))
        chunk, start, length = (np.concatenate(x) for x in zip(*gone, strict=True))
        order = np.lexsort((start, chunk))
        chunk, start, stop = chunk[order], start[order], (start + length)[order]
        out = []
        for a, b in zip((f := _firsts(chunk)).tolist(), [*f[1:].tolist(), len(chunk)], strict=True) if len(chunk) else ():
            reach = np.maximum.accumulate(stop[a:b])
            new = np.flatnonzero(np.concatenate(([True], start[a + 1 : b] > reach[:-1])))
            out.append((int(chunk[a]), start[a:b][new].tobytes(), reach[np.append(new[1:], b - a) - 1].tobytes()))
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], names=["chunk", "starts", "stops"])

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _RESULT.empty_table()
        chunk = _Chunk(table, _LAST)
        edges = np.zeros(len(chunk.data) + 1, np.int32)
        for a, b in zip(repeats.column("starts").to_pylist(), repeats.column("stops").to_pylist(), strict=True):
            edges[np.frombuffer(a, np.int64)] += 1
            np.subtract.at(edges, np.frombuffer(b, np.int64), 1)
        removed = np.cumsum(edges[:-1]) > 0
        data, found = np.frombuffer(chunk.data, np.uint8), {}
        for doc, end in zip(chunk.docs, chunk.ends.tolist(), strict=True):
            own = removed[end - len(doc[1]) : end]
            lost = int(own.sum())
            kept = data[end - len(doc[1]) : end][~own].tobytes() if lost else doc[1]
            found[doc] = (lost, kept, [{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in runs(own)), strict=True)] if lost else [])
        results = [found[row] for row in chunk.rows]
        columns = ([i for i, _ in chunk.rows], [len(t) for _, t in chunk.rows], *([r[k] for r in results] for k in range(3)))
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, _RESULT, strict=True)], schema=_RESULT)

    asked = parts.groupBy("chunk").applyInArrow(ask, "part long, chunk long, keys binary")
    answers = asked.groupBy("part").applyInArrow(answer, "part long, chunk long, shared binary")
    pieces = parts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        send, "part long, chunk long, texts array<binary>, keys binary, grams binary, which binary, starts binary, owners binary"
    )
    repeats = pieces.groupBy("part").applyInArrow(compare, "chunk long, starts binary, stops binary")
    out = parts.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        remove, "id long, n_bytes long, n_removed long, kept binary, spans array<struct<start: long, end: long>>"
    )
    return out.withColumnRenamed("id", id_col)


_PIECES = pa.schema([
    ("part", pa.int64()), ("chunk", pa.int64()), ("texts", pa.list_(pa.binary())), ("keys", pa.binary()), ("grams", pa.binary()),
    ("which", pa.binary()), ("starts", pa.binary()), ("owners", pa.binary()),
])
_RESULT = pa.schema([
    ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
