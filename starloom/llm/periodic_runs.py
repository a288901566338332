"""Words that repeat with a fixed period inside one document, such as a line
pasted a hundred times or a generator stuck in a loop.

Branching-tandem test on an enhanced suffix array: two neighbouring copies of
``period`` words whose next words differ are the last square of a repetition.
Their suffixes share exactly ``period`` words, so both lie in the LCP interval
of that depth, in different children. It is enough to test the suffixes
outside the largest child, by one look into the inverse suffix array for the
suffix ``period`` words away. Rotating such a square to the left, word by word
as long as it stays a square, gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starloom.llm.arrays import mix, window_hashes
from starloom.llm.texts import map_texts

# Suffixes looked up at once.
BLOCK = 1 << 20


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of numbered words and its inverse, by doubling the
    length that suffixes are sorted by."""
    n, length = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[: n - length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))
        if rank[order[-1]] == n - 1:
            return order, rank
        length *= 2


def common_prefixes(words: np.ndarray, order: np.ndarray, rank: np.ndarray) -> list[int]:
    """How many words each suffix shares with the one before it in the order."""
    w, before, place = words.tolist(), np.append(-1, order[:-1]).tolist(), rank.tolist()
    n, shared, out = len(w), 0, [0] * len(w)
    for i in range(n):
        j = before[place[i]]
        if j < 0:
            shared = 0
            continue
        end = n - max(i, j)
        while shared < end and w[i + shared] == w[j + shared]:
            shared += 1
        out[place[i]] = shared
        shared = max(0, shared - 1)
    return out


def lcp_intervals(lcp: list[int], least: int) -> np.ndarray:
    """Depth, first and last place, and first and last place of the largest
    child, of each interval of ``least`` suffixes or more that share a word."""
    found = []
    open_ = [[-1, 0, 0, 0]]  # depth, first, largest child
    for i, depth in enumerate([*lcp[1:], -1]):
        first = i
        while open_[-1][0] > depth:
            d, left, a, b = open_.pop()
            if i - first > b - a:
                a, b = first, i
            if d and i - left + 1 >= least:
                found.append((d, left, i, a, b))
            first = left
        top = open_[-1]
        if top[0] < depth:
            open_.append([depth, first, first, i])
        elif i - first > top[3] - top[2]:
            top[2:] = first, i
    return np.array(found, np.int64).reshape(-1, 5).T


def last_squares(words: np.ndarray, min_repeats: int) -> list[tuple[int, int]]:
    """(period, end) of the last square of each stretch in which ``period``
    words occur ``min_repeats`` times in a row, by period."""
    order, rank = suffix_order(words)
    depth, first, last, a, b = lcp_intervals(common_prefixes(words, order, rank), min_repeats)
    n, found = len(words), set()
    # The places of each interval on both sides of its largest child.
    interval = np.tile(np.arange(len(depth)), 2)
    start, size = np.concatenate((first, b + 1)), np.concatenate((a - first, last - b))
    ends = np.cumsum(size)

    def inside(i: np.ndarray, of: np.ndarray) -> np.ndarray:
        place = rank[np.clip(i, 0, n - 1)]
        return (i >= 0) & (i < n) & (first[of] <= place) & (place <= last[of])

    for low in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
        nth = np.arange(low, min(low + BLOCK, int(ends[-1])))
        part = np.searchsorted(ends, nth, side="right")
        of = interval[part]
        suffix, period = order[start[part] + nth - (ends[part] - size[part])], depth[of]
        for left, other in ((suffix, suffix + period), (suffix - period, suffix - period)):
            square = inside(other, of)
            i, p, own = left[square], period[square], of[square]
            end = i + 2 * p
            branches = (end == n) | (words[np.minimum(end, n - 1)] != words[end - p])
            for k in range(1, min_repeats - 1):
                branches &= inside(i - k * p, own)
            found.update(zip(p[branches].tolist(), end[branches].tolist(), strict=True))
    return sorted(found)


def rotate_left(words: np.ndarray, start: int, period: int) -> int:
    """Where the squares that begin at ``start`` or directly before it begin."""
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def periodic_runs(words: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in a list of numbered words."""
    # A run of period p shares all but p of its words with itself, p words on. So some
    # window of this many words occurs twice; texts without one need no suffix array.
    window = min_words - min_words // min_repeats
    if len(words) < min_words:
        return []
    hashes = np.sort(window_hashes(mix(words.astype(np.uint64) + np.uint64(1)), window))
    if not (hashes[1:] == hashes[:-1]).any():
        return []
    runs, at_end = [], defaultdict(list)
    for period, end in last_squares(words, min_repeats):
        # Multiples of a period end where its own run ends.
        if any(period % p == 0 and start <= end - 2 * period for start, p in at_end[end]):
            continue
        start = rotate_left(words, end - min_repeats * period, period)
        if end - start >= min_words:
            runs.append((start, end - start, period))
            at_end[end].append((start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = 24, min_repeats: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The periodic runs of each text, and the text with one period of each:
    ``row`` (a struct of the columns ``keep``), ``n_words``, ``runs`` (a list
    of ``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``.

    Words are what white space separates. A run is a stretch of at least
    ``min_words`` words (2 or more) in which its smallest period fits
    ``min_repeats`` times (2 or more), as long as it can be. Runs may overlap. A
    word goes if it lies in any run behind that run's first period; the others
    are joined by single spaces. A null or empty text has no words, no runs and
    an empty ``collapsed``. Each row is judged by itself, so repeated rows,
    ties and rows without an id need no rule, and an empty table gives an empty
    result. A task holds one text at a time, about 200 bytes for each word.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run needs at least two words and two repeats")
    run = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])
    results = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(run)), StructField("collapsed", StringType())])

    def collapse(texts: list[bytes | None]) -> dict[str, list]:
        out = {"n_words": [], "runs": [], "collapsed": []}
        for text in texts:
            words, numbers = (text or b"").split(), {}
            runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), min_words, min_repeats)
            out["n_words"].append(len(words))
            out["runs"].append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            if runs:
                gone = np.zeros(len(words), bool)
                for s, n, p in runs:
                    gone[s + p : s + n] = True
                words = [words[i] for i in np.flatnonzero(~gone).tolist()]
            out["collapsed"].append(b" ".join(words))
        return out

    return map_texts(docs, text_col, list(keep), results, collapse)
