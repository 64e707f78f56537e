"""Finding and collapsing repetitions: stretches of words that repeat with a
period, as text has that a model generated in a loop.

All places where the same words follow form an interval of the sorted suffixes,
and longer common beginnings are intervals within it. The intervals are joined
from the longest on. Each occurrence in them carries its class, the word on its
left. Two neighbouring occurrences of different classes that meet in an
interval are a maximal pair: the words they share can be extended to neither
side. If they are close enough together for what they share, they are a run
with their distance as its period, and every run is found once, in this way.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron.llm.per_text import with_results

_RUN = ("start", "length", "period")
_MIX = np.random.default_rng(1).integers(1, 1 << 62, 64) * 2 + 1


def _suspects(words: list[bytes], span: int) -> np.ndarray:
    """Where ``span`` words start that the text has twice or more. Hashes that
    agree by chance only bring places that the sorting sorts out."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    n = len(words) - span + 1
    sums = sum(hashes[k:k + n] * _MIX[k] for k in range(span))
    if np.diff(np.sort(sums)).all():
        return np.zeros(0, np.int64)
    order = np.argsort(sums)
    same = np.concatenate(([False], np.diff(sums[order]) == 0, [False]))
    return np.sort(order[same[1:] | same[:-1]])


def _suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and how many words each shares with
    the one before it."""
    n, k = len(text), 1
    ranks = [np.unique(text, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:n - k] = ranks[-1][k:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
        k *= 2
    order = np.argsort(ranks[-1])
    one, other = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks[:-1]):
        rank = np.append(rank, -1)
        step = np.where(rank[one] == rank[other], k // 2, 0)
        one, other, k = np.minimum(one + step, n), np.minimum(other + step, n), k // 2
    return order, np.append(0, one - order[:-1])


def runs(words: list[bytes], least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start and period: a stretch of
    ``least_words`` and more words that holds its smallest period
    ``least_repeats`` times or more and ends where the period does."""
    # What two occurrences one period apart share.
    shared = max(1, min(len(_MIX), *(max(least_words - q, (least_repeats - 1) * q) for q in range(1, least_words + 1))))
    if len(words) < least_words or not len(at := _suspects(words, shared)):
        return []
    # Only suspects can share that many words. They are sorted without the text
    # between them, in whose place stand words that occur once.
    at = np.unique(np.concatenate([at + k for k in range(shared)]))
    ids: dict[bytes, int] = {}
    text = np.fromiter((ids.setdefault(words[i], len(ids)) for i in at.tolist()), np.int64, len(at))
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    text = np.insert(text, gaps, len(ids) + np.arange(len(gaps)))
    at = np.insert(at, gaps, -1)
    order, common = _suffixes(text)
    joins = np.flatnonzero(common >= shared)
    joins = joins[np.argsort(-common[joins], kind="stable")]
    places = at[order].tolist()
    # An interval is known by its first and last suffix.
    intervals: dict[int, tuple[int, int, list[int]]] = {}
    found = []

    def pair(x: int, y: int, depth: int) -> None:
        q = y - x
        if (least_repeats - 1) * q <= depth and q + depth >= least_words and (x == 0 or words[x - 1] != words[y - 1]):
            found.append((x, q + depth, q))

    for i, depth in zip(joins.tolist(), common[joins].tolist()):
        first, _, left = intervals.get(i - 1) or (i - 1, i - 1, [places[i - 1]])
        _, last, right = intervals.get(i) or (i, i, [places[i]])
        few, many = (left, right) if len(left) < len(right) else (right, left)
        before, spots = -1, [bisect(many, x) for x in few]
        for k, (x, spot) in enumerate(zip(few, spots)):
            if spot and many[spot - 1] > before:
                pair(many[spot - 1], x, depth)
            if spot < len(many) and (k + 1 == len(few) or many[spot] < few[k + 1]):
                pair(x, many[spot], depth)
            before = x
        if len(few) > 8:
            many += few
            many.sort()
        else:
            for x in few:
                insort(many, x)
        intervals[first] = intervals[last] = (first, last, many)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], found: Sequence[tuple[int, int, int]]) -> bytes:
    """The words without those that repeat a run's first period."""
    kept, done = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in found):
        if stop > done:
            kept += words[done:max(done, start)]
            done = stop
    return b" ".join(kept + words[done:])


def with_runs(docs: DataFrame, keep: Sequence[str], text_column: str = "text", least_words: int = 6,
              least_repeats: int = 4) -> DataFrame:
    """``keep`` and the ``runs`` of each text, with their start and length in
    words and their period, and the text ``collapsed``: its words with one
    blank between them, each run cut to its first period.

    Words end at blanks and the white space of ASCII. Null and empty texts have
    no runs and collapse to empty ones. Equal rows give equal results. Columns
    of ``keep`` named runs or collapsed are replaced.
    """
    def search(text: str) -> tuple[list[dict[str, int]], str]:
        words = text.encode().split()
        found = runs(words, least_words, least_repeats)
        return [dict(zip(_RUN, run)) for run in found], _collapsed(words, found).decode()

    results = T.StructType.fromDDL(f"runs array<struct<{', '.join(f'{n}: bigint' for n in _RUN)}>>, collapsed string")
    kinds = [pa.list_(pa.struct([(n, pa.int64()) for n in _RUN])), pa.string()]
    return with_results(docs, keep, text_column, results, kinds, search)


def summary(found: DataFrame) -> DataFrame:
    """The results of ``with_runs`` in short: the number of runs, the longest
    one (of equal ones the first, then that of the smallest period) with how
    often it repeats in thousandths, and digests of all runs and of the
    collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rest = [c for c in found.columns if c not in ("runs", "collapsed")]
    return found.withColumn("longest", longest).select(
        *rest, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
