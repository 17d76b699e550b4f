"""Periodic runs: stretches of a text that repeat a passage again and again.

A run of period p that covers p words twice meets the grid of multiples of p,
and there the word p places on is the same.  The grids of all periods together
have about n log n points.  How far the equality reaches from such a point to
both sides comes from longest common extensions, answered with a difference
cover: among any two places, both can be moved by the same few words to
sampled places, and the sampled suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.storage import text_session

#: Shorter repeats are no runs.
MIN_LENGTH = 12
#: Every distance modulo 13 is a difference of two members.
COVER, MODULUS = (0, 1, 3, 9), 13
#: Words and grid points handled at once in a worker.
WORDS_AT_ONCE = 300_000
POINTS_AT_ONCE = 1_000_000


def _shifts() -> np.ndarray:
    """For the remainders of two places, the fewest words that bring both to sampled places."""
    member = np.isin(np.arange(MODULUS), COVER)
    steps = np.arange(MODULUS)
    return np.array([[np.flatnonzero(member[(a + steps) % MODULUS] & member[(b + steps) % MODULUS])[0]
                      for b in range(MODULUS)] for a in range(MODULUS)])


SHIFTS = _shifts()


def _names(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of the columns, and each row's rank among the distinct ones."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return order, rank


class CommonExtensions:
    """Answers how many words are equal from two places of a sequence on.

    Only suffixes that begin at sampled places are sorted, by doubling over
    blocks of 13 words; the common blocks of neighbours in that order go to a
    sparse table of minima.  A query compares up to 12 words to reach samples,
    looks up the common blocks, and compares the words of the block that differs.
    ``words`` must end in a word of its own.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        # Places beyond the end hold words that occur nowhere else.
        self.words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(3 * MODULUS)])
        blocks = n // MODULUS + 1
        places = (np.arange(blocks)[:, None] * MODULUS + np.array(COVER)).ravel()
        self.slot = np.full(MODULUS, -1)
        self.slot[list(COVER)] = np.arange(len(COVER))
        order, rank = _names([self.words[places + k] for k in range(MODULUS)])
        levels, step = [rank], len(COVER)
        while rank.max(initial=0) + 1 < len(rank) and step < len(rank):
            later = np.full(len(rank), -1)
            later[:-step] = rank[step:]
            order, rank = _names([rank, later])
            levels.append(rank)
            step *= 2
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [self._common_blocks(order[:-1], order[1:], levels)]
        while 2 << len(self.minima) - 1 <= len(self.minima[0]):
            half, last = 1 << len(self.minima) - 1, self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _common_blocks(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Equal blocks from the samples ``a`` and ``b`` on, the largest power of two first."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            names = np.append(levels[level], [-1, -2])
            at, bt = (np.minimum(x + found * len(COVER), len(names) - 2 + k) for k, x in enumerate((a, b)))
            found += (names[at] == names[bt]).astype(np.int64) << level
        return found

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, ``most`` of them at the utmost."""
        found, open_ = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(open_):
            at = found[open_]
            open_ = open_[self.words[a[open_] + at] == self.words[b[open_] + at]]
            found[open_] += 1
            open_ = open_[found[open_] < most[open_]]
        return found

    def query(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from the places ``a`` and ``b``, which differ, on."""
        shift = SHIFTS[a % MODULUS, b % MODULUS]
        found = self._compare(a, b, shift)
        far = np.flatnonzero(found == shift)
        x, y = (p[far] + shift[far] for p in (a, b))
        i, j = (self.rank[p // MODULUS * len(COVER) + self.slot[p % MODULUS]] for p in (x, y))
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp(high - low)[1] - 1
        blocks = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            of = level == k
            blocks[of] = np.minimum(self.minima[k][low[of]], self.minima[k][high[of] - (1 << int(k))])
        jump = blocks * MODULUS
        found[far] += jump + self._compare(x + jump, y + jump, np.full(len(far), MODULUS))
        return found


def _grid_points(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grids whose word returns one period later, with their periods, in blocks.

    A run has at least ``max(p, 12 - p)`` such words in a row, so a grid with that step meets it.
    Points in a shorter row of equal words are left out.
    """
    places, periods, waiting = [], [], 0
    for p in range(1, longest // 2 + 1):
        step = max(p, MIN_LENGTH - p)
        met = np.flatnonzero(words[:len(words) - p:step] == words[p::step]) * step
        places.append(met)
        periods.append(np.full(len(met), p))
        waiting += len(met)
        if waiting > POINTS_AT_ONCE or p == longest // 2:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, waiting = [], [], 0


def _in_long_rows(words: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether at least six words in a row around ``at``, itself among them, return one period later."""
    row, need = np.ones(len(at), np.int64), MIN_LENGTH // 2
    for direction in (1, -1):
        open_ = np.arange(len(at))
        for k in range(1, need):
            x = at[open_] + direction * k
            y = x + period[open_]
            inside = (x >= 0) & (y < len(words))
            open_ = open_[inside][words[x[inside]] == words[y[inside]]]
            row[open_] += 1
    return row >= need


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of all runs, sorted, of a sequence of numbered words.

    Several texts may follow one another, each closed by a word of its own;
    ``longest`` is the length of the longest text.  A run is a stretch that no
    neighbouring word extends, of at least twelve words and two of its smallest
    periods.
    """
    found, forward, backward, n = [np.zeros((0, 3), np.int64)], None, None, len(words)
    for at, period in _grid_points(words, longest):
        near = _in_long_rows(words, at, period)
        at, period = at[near], period[near]
        if not len(at):
            continue
        if forward is None:
            forward, backward = CommonExtensions(words), CommonExtensions(np.append(words[::-1], words.max() + 1))
        ahead = forward.query(at, at + period)
        behind = backward.query(n - 1 - at, n - 1 - at - period) - 1
        rows = np.stack([at - behind, ahead + behind + period, period], axis=1)
        found.append(np.unique(rows[rows[:, 1] >= np.maximum(MIN_LENGTH, 2 * period)], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch also shows with multiples of its smallest period, which comes first.
    return runs[np.concatenate([[True], np.any(runs[1:, :2] != runs[:-1, :2], axis=1)])[:len(runs)]]


def _dropped(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in some run behind its first period."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(depth)[:n] > 0


def _judge(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """Runs and collapsed text of every text, given their words."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = pa.array([w for text in texts for w in text], pa.large_binary()).dictionary_encode()
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = np.full(sizes.sum() + len(texts), -1)
    words[starts + sizes] = len(flat.dictionary) + np.arange(len(texts))
    words[words < 0] = flat.indices.to_numpy(zero_copy_only=False)
    runs = find_runs(words, int(sizes.max()))
    first = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    for k, text in enumerate(texts):
        own = runs[first[k]:first[k + 1]] - [starts[k], 0, 0]
        if len(own):
            text = [w for w, gone in zip(text, _dropped(own, len(text)).tolist()) if not gone]
        yield [dict(zip(("start", "length", "period"), r)) for r in own.tolist()], b" ".join(text)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, runs, collapsed`` of every row.

    ``runs`` lists ``start, length, period`` of each run, counted in words and
    sorted; ``collapsed`` is the text with only the first period of every run,
    its words joined by one space.  Words are stretches without ASCII white
    space.  A null or empty text has no runs and collapses to an empty one;
    rows without a key and repeated rows are treated like any other.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, block, size = 0, [], 0
            for at, text in enumerate(batch["text"]):
                block.append((text or "").encode("utf-8", "replace").split())
                size += len(block[-1])
                if size >= WORDS_AT_ONCE or at + 1 == len(batch):
                    runs, collapsed = zip(*_judge(block))
                    yield pd.DataFrame({"key": batch["key"].iloc[first:at + 1], "runs": runs,
                                        "collapsed": [c.decode("utf-8") for c in collapsed]})
                    first, block, size = at + 1, [], 0

    text_session(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    found = docs.mapInPandas(judge, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, "
                                    "collapsed string")
    return found.withColumnRenamed("key", key)
