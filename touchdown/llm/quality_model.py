"""Quality classifier: a convolutional network over bytes, in numpy.

Filters eight bytes wide slide over the whole text.  Their largest responses
are pooled over overlapping chunks, a small layer judges every chunk, and the
mean over all chunks gives one probability for the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.storage import text_session

WIDTH = 8
FILTERS = 16
HIDDEN = 16
#: A chunk is two neighbouring blocks, so chunks overlap by half.
BLOCK = 256
#: About so many labelled documents are drawn to learn from.
SAMPLE = 3000
#: Blocks whose filter responses are held at once in training.
BLOCKS_AT_ONCE = 1024
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """``filters`` (place, byte, filter) and the layers that follow."""

    filters: np.ndarray
    bias: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    def __post_init__(self):
        self.pairs = None

    def __getstate__(self):
        return self.__dict__ | {"pairs": None}

    def _pair_filters(self) -> np.ndarray:
        """Responses to two neighbouring bytes at once, which halves the look-ups."""
        if self.pairs is None:
            f = self.filters.astype(np.float32)
            self.pairs = (f[0::2, :, None] + f[1::2, None, :]).reshape(WIDTH // 2, 1 << 16, -1)
        return self.pairs

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for every text; each byte of it is looked at."""
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        blocks = np.array([max(1, -(-len(d) // BLOCK)) for d in data])
        size = np.array([len(d) for d in data])
        begin = np.cumsum(size + WIDTH) - size - WIDTH
        raw = np.frombuffer((b"\0" * WIDTH).join([*data, b""]), dtype=np.uint8)
        double = raw[:-1].astype(np.int32) << 8 | raw[1:]
        turn = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = np.repeat(begin, blocks) + turn * BLOCK
        end = np.minimum(start + BLOCK, np.repeat(begin + np.maximum(size, 1), blocks))
        pooled, pairs = np.empty((len(start), self.filters.shape[2]), np.float32), self._pair_filters()
        for at in range(0, len(start), 256):
            s, e = start[at:at + 256], end[at:at + 256]
            span = np.arange(s[0], e[-1])
            reply = pairs[0][double[span]]
            for j in range(1, WIDTH // 2):
                reply += pairs[j][double[np.minimum(span + 2 * j, len(double) - 1)]]
            edges = np.stack([s, e], 1).ravel()[:-1] - s[0]
            pooled[at:at + 256] = np.maximum.reduceat(reply, edges, axis=0)[::2]
        chunks = pooled.copy()
        inner = turn < np.repeat(blocks, blocks) - 1
        chunks[inner] = np.maximum(pooled[inner], pooled[1:][inner[:-1]])
        hidden = np.maximum(np.tanh(chunks + self.bias) @ self.inner + self.inner_bias, 0)
        mean = np.add.reduceat(hidden, np.cumsum(blocks) - blocks, axis=0) / blocks[:, None]
        return 1 / (1 + np.exp(-(mean @ self.outer + self.outer_bias[0])))


def fit_quality_model(texts: list[str], labels: list[int], epochs: int = 8, seed: int = 5) -> QualityModel:
    """Weights by stochastic gradient steps (Adam) on the log loss; each epoch sees every byte of every text.

    With fewer than two kinds of label the model answers the labels' mean.
    """
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, dtype=float)
    base = (y.sum() + 1) / (len(y) + 2)
    p = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), np.full(FILTERS, -0.5), rng.normal(0, 0.3, (FILTERS, HIDDEN)),
         np.full(HIDDEN, 0.1), rng.normal(0, 0.3, HIDDEN), np.array([np.log(base / (1 - base))])]
    if len(set(labels)) < 2:
        p[4] = np.zeros(HIDDEN)
        return QualityModel(*p)
    data = [np.frombuffer(t.encode("utf-8", "replace") + b"\0" * (2 * BLOCK + WIDTH), dtype=np.uint8) for t in texts]
    blocks = [max(1, -(-(len(d) - 2 * BLOCK - WIDTH) // BLOCK)) for d in data]
    m, v, step = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p], 0
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(data)), max(1, len(data) // 48)):
            starts = [np.arange(blocks[i]) * BLOCK for i in batch]
            owner = np.repeat(np.arange(len(batch)), [len(s) for s in starts])
            seen = np.concatenate([data[i][s[:, None] + np.arange(BLOCK + WIDTH)] for i, s in zip(batch, starts)])
            left = np.concatenate([max(1, len(data[i]) - 2 * BLOCK - WIDTH) - s for i, s in zip(batch, starts)])
            pooled, place = np.empty((len(seen), FILTERS)), np.empty((len(seen), FILTERS), int)
            taps = p[0].astype(np.float32)
            for at in range(0, len(seen), BLOCKS_AT_ONCE):
                some = slice(at, at + BLOCKS_AT_ONCE)
                reply = taps[0][seen[some, :BLOCK]]
                for j in range(1, WIDTH):
                    reply += taps[j][seen[some, j:j + BLOCK]]
                reply[np.arange(BLOCK) >= left[some, None]] = -1e9
                place[some] = reply.argmax(axis=1)
                pooled[some] = reply.max(axis=1)
            after = np.append(owner[1:] == owner[:-1], False)
            source = np.arange(len(owner))[:, None] + (after[:, None] & (np.roll(pooled, -1, 0) > pooled))
            z = np.tanh(np.take_along_axis(pooled, source, 0) + p[1])
            a = z @ p[2] + p[3]
            h = np.maximum(a, 0)
            count = np.bincount(owner)[:, None]
            mean = np.stack([np.bincount(owner, h[:, k]) for k in range(HIDDEN)], 1) / count
            out = 1 / (1 + np.exp(-(mean @ p[4] + p[5][0])))
            d_out = (out - y[batch]) / len(batch)
            d_a = (d_out[:, None] * p[4] / count)[owner] * (a > 0)
            d_z = (d_a @ p[2].T) * (1 - z ** 2)
            d_filters = np.zeros_like(p[0])
            f = np.broadcast_to(np.arange(FILTERS), source.shape)
            at = place[source, f]
            for j in range(WIDTH):
                np.add.at(d_filters[j], (seen[source, at + j], f), d_z)
            slopes = [d_filters, d_z.sum(0), z.T @ d_a, d_a.sum(0), mean.T @ d_out, np.array([d_out.sum()])]
            step += 1
            rate = 0.01 * (1 - 0.8 * epoch / epochs)
            for x, g, m_x, v_x in zip(p, slopes, m, v):
                m_x += 0.1 * (g - m_x)
                v_x += 0.005 * (g * g - v_x)
                x -= rate * (m_x / (1 - 0.9 ** step)) / (np.sqrt(v_x / (1 - 0.995 ** step)) + 1e-8)
    return QualityModel(*p)


def sample_labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> pd.DataFrame:
    """About ``rows`` labelled documents, chosen by the hash of the key, to the driver.

    The ids are drawn first, so only their texts are joined.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label).distinct()
    share = rows / max(labels.count(), 1)
    chance = (F.xxhash64(F.lit("quality"), F.col(key)).bitwiseAND((1 << 40) - 1)) / float(1 << 40)
    drawn = labels.where(chance < share)
    return (docs.select(key, F.col(text).alias("text")).join(F.broadcast(drawn), key)
            .select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"), F.col(label).alias("label"))
            .toPandas().sort_values(["key", "label", "text"]))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """Adds ``score`` to the columns ``carry`` (by default the key alone).

    A null text counts as empty, and an empty one gets a score too.  Repeated
    rows score alike, and an empty table gives an empty result.
    """
    spark = text_session(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)
    carry = [key] if carry is None else carry

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = batch.tolist()
            yield pd.Series(np.concatenate([
                shared.value.score(rows[i:i + 100]) for i in range(0, len(rows), 100)] or [np.zeros(0)]))

    scored = F.pandas_udf(judge, "double")
    return docs.select(*[F.col(f"`{c}`") for c in carry], scored(F.col(text)).alias("score"))


def select_documents(docs: DataFrame, model: QualityModel, text: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, that score at least ``threshold``."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text).alias("text"))
    scored = score_quality(row, model, text="text", carry=["doc"])
    return scored.where(F.col("score") >= threshold).select("doc.*")
