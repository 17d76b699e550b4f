"""Importance resampling: draws the documents that look most like a target corpus.

Texts become counts of hashed features, runs of one or two words.  A feature's
bucket gains where the target holds it more often than the documents do, and a
document weighs the mean gain of its features.  Gumbel noise seeded by the id
turns the largest weights into a sample without replacement.

The hash is the features' CRC-32.  A batch's distinct features are grouped by
length into matrices of bytes, one row each, and a whole matrix moves through
the checksum column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.llm.storage import stored, text_session

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Words handled at once in a worker.
WORDS_AT_ONCE = 1_000_000
#: Features with more bytes are rare; each gets its checksum alone instead of a matrix with hardly a row.
LONGEST_IN_MATRIX = 256

#: Bytes of words, A-Z in lower case; all bytes between words become a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_of_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the slices of ``data``, a row of bytes, that begin at ``starts``."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    ends = np.flatnonzero(np.diff(lengths[order], append=-1)) + 1
    begin = 0
    for end in ends:
        rows = order[begin:end]
        begin, length = end, int(lengths[rows[0]])
        if length > LONGEST_IN_MATRIX:
            found[rows] = [zlib.crc32(data[s:s + length]) for s in starts[rows]]
            continue
        matrix = data[starts[rows][None, :] + np.arange(length)[:, None]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def _first_places(codes: np.ndarray, n: int) -> np.ndarray:
    """Where each of the codes 0 to ``n - 1`` occurs first."""
    first = np.zeros(n, np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return first


def _bucketed(texts: list[bytes], n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every feature of the texts, whose words are joined by one space."""
    data = np.frombuffer(b" ".join(t for t in texts if t), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))[:n_words.sum()]
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[data != 32])]).dictionary_encode()
    word = letters.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), n_words)
    joined = np.flatnonzero(text[1:] == text[:-1])
    pair, pairs = pd.factorize(word[joined] * len(letters.dictionary) + word[joined + 1])
    one, two = _first_places(word, len(letters.dictionary)), joined[_first_places(pair, len(pairs))]
    begin = np.concatenate([starts[one], starts[two]])
    crc = crc32_of_slices(data, begin, np.concatenate([ends[one], ends[two + 1]]) - begin)
    return np.concatenate([text, text[joined]]), (crc % BUCKETS).astype(np.int64)[np.concatenate([word, len(one) + pair])]


def _text_blocks(texts: pd.Series) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Neighbouring texts in blocks of bounded size: the first one's number, their normalised bytes and numbers of words."""
    first, block, sizes, waiting = 0, [], [], 0
    for at, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").translate(NORMAL).split()
        block.append(b" ".join(words))
        sizes.append(len(words))
        waiting += len(words)
        if waiting >= WORDS_AT_ONCE or at + 1 == len(texts):
            yield first, block, np.array(sizes)
            first, block, sizes, waiting = at + 1, [], [], 0


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, block, n_words in _text_blocks(batch["text"]):
                total += np.bincount(_bucketed(block, n_words)[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counted = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the buckets' shares of the target and of the source, one added to each."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_features, weight`` of every row; the weight is the floored mean gain, 0 without features."""
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block, n_words in _text_blocks(batch["text"]):
                number, bucket = _bucketed(block, n_words)
                n = n_words + np.maximum(n_words - 1, 0)
                total = np.zeros(len(block), np.int64)
                np.add.at(total, number, gains[bucket])
                yield pd.DataFrame({"key": batch["key"].iloc[first:first + len(block)], "n_words": n_words,
                                    "n_features": n, "weight": total // np.maximum(n, 1)})

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInPandas(judge, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key)


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variable that depends on the key alone; null for a null key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def draw_highest(scored: DataFrame, eligible: Column, percent: int = DRAWN_PERCENT, key: str = "doc_id") -> DataFrame:
    """``scored`` with a ``rank``, from 1 on, for the highest ``percent`` of the eligible rows; null for the others.

    Ties in ``score`` go to the smaller key.  Scores are whole thousandths, so
    there are some ten thousand distinct ones whatever the number of rows: a table of their counts
    gives every score its first rank, and only rows of one score are sorted together.
    """
    scored = scored.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
    counts = stored(scored.where("eligible").groupBy("score").agg(F.count("*").alias("n")), "scores")
    wanted = percent * (counts.agg(F.sum("n")).first()[0] or 0) // 100
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    reached = counts.select("score", above.alias("above")).where(F.col("above") < wanted)
    placed = scored.join(F.broadcast(reached.withColumn("eligible", F.lit(True))), ["score", "eligible"], "left")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(key))
    drawn = placed.where("above IS NOT NULL").withColumn("rank", rank.cast("long"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = placed.where("above IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).drop("above", "eligible")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``key, n_words, n_features, weight, score, rank`` of every row of ``docs``.

    Of the documents with ``min_words`` words or more, ``percent`` percent are
    drawn and have a rank.  A null text counts as empty.  Rows without a key get
    no score and cannot be drawn; repeated rows are drawn one by one.  Empty
    tables are fine: without documents the result is empty, and without a
    target all features that are frequent in the documents lose.
    """
    text_session(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    weighed = stored(weigh(docs, gains, key, text), "weights")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(key)))
    return draw_highest(scored, (F.col("n_words") >= min_words) & F.col("score").isNotNull(), percent, key)
