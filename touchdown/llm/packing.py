"""Packing tokenized documents into training sequences by minimum bin slack.

Documents longer than a sequence fill whole sequences first.  What remains of
each document waits in a pool.  For every sequence, dynamic programming over a
bitset of reachable sums picks the remaining lengths that fill it best; if a
gap is left, one more document is cut to close it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchdown.llm.storage import text_session

SEQUENCE = 4096
END_OF_TEXT = 2
#: Remainders that wait for a sequence in one task.
POOL = 192
#: Distinct words, and distinct parts of words, whose ids one Python worker remembers at most.
REMEMBERED = 700_000
#: Words of western letters, digits and ASCII marks other than the apostrophe, and the parts that they fall in.
PLAIN = re.compile(r"[0-9A-Za-zÀ-ÖØ-öø-ÿ!-&(-/:-@\[-`{-~]*")
CLOSING = ".,;:!?)]}-\""
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")


class WordTokenizer:
    """Token ids of texts, with the ids of words remembered.

    For tokenizers that drop white space, a text's ids are those of its words,
    one after the other.  Plain words fall in runs of letters, digits and runs
    of marks, and these parts go straight to the merges.  Texts that hold an
    added token, such as an end mark, are left to the tokenizer as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            plain = part if part.isascii() else part.translate(self.as_bytes)
            found = self.parts[part] = array("I", [t.id for t in self.merges.tokenize(plain)]).tobytes()
        return found

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(CLOSING)
        if letters.isascii() and letters.isalpha():
            known = self._part(letters.lower())
            return known if letters == word else known + self._part(word[len(letters):])
        if PLAIN.fullmatch(word):
            return b"".join(map(self._part, PARTS.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        words = text.replace("\n", " ").split(" ")
        for w in set(words).difference(self.words):
            self.words[w] = self._word(w)
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32)
        self.words, self.parts = _newer_half(self.words), _newer_half(self.parts)
        return ids


def _newer_half(known: dict) -> dict:
    """``known``, without the half that was learned first once it holds too much."""
    return known if len(known) <= REMEMBERED else dict(islice(known.items(), len(known) // 2, None))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in a Python worker."""
    return WordTokenizer(path)


def fullest(lengths: list[int], room: int) -> list[int]:
    """Positions of the lengths whose sum comes closest to ``room`` without passing it.

    Equal lengths are one item with a count, split into powers of two; the
    sums that each step reaches are bits of one integer, and going back
    through the steps tells how many of each length are used.
    """
    by_length: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        if 0 < n <= room:
            by_length.setdefault(n, []).append(i)
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for n in sorted(by_length, reverse=True):
        left, take = min(len(by_length[n]), room // n), 1
        while left:
            take = min(take, left)
            steps.append((n, take, reached))
            reached |= reached << (n * take) & mask
            left -= take
            take *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for n, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [by_length[n].pop() for _ in range(take)]
            total -= n * take
    return chosen


class Packer:
    """Fills sequences from a pool of document remainders and hands out their pieces."""

    def __init__(self, first_sequence: int, size: int = SEQUENCE):
        self.size, self.sequence, self.pool, self.pieces = size, first_sequence, [], []

    def _emit(self, parts: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in parts:
            self.pieces.append((key, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, key, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for at in range(0, whole, self.size):
            self._emit([(key, at, ids[at:at + self.size], len(ids))])
        if whole < len(ids):
            self.pool.append((key, whole, ids[whole:], len(ids)))
        if len(self.pool) >= POOL:
            while len(self.pool) > POOL // 2 and self.waiting() >= self.size:
                self._fill(self.size)

    def waiting(self) -> int:
        return sum(len(p[2]) for p in self.pool)

    def _fill(self, room: int) -> None:
        """One sequence of exactly ``room`` tokens: the longest that fits, the best companions, and a cut for any gap."""
        lengths = [len(p[2]) for p in self.pool]
        longest = max((n for n in lengths if n <= room), default=0)
        chosen = {lengths.index(longest)} if longest else set()
        chosen |= set(fullest([0 if i in chosen else n for i, n in enumerate(lengths)], room - longest))
        parts = [self.pool[i] for i in sorted(chosen)]
        self.pool = [p for i, p in enumerate(self.pool) if i not in chosen]
        gap = room - sum(len(p[2]) for p in parts)
        while gap:
            key, start, ids, total = self.pool.pop()
            parts.append((key, start, ids[:gap], total))
            if len(ids) > gap:
                self.pool.append((key, start + gap, ids[gap:], total))
            gap -= min(gap, len(ids))
        self._emit(parts)

    def finish(self) -> None:
        """The last, shorter sequences get lengths that are powers of two, which need no padding."""
        while left := self.waiting():
            self._fill(self.size if left >= self.size else 1 << (left.bit_length() - 1))


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """The pieces of documents that make up the packed sequences.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` its place in the document, ``offset`` its place in sequence
    ``sequence_id``, ``doc_tokens`` the document's length with its end token.
    Each task packs the documents that it reads, so nothing is shuffled.
    Null and empty texts are a single end token.  Repeated rows and null keys
    are packed as they come.

    ``tokenizer`` is the path of a tokenizer file that drops white space; it
    must exist on every worker.
    """
    text_session(docs.sparkSession)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokenizer(tokenizer).encode
        packer = Packer(TaskContext.get().partitionId() << 40, size)

        def taken() -> pd.DataFrame:
            pieces, packer.pieces = packer.pieces, []
            return pd.DataFrame(pieces, columns=[c.split()[0] for c in columns])

        for batch in batches:
            keys = [None if pd.isna(k) else k if isinstance(k, str) else int(k) for k in batch["key"]]
            for k, content in zip(keys, batch["text"]):
                packer.add(k, np.append(encode(content or ""), np.uint32(END_OF_TEXT)))
                if len(packer.pieces) >= 2000:
                    yield taken()
        packer.finish()
        yield taken()

    kind = docs.schema[key].dataType.simpleString()
    columns = [f"key {kind}", "start long", "length long", "ids binary", "doc_tokens long", "sequence_id long", "offset long"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(fill, ", ".join(columns)).withColumnRenamed("key", key)
