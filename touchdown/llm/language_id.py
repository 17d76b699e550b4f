"""Language identification by a linear-chain conditional random field over words.

Every word gets a language label.  Its affixes, character n-grams and lexicon
entry vote for labels, learned transitions tie neighbouring words together,
and forward-backward gives each word's label probabilities.  A document's
language is the label with the most probability over all its words, so text
that switches language is judged by its larger part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import zip_longest

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.storage import text_session

#: A word; longer runs of letters, as in scripts without spaces, are several words.
LETTERS = regex.compile(r"\p{L}{1,40}")
#: Words are labelled in runs of at most this many, each a chain of its own.
CHAIN = 64
#: About so many labelled documents of each language are drawn to learn from.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"
#: Words whose scores one Python worker remembers.
REMEMBERED = 300_000


def word_features(word: str) -> list[str]:
    """Lexicon entry, prefixes and suffixes of one to three characters, and bigrams and trigrams."""
    w = f"^{word}$"
    out = ["=" + word, *("<" + w[1:1 + k] for k in (1, 2, 3)), *(">" + w[-1 - k:-1] for k in (1, 2, 3))]
    out += [w[i:i + 2] for i in range(len(w) - 1)]
    return out + [w[i:i + 3] for i in range(len(w) - 2)]


def _exp_normal(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    top = x.max(axis=-1, keepdims=True)
    e = np.exp(x - top)
    return e, top


def forward_backward(scores: np.ndarray, length: np.ndarray, start: np.ndarray, move: np.ndarray):
    """Label probabilities (chains, steps, labels) and expected moves between labels.

    Chains are padded to the same number of steps; ``length`` has the real one.
    """
    n, steps, k = scores.shape
    emit, _ = _exp_normal(scores)
    pass_on = np.exp(move)
    alpha, scale = np.empty_like(emit), np.empty((n, steps, 1))
    for t in range(steps):
        a = emit[:, t] * (np.exp(start) if t == 0 else alpha[:, t - 1] @ pass_on)
        scale[:, t] = a.sum(axis=1, keepdims=True)
        alpha[:, t] = a / scale[:, t]
    beta = np.ones((n, k))
    label, moves = np.zeros_like(emit), np.zeros((k, k))
    for t in range(steps - 1, -1, -1):
        inside = (t < length)[:, None]
        label[:, t] = np.where(inside, alpha[:, t] * beta, 0)
        if t:
            onward = emit[:, t] * beta / scale[:, t]
            moves += pass_on * (alpha[:, t - 1].T @ np.where(inside, onward, 0))
            beta = np.where(inside, onward @ pass_on.T, 1.0)
    return label, moves


@dataclass
class LanguageModel:
    """Learned weights: ``weights`` by feature and label, with start and transition scores."""

    labels: list[str]
    index: dict[str, int]
    weights: np.ndarray
    start: np.ndarray
    move: np.ndarray
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def word_scores(self, word: str) -> np.ndarray:
        found = self.known.get(word)
        if found is None:
            own = [i for i in map(self.index.get, word_features(word)) if i is not None]
            found = self.weights[own].sum(axis=0) / np.sqrt(len(own) + 1.0)
            if len(self.known) < REMEMBERED:
                self.known[word] = found
        return found

    def label_mass(self, texts: list[str | None]) -> np.ndarray:
        """For every text, the sum of its words' label probabilities."""
        places: dict[str, int] = {}
        words, counts = [], []
        for text in texts:
            found = LETTERS.findall((text or "").lower())
            words += [places.setdefault(w, len(places)) for w in found]
            counts.append(len(found))
        mass = np.zeros((len(texts), len(self.labels)))
        if not words or not self.labels:
            return mass
        table = np.array([self.word_scores(w) for w in places])
        words, counts = np.array(words), np.array(counts)
        chains = -(-counts // CHAIN)
        first = np.repeat(np.cumsum(counts) - counts, chains)
        turn = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
        begin = first + turn * CHAIN
        length = np.minimum(np.repeat(counts, chains) - turn * CHAIN, CHAIN)
        owner = np.repeat(np.arange(len(texts)), chains)
        for at in range(0, len(begin), 4096):
            part = slice(at, at + 4096)
            steps = np.minimum(begin[part, None] + np.arange(length[part].max()), len(words) - 1)
            label, _ = forward_backward(table[words[steps]], length[part], self.start, self.move)
            np.add.at(mass, owner[part], label.sum(axis=1))
        return mass


def _switching_chains(texts: list[str], labels: list[int], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Training chains over all words: half stay in one text, half swap their ends with another chain."""
    size = CHAIN // 2
    runs = [(w[i:i + size], y) for text, y in zip(texts, labels) for w in [LETTERS.findall(text.lower())]
            for i in range(0, len(w), size)]
    order, words, gold = rng.permutation(len(runs)), [], []
    for i, j in zip_longest(order[::2], order[1::2]):
        pair = [(runs[k][0], [runs[k][1]] * len(runs[k][0])) for k in (i, j) if k is not None]
        if len(pair) == 2 and rng.random() < 0.5:
            cut = int(rng.integers(1, size))
            (v, y), (w, z) = pair
            pair = [(v[:cut] + w[cut:], y[:cut] + z[cut:]), (w[:cut] + v[cut:], z[:cut] + y[cut:])]
        for chain, labelled in pair:
            words += (chain + [""] * size)[:size]
            gold += (labelled + [-1] * size)[:size]
    return words, np.array(gold).reshape(-1, CHAIN // 2)


def fit_language_model(texts: list[str], langs: list[str], epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Maximum-likelihood weights by stochastic gradient steps, from documents with one known language each."""
    rng = np.random.default_rng(seed)
    labels = sorted(set(langs))
    k = len(labels)
    words, gold = _switching_chains(texts, [labels.index(x) for x in langs], rng) if k else ([], np.zeros((0, 1), int))
    places: dict[str, int] = {}
    ids = np.array([places.setdefault(w, len(places)) for w in words], dtype=int).reshape(gold.shape)
    index: dict[str, int] = {}
    rows = [[index.setdefault(f, len(index)) for f in word_features(w)] if w else [] for w in places]
    size = np.array([len(r) for r in rows], dtype=int)
    flat, ends = np.array([i for r in rows for i in r], dtype=int), np.cumsum(size)
    model = LanguageModel(labels, index, np.zeros((len(index), k)), np.zeros(k), np.zeros((k, k)))
    if k < 2 or not len(gold):
        return model
    squares = np.full_like(model.weights, 1e-3)
    for epoch in range(epochs):
        rate = 0.3 / (1 + epoch)
        for batch in np.array_split(rng.permutation(len(gold)), max(1, len(gold) // 128)):
            used, local = np.unique(ids[batch], return_inverse=True)
            local = local.reshape(len(batch), -1)
            n = size[used]
            own = flat[np.repeat(ends[used] - n, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            word = np.repeat(np.arange(len(used)), n)
            norm = 1 / np.sqrt(n + 1.0)
            table = np.stack([np.bincount(word, model.weights[own, y], len(used)) for y in range(k)], 1) * norm[:, None]
            y, real = gold[batch], gold[batch] >= 0
            label, moves = forward_backward(table[local], real.sum(axis=1), model.start, model.move)
            wanted = np.where(real[..., None], np.eye(k)[np.maximum(y, 0)], 0)
            error = (wanted - label).reshape(-1, k)
            by_word = np.stack([np.bincount(local.ravel(), error[:, j], len(used)) for j in range(k)], 1) * norm[:, None]
            touched, spot = np.unique(own, return_inverse=True)
            slope = np.stack([np.bincount(spot, by_word[word, j], len(touched)) for j in range(k)], 1)
            squares[touched] += slope ** 2
            model.weights[touched] += rate * slope / np.sqrt(squares[touched])
            pairs = real[:, 1:] & real[:, :-1]
            seen = np.bincount((y[:, :-1] * k + y[:, 1:])[pairs], minlength=k * k).reshape(k, k)
            model.move += rate * (seen - moves) / max(1, pairs.sum())
            model.start += rate * (wanted[:, 0] - label[:, 0]).mean(axis=0)
    return model


def sample_labelled(docs: DataFrame, key: str, text: str, lang: str, per_language: int) -> pd.DataFrame:
    """About ``per_language`` documents of each language, chosen by the hash of the key, to the driver."""
    docs = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = docs.groupBy(lang).count().withColumnRenamed(lang, "of")
    chance = (F.xxhash64(F.lit("language"), F.col(key)).bitwiseAND((1 << 40) - 1)) / float(1 << 40)
    return (docs.join(F.broadcast(sizes), F.col(lang) == F.col("of")).where(chance * F.col("count") < per_language)
            .select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
            .toPandas().sort_values(["key", "text"]))


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score``, the share of the text's label probability that falls on the language.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text where the model learned no language.  Ties go to the label that
    sorts first; every row gets an answer, repeated rows too, and an empty table
    gives an empty result.
    """
    spark = text_session(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                mass = shared.value.label_mass(part["text"].tolist())
                total = mass.sum(axis=1) if mass.shape[1] else np.zeros(len(part))
                best = mass.argmax(axis=1) if mass.shape[1] else np.zeros(len(part), int)
                names = [shared.value.labels[b] if n > 0 else UNKNOWN for b, n in zip(best, total)]
                share = np.where(total > 0, mass.max(axis=1, initial=0) / np.maximum(total, 1e-300), 0.0)
                yield pd.DataFrame({"key": part["key"], "lang_pred": names, "score": np.clip(share, 0, 1)})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInPandas(label, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
