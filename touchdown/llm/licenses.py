"""Licence notices in documents, by similarity of word bigrams to licence templates."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.license_texts import TELLING, TEMPLATES
from touchdown.llm.storage import text_session

SIMILAR = 0.8
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
UNIT_END = re.compile(r"(?<=[.!?])[ \t]+|\n")


def _lowered(text: str) -> str:
    """Lower case with one spelling of "license", as long as the text itself."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return low.replace("licence", "license")


def normalised(text: str) -> list[str]:
    """Lower-case words without punctuation; years and version numbers stay."""
    return WORD.findall(_lowered(text))


class Match(NamedTuple):
    """Words ``first`` to ``last`` of a text resemble a template of the licence ``name``."""

    score: float
    name: str
    first: int
    last: int
    template: frozenset[tuple[str, str]]


class Units:
    """Where a text's words and its units, the sentences or parts of them on one line, begin and end."""

    def __init__(self, text: str):
        self.text = text
        self.words = [m.span() for m in WORD.finditer(_lowered(text))]
        breaks = [m.span() for m in UNIT_END.finditer(text)]
        self.spans = list(zip([0, *(end for _, end in breaks)], [*(start for start, _ in breaks), len(text)]))
        self.of = [bisect_right(self.spans, start, key=lambda x: x[0]) - 1 for start, _ in self.words]
        #: For every word the first word of its unit.
        self.opening: list[int] = []
        for i, unit in enumerate(self.of):
            self.opening.append(self.opening[-1] if i and self.of[i - 1] == unit else i)

    def closes(self, word: int) -> bool:
        return word + 1 == len(self.of) or self.of[word + 1] != self.of[word]

    def piece(self, first: int, last: int) -> str:
        """The text of some words, with the punctuation around them where whole units begin and end."""
        start = self.spans[self.of[first]][0] if self.opening[first] == first else self.words[first][0]
        end = self.spans[self.of[last]][1] if self.closes(last) else self.words[last][1]
        return self.text[start:end].strip()


class Templates:
    """The templates' bigram sets, each with its last bigram."""

    def __init__(self, templates: dict[str, list[str]], similar: float):
        self.similar = similar
        pairs = [(name, list(zip(w, w[1:]))) for name, texts in templates.items() for w in map(normalised, texts)]
        self.sets = [(name, frozenset(p), p[-1]) for name, p in pairs if p]
        self.all = frozenset().union(*(s for _, s, _ in self.sets))

    def scan(self, text: str | None) -> list[tuple[str, float, str]]:
        """Every licence found, its best score and the text that matched, by name.

        Compared is every run of neighbouring sentences or lines, whatever line
        and paragraph breaks lie within it.  Notices inside a sentence are found
        too, but must end as the template does: the licence's name often comes
        last, and without it one notice reads like another.  A piece with a word
        that names another licence, or a "not", is no notice of this one.
        """
        text = text or ""
        words = normalised(text)
        pairs = list(zip(words, words[1:]))
        shared = self.all.intersection(pairs)
        # A piece with Dice coefficient d or more has at least d / (2 - d) of the template's bigrams.
        likely = [t for t in self.sets if len(t[1] & shared) * (2 - self.similar) >= self.similar * len(t[1]) - 1e-9]
        if not likely:
            return []
        units = Units(text)
        found: dict[str, Match] = {}
        matches = [m for m in self._matches(pairs, units, likely) if not _denied(m, words, units)]
        for match in _strongest(matches, pairs):
            if match.name not in found or match.score > found[match.name].score:
                found[match.name] = match
        return [(name, m.score, units.piece(m.first, m.last)) for name, m in sorted(found.items())]

    def _matches(self, pairs: list[tuple[str, str]], units: Units, likely: list) -> list[Match]:
        """For every place where a piece can end, the most similar template; ties go to the name that sorts last."""
        out = []
        # Last place of every bigram so far, the latest at the end: read backwards, it shows how a piece's set grows.
        latest: dict[tuple[str, str], int] = {}
        for end, pair in enumerate(pairs):
            latest.pop(pair, None)
            latest[pair] = end
            closes = units.closes(end + 1)
            tops = [self._best_ending(latest, end, units.opening, t, t[2] == pair)
                    for t in likely if closes or t[2] == pair]
            if top := max((m for m in tops if m), key=lambda m: m[:2], default=None):
                out.append(top)
        return out

    def _best_ending(self, latest: dict, end: int, opening: list[int], template: tuple, anywhere: bool) -> Match | None:
        """The best piece that ends with the bigram ``end``; it starts with a unit, or ``anywhere``."""
        name, wanted, _ = template
        foreign = 2 * (1 - self.similar) / self.similar * len(wanted) + 1e-9
        best, n, common, at = None, 0, 0, end
        for pair, before in chain(reversed(latest.items()), [(None, -1)]):
            if n and (anywhere or opening[at] > before):
                score = 2 * common / (n + len(wanted))
                if score >= self.similar and (best is None or score > best.score):
                    best = Match(score, name, opening[at] if opening[at] > before else at, end + 1, wanted)
            n += 1
            common += pair in wanted
            at = before
            if n - common > foreign:
                break
        return best


def _denied(match: Match, words: list[str], units: Units) -> bool:
    """Whether the matched words, or up to three before them in their sentence, hold a telling word that the template lacks."""
    before = max(units.opening[match.first], match.first - 3)
    return bool(TELLING.intersection(words[before:match.last + 1]).difference(chain.from_iterable(match.template)))


def _strongest(matches: list[Match], pairs: list[tuple[str, str]]) -> list[Match]:
    """Leaves out matches whose common bigrams all belong to a stronger match of another licence."""
    places = [[i for i in range(m.first, m.last) if pairs[i] in m.template] for m in matches]
    claims: dict[int, dict[str, tuple[int, float]]] = {}
    for m, own in zip(matches, places):
        for i in own:
            names = claims.setdefault(i, {})
            names[m.name] = max(names.get(m.name, (0, 0.0)), (len(own), m.score))

    def beaten(m: Match, own: list[int]) -> bool:
        rivals = claims[own[0]].keys() - {m.name}
        return any(all(claims[i].get(r, (0, 0.0)) > (len(own), m.score) for i in own) for r in rivals)

    return [m for m, own in zip(matches, places) if not beaten(m, own)]


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILAR,
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """``key`` and ``licenses``, an array of (license, score, matched), for every row.

    The array is empty where no licence is found, as for null and empty texts.
    """
    text_session(docs.sparkSession)
    known = Templates(templates or TEMPLATES, similar)

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"license": n, "score": s, "matched": m} for n, s, m in known.scan(t)] for t in batch],
                            dtype=object)

    found = F.pandas_udf(scan, "array<struct<license:string,score:double,matched:string>>")
    return docs.select(F.col(key), found(F.col(text)).alias("licenses"))
