"""Benchmark passages, periodic runs and importance resampling on made-up texts, against plain searches."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from touchdown.llm import decontamination, periodic_runs, target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, n_words string, spans string"


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents and test items: passages with other case and marks, repeated and null keys, odd texts."""
    rng = random.Random(5)
    invent = lambda n: " ".join(rng.choice(("Éa", "be", "ci", "Do", "1x", "fu", "ga")) + rng.choice("abcdef") for _ in range(n))
    items = [(i, invent(rng.choice((10, 14, 30)))) for i in range(12)]
    items += [(12, "Rare pair"), (12, items[0][1]), (13, ""), (14, None), (None, invent(12)), (15, "ÜBER"), (16, items[3][1])]
    docs = [(i, invent(rng.randrange(60)), "x", None) for i in range(40)]
    for i in range(40, 80):
        passage = rng.choice(items)[1] or ""
        text = f"{invent(rng.randrange(9))}, {passage.upper().replace(' ', ' - ') if i % 3 else passage}! {invent(5)}"
        docs.append((i, text, None, "y"))
    docs += [(80, None, "x", "y"), (81, "", "x", "y"), (82, " .,\n", "x", "y"), (None, items[2][1], "x", "y"), docs[50], docs[50],
             (50, "another text under a known key: rare PAIR", "x", "y"), (83, "über rare pairs", "x", "y"),
             (84, f"{invent(20000)} {items[1][1]}", "x", "y")]
    return docs, items, spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")


def hits_of(text, items):
    """Places of words in windows of test items, and the items' ids, found by comparing every window."""
    words, places, found = words_of(text), set(), set()
    for item, passage in items:
        w = words_of(passage)
        size = min(10, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                places |= set(range(i, i + size))
                found |= set() if item is None else {str(item)}
    return places, sorted(found)


def test_contamination_matches_a_plain_search(tables):
    docs, items, frame, benchmark = tables
    marked = decontamination.mark_contamination(frame, benchmark).collect()
    assert len(marked) == len(docs)
    assert Counter((r.doc.doc_id, r.doc.text) for r in marked) == Counter(d[:2] for d in docs)
    for r in marked:
        places, found = hits_of(r.doc.text, items)
        spans = [set(range(s.start, s.end)) for s in r.spans]
        assert (set().union(*spans), r.items, r.n_words) == (places, found, len(words_of(r.doc.text)))
        assert sum(map(len, spans)) == len(places)


def test_spans_and_documents_are_removed(tables):
    docs, items, frame, benchmark = tables
    clean = {d[:2] for d in docs if not hits_of(d[1], items)[0]}
    kept = decontamination.remove_documents(frame, benchmark)
    assert kept.columns == frame.columns and {(r.doc_id, r.text) for r in kept.collect()} == clean
    left = Counter()
    for i, text, *_ in docs:
        places = hits_of(text, items)[0]
        left[i, tuple(w for k, w in enumerate(words_of(text)) if k not in places)] += 1
    cut = decontamination.remove_spans(frame, benchmark)
    assert cut.columns == frame.columns
    rows = [(r.doc_id, r.text) for r in cut.collect()]
    assert Counter((i, tuple(words_of(text))) for i, text in rows) == left
    assert clean <= set(rows)


def test_large_benchmarks_are_matched_in_blocks(tables, monkeypatch):
    _, _, frame, benchmark = tables
    whole = {(r.key, r.digest, str(r.spans), str(r["items"])) for r in
             decontamination.find_contamination(frame, benchmark).collect()}
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 40)
    blocked = {(r.key, r.digest, str(r.spans), str(r["items"])) for r in
               decontamination.find_contamination(frame, benchmark).collect()}
    assert blocked == whole
    assert decontamination.find_contamination(frame, benchmark.limit(0)).count() == 0
    assert decontamination.mark_contamination(frame.limit(0), benchmark).count() == 0


def runs_by_brute_force(words):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(12, 2 * p):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_brute_force(spark):
    rng, docs = random.Random(3), [(None, None, None, None), (0, "", "x", "x"), (1, "one", None, None), (1, "a " * 30000, None, None)]
    for i in range(2, 150):
        words = [f"w{rng.randrange(rng.choice((1, 2, 3, 60)))}" for _ in range(rng.choice((11, 12, 30, 300)))]
        for _ in range(rng.randrange(3)):
            a = rng.randrange(len(words))
            p = 1 + rng.randrange(max(1, (len(words) - a) // 2))
            words = [w if k < a else words[a + (k - a) % p] for k, w in enumerate(words)]
        docs.append((i, "\n ".join(words) + "\x0b", None, None))
    frame = spark.createDataFrame(docs + docs[5:6], SCHEMA)
    found = periodic_runs.collapse_runs(frame).collect()
    assert Counter(r.doc_id for r in found) == Counter(d[0] for d in docs + docs[5:6])
    wanted = {}
    for i, text, *_ in docs:
        words = (text or "").split()
        runs = [(0, 30000, 1)] if len(words) == 30000 else runs_by_brute_force(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        wanted.setdefault(i, []).append((runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    for r in found:
        assert ([tuple(x) for x in r.runs], r.collapsed) in wanted[r.doc_id]
    assert periodic_runs.collapse_runs(frame.limit(0)).count() == 0


def test_common_extensions_match_a_plain_comparison():
    words = np.append(np.tile([1, 2, 1, 3, 1, 2, 2], 40), 9)
    words[150] = 4
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    a, b = a[a != b], b[a != b]
    found = periodic_runs.CommonExtensions(words).query(a, b)
    for i, j, n in list(zip(a, b, found))[::7]:
        assert (words[i:i + n] == words[j:j + n]).all() and (max(i, j) + n == len(words) or words[i + n] != words[j + n])


def test_checksums_of_slices():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    starts, lengths = rng.integers(0, 4000, 300), rng.choice([0, 1, 2, 9, 40, 256, 257, 900], 300)
    found = target_sampling.crc32_of_slices(data, starts, lengths)
    assert found.tolist() == [zlib.crc32(data[s:s + n]) for s, n in zip(starts, lengths)]


def test_resampling_matches_a_plain_count(tables):
    docs, items, frame, benchmark = tables

    def buckets(text):
        w = words_of(text)
        return [zlib.crc32(x.encode()) % 10000 for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    source, target = (Counter(b for row in t for b in buckets(row[1])) for t in (docs, items))
    s_all, t_all = sum(source.values()) + 10000, sum(target.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    wanted, eligible = Counter(), []
    for i, text, *_ in docs:
        held = buckets(text)
        weight = sum(map(gain, held)) // len(held) if held else 0
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
            eligible += [(-score, i)] if len(words_of(text)) >= 20 else []
        wanted[i, len(held), weight, score] += 1
    found = target_sampling.resample(frame, benchmark).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == wanted
    drawn = sorted((r["rank"], -r.score, r.doc_id) for r in found if r["rank"] is not None)
    assert drawn == [(k, *e) for k, e in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1)]


def test_resampling_of_empty_tables(tables):
    _, _, frame, benchmark = tables
    assert target_sampling.resample(frame.limit(0), benchmark).count() == 0
    alone = target_sampling.resample(frame, benchmark.limit(0))
    assert alone.where("rank IS NOT NULL").count() > 0


def test_words_are_matched_by_single_characters():
    """Ranges are tested one after another for every character, which took most of the time."""
    for code in range(256):
        in_word = chr(code).isascii() and chr(code).isalnum() or code > 127
        assert bool(re.fullmatch(decontamination.WORD, chr(code))) == in_word
        assert bool(re.fullmatch(decontamination.GAP, chr(code))) != in_word
    assert "-" not in decontamination.WORD + decontamination.GAP
