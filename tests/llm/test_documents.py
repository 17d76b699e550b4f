"""Document operators on small made-up texts, against brute force, exact round trips or held-out rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchdown.llm import host_rules, language_id, license_texts, licenses, minhash_dedup, mixing, packing, quality_model

SCHEMA = "doc_id long, text string, source string, kept string"
WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "ze", "mo") for b in ("na", "lo", "ste", "ker", "vi")]


def made_up(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, exact copies, repeated rows, nulls, empty and one-word texts."""
    rng, out = random.Random(1), []
    for i in range(60):
        words = made_up(rng, 80).split()
        out.append((3 * i, " ".join(words), f"s{i % 3}", "x"))
        for k in range(1, i % 3):
            for _ in range(rng.randrange(1, 9)):
                words[rng.randrange(80)] = rng.choice(WORDS)
            out.append((3 * i + k, " ".join(words), None, "x"))
    odd = [(1000, None, "s0", None), (1001, "", "s0", None), (1002, "Word", None, None), (1003, "word", None, None),
           (1004, " \t\n", "s1", None), (None, "no key here at all", "s1", None), out[5], out[5], (1005, "long " * 30000, "s2", None)]
    return out + odd


def test_near_duplicates_match_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = frozenset(zip(w, w[1:])) or frozenset([tuple(w)] if w else [])
    group = {i: i for i in sets if i is not None}
    for _ in range(len(group)):
        new = {a: min([group[b] for b in group if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0],
                      default=a) for a in group}
        if new == group:
            break
        group = new
    found = minhash_dedup.near_duplicates(docs, words=2).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.component_id == group.get(r.doc_id) and r.kept == (r.doc_id is None or r.doc_id == r.component_id)
    left = minhash_dedup.drop_duplicates(docs, words=2)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter({None, *(i for i in group if group[i] == i)})
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_rule_counts_match_a_plain_count(spark):
    texts = ["a b c a b c a b c", "x\n\nx\n x\ny # $", "one two", "", None, "a a a a", "p q r s\tp q r", "é ü\x0bé"]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], SCHEMA)
    for r in host_rules.judge_documents(docs).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")
        seen, windows = set(), list(zip(w, w[1:], w[2:]))
        for i, x in enumerate(windows):
            seen |= {i, i + 1, i + 2} if windows.count(x) > 1 else set()
        lines = [x for x in (r.doc.text or "").split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(seen), len(lines) - len(set(lines))) and r.doc.kept == "clash" and not r.kept


def test_failures_count_only_at_hosts_that_fail_often(spark):
    rng = random.Random(2)
    def text(bad):
        return " ".join(f"{w} #" if bad else w for w in made_up(rng, 80).split())
    rows = [(i, text(i < 60), "poor", "") for i in range(200)] + [(i, text(i == 300), "fine", "") for i in range(300, 900)]
    verdict = {r.doc.doc_id: r.kept for r in host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(verdict[i] for i in range(60)) and all(k for i, k in verdict.items() if i >= 60)


def test_gross_failures_count_at_every_host(spark):
    rng = random.Random(9)
    gross = [" ".join(f"{w} ###" for w in made_up(rng, 80).split()), made_up(rng, 100) + "\nba" * 40,
             " ".join("".join(made_up(rng, 6).split()) for _ in range(60))]
    rows = [(i, text, "fine", "") for i, text in enumerate(gross + [made_up(rng, 80) for _ in range(600)])]
    verdict = {r.doc.doc_id: r.kept for r in host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, kept in verdict.items() if not kept] == [0, 1, 2]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, rng.randrange(1, 60)), rng.choice(["a", "b", "b", "b", None]), "k") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9000, None, "a", "k")], SCHEMA)
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len(text.split())
    total, weight, target = sum(size.values()), {"a": 5, "b": 2, None: 1}, {}
    while set(size) - set(target):
        open_ = set(size) - set(target)
        share = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s: 3 * size[s] for s in open_ if share * weight[s] > 3 * size[s]}
        target |= full or {s: share * weight[s] for s in open_}
    mixed = mixing.mix(docs)
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    assert mixed.columns == docs.columns and sorted(mixed.collect(), key=str) == sorted(mixing.mix(docs).collect(), key=str)
    assert all(abs(taken[s] - target[s]) < 0.03 * target[s] for s in target)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packed_pieces_restore_every_document(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [r for r in rows if r[0] is not None] + [(2000, "It's 42° — Straße, ÉTÉ é <|endoftext|> 's!", None, None)]
    texts = list({r[0]: r for r in texts}.values())
    pieces = packing.pack(spark.createDataFrame(texts, SCHEMA), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text, *_ in texts:
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    ends = pieces.groupby("sequence_id").length.sum()
    assert all(n <= 4096 and n & (n - 1) == 0 for n in ends)


def test_token_ids_do_not_depend_on_what_is_remembered(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(6)
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    words = packing.WordTokenizer(path)
    for _ in range(40):
        text = made_up(rng, 60).replace("a ", "ä, ").replace("o ", "O'd\t9")
        assert words.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(words.words) <= 50 and len(words.parts) <= 50


def test_packing_of_repeated_rows_null_keys_and_an_empty_table(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = packing.pack(docs, path).where("start = 0").collect()
    assert Counter(p.doc_id for p in pieces) == Counter(r[0] for r in rows)
    assert packing.pack(docs.limit(0), path).count() == 0


def test_label_probabilities_match_enumeration():
    rng = np.random.default_rng(3)
    scores, length, start, move = rng.normal(size=(3, 4, 3)), np.array([4, 1, 3]), rng.normal(size=3), rng.normal(size=(3, 3))
    label, moves = language_id.forward_backward(scores, length, start, move)
    wanted, counted = np.zeros_like(label), np.zeros((3, 3))
    for c, n in enumerate(length):
        paths = list(itertools.product(range(3), repeat=int(n)))
        weight = np.array([np.exp(start[y[0]] + sum(scores[c, t, y[t]] for t in range(n)) + sum(
            move[a, b] for a, b in zip(y, y[1:]))) for y in paths])
        for y, w in zip(paths, weight / weight.sum()):
            for t in range(n):
                wanted[c, t, y[t]] += w
            for a, b in zip(y, y[1:]):
                counted[a, b] += w
    assert np.allclose(label, wanted) and np.allclose(moves, counted)


def test_language_training_sees_every_word():
    texts = [" ".join(f"{x}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}" for i in range(n)) for x, n in (("u", 70), ("v", 99), ("w", 5))]
    words, gold = language_id._switching_chains(texts, [0, 1, 2], np.random.default_rng(1))
    assert Counter(w for w in words if w) == Counter(" ".join(texts).split())
    assert all("uvw"[y] == w[0] if w else y == -1 for w, y in zip(words, gold.ravel()))


def test_languages_of_odd_texts(spark):
    odd = [(1, None), (2, ""), (3, "² ½ Ⅷ 12_"), (None, "ein Wort"), (4, "the word"), (4, "the word")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in odd], "doc_id long, text string, lang_pred string, score string")
    model = language_id.fit_language_model(["the word and the other word"] * 9 + ["ein Wort und das andere Wort"] * 9, ["en"] * 9 + ["de"] * 9)
    found = language_id.identify_languages(docs, model).collect()
    assert Counter((r.doc_id, r.lang_pred) for r in found) == Counter(
        [(1, "und"), (2, "und"), (3, "und"), (None, "de"), (4, "en"), (4, "en")])
    untaught = language_id.identify_languages(docs, language_id.fit_language_model([], [])).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)} and len(untaught) == len(odd)
    assert language_id.identify_languages(docs.limit(0), model).count() == 0


def test_quality_scores_match_a_plain_convolution(spark):
    rng, texts = random.Random(2), ["", "a", "short text", "x" * 256, "y" * 257]
    texts += [made_up(rng, n) for n in (30, 60, 200)]
    model = quality_model.fit_quality_model(texts, [i % 2 for i in range(len(texts))], epochs=2)
    size, width = quality_model.BLOCK, quality_model.WIDTH

    def plain(text):
        data = (text or "").encode() + b"\0" * width
        n = max(1, len(data) - width)
        reply = [[sum(model.filters[j, data[i + j] if i + j < len(data) else 0, f] for j in range(width))
                  for f in range(quality_model.FILTERS)] for i in range(n)]
        blocks = [np.max(reply[i:i + size], axis=0) for i in range(0, n, size)]
        chunks = [np.maximum(a, b) for a, b in zip(blocks, blocks[1:] + blocks[-1:])]
        hidden = np.mean([np.maximum(np.tanh(c + model.bias) @ model.inner + model.inner_bias, 0) for c in chunks], axis=0)
        return 1 / (1 + np.exp(-(hidden @ model.outer + model.outer_bias[0])))

    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate([*texts, None])], "doc_id long, text string, score string, doc string")
    scored = {r.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert np.allclose([scored[i] for i in range(len(texts) + 1)], [plain(t) for t in [*texts, None]], atol=1e-4)
    kept = quality_model.select_documents(docs, model, threshold=0.0)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert quality_model.score_quality(docs.limit(0), model).count() == 0


def test_fullest_finds_the_best_sum():
    rng = random.Random(4)
    for _ in range(60):
        lengths, room = [rng.randrange(0, 30) for _ in range(9)], rng.randrange(1, 90)
        best = max(s for m in range(512) if (s := sum(n for i, n in enumerate(lengths) if m >> i & 1)) <= room)
        chosen = packing.fullest(lengths, room)
        assert sum(lengths[i] for i in chosen) == best and len(set(chosen)) == len(chosen)


def test_licences_are_found_by_wording(spark):
    docs = spark.createDataFrame([(1, "Some text.\nReleased under the MIT Licence!\nMore", "", ""), (2, None, "", ""),
                                  (3, "A walk under the trees of the park.", "", "")], SCHEMA)
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.scan_licenses(docs).collect()}
    assert found == {1: ["MIT"], 2: [], 3: []}


def test_licences_are_found_anywhere_in_a_text():
    known, rng = licenses.Templates(licenses.TEMPLATES, licenses.SIMILAR), random.Random(8)
    before, after = made_up(rng, 200), made_up(rng, 200)
    whole = licenses.TEMPLATES["MIT"][0]
    assert known.scan(f"{before}.\n\n{whole}\n\n{after}") == [("MIT", 1.0, whole)]
    notice = "This work is licensed under the GNU General Public License,\nversion 2."
    assert known.scan(f"{before}. {notice} {after}") == [("GPL-2.0", 1.0, notice)]
    assert known.scan(f"{before} released under the MIT License {after}") == [("MIT", 1.0, "released under the MIT License")]
    assert known.scan(f"{before} licensed under CC BY-NC-ND 3.0 {after}") == known.scan(f"{before}\n{after}") == []


def test_language_of_switching_text(spark):
    rng = random.Random(5)
    ends = {"xx": ("os", "ado", "ción"), "yy": ("ung", "keit", "sch")}
    def text(lang, n):
        return " ".join(rng.choice(WORDS) + rng.choice(ends[lang]) for _ in range(n))
    langs = [rng.choice(["xx", "yy"]) for _ in range(80)]
    model = language_id.fit_language_model([text(x, 60) for x in langs], langs)
    docs = spark.createDataFrame([(1, text("xx", 50) + " " + text("yy", 20), "", ""), (2, text("yy", 300), "", ""),
                                  (3, None, "", ""), (4, "12 + 3", "", "")], SCHEMA)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, model).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4)] == ["xx", "yy", "und", "und"] and 0.6 < found[1][1] < 0.8


def test_all_of_a_long_run_of_letters_has_a_say():
    rng = random.Random(10)
    ends = {"xx": "ado", "yy": "keit"}
    def words(lang, n):
        return [rng.choice(WORDS) + ends[lang] for _ in range(n)]
    langs = ["xx", "yy"] * 40
    model = language_id.fit_language_model([" ".join(words(x, 60)) for x in langs], langs)
    mass = model.label_mass(["".join(words("xx", 6) + words("yy", 60))])[0]
    assert model.labels[mass.argmax()] == "yy"


def test_quality_on_held_out_texts():
    rng = random.Random(6)
    made = [(made_up(rng, 60), 1) if rng.random() < 0.6 else (made_up(rng, 60).upper().replace(" ", "!! "), 0) for _ in range(400)]
    model = quality_model.fit_quality_model([t for t, _ in made[:300]], [y for _, y in made[:300]])
    scores = model.score([t for t, _ in made[300:]] + [None, ""])
    assert np.mean((scores[:-2] >= 0.5) == [y for _, y in made[300:]]) > 0.97 and ((0 <= scores) & (scores <= 1)).all()
    together, alone = model.score(["a" * 5000, made[0][0]]), [model.score([x])[0] for x in ("a" * 5000, made[0][0])]
    assert np.allclose(together, alone)


@pytest.mark.parametrize("notice, name", [
    (license_texts.AGPL.format(version=3), "AGPL-3.0"), (license_texts.LGPL.format(version="2.1"), "LGPL-2.1"),
    (license_texts.LGPL.format(version=3), "LGPL-3.0"), ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("Licensed under the BSD 2-Clause License.", "BSD-2-Clause"), ("This is not licensed under the MIT License.", None),
    ("This project is not licensed under the terms of the MIT license.", None)])
def test_the_right_licence_or_none(notice, name):
    known = licenses.Templates(licenses.TEMPLATES, licenses.SIMILAR)
    for text in (notice, f"Some words before. {notice} Some words after."):
        assert [found for found, *_ in known.scan(text)] == ([name] if name else [])


def test_licences_of_odd_rows(spark):
    rows = [(1, "", "x", "y"), (1, "Licensed under the ISC License.", "x", "y"), (None, "Licensed under the ISC License.", "x", "y")]
    docs = spark.createDataFrame(rows + rows[1:2], "doc_id long, text string, licenses string, source string")
    found = [(r.doc_id, [x.license for x in r.licenses]) for r in licenses.scan_licenses(docs).collect()]
    assert sorted(found, key=str) == [(1, ["ISC"]), (1, ["ISC"]), (1, []), (None, ["ISC"])]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
