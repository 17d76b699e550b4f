"""The whole corpus pipeline on small made-up tables, stage by stage."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_documents import made_up
from touchdown.llm.storage import stored

# Columns named like those that the stages compute must come through unharmed.
DOCUMENTS = "doc_id long, text string, source string, lang string, score string, kept string, copies string, host string"
LABELS = "doc_id long, quality int"
CLEAN, COPIED, REPEATED_ROW, SPAM = range(0, 60), range(100, 110), 3, range(200, 230)
REJECTED = {300: None, 301: "", 302: "too short", 303: "buy now " * 5000, None: "no key " * 3}


def tables(spark, documents: list[tuple], labels: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(5)
    texts = {i: made_up(rng, 120) for i in CLEAN}
    texts |= {i: texts[i - 100] + " again" for i in COPIED}
    texts |= {i: " ".join("#$%&*"[rng.randrange(5)] * 3 + str(rng.randrange(10**6)) for _ in range(120)) for i in SPAM}
    texts |= REJECTED
    rows = [(i, t, None if i and i % 7 == 0 else f"s{(i or 0) % 2}", "en", "x", "y", None, "z") for i, t in texts.items()]
    rows.append(rows[REPEATED_ROW])
    return tables(spark, rows, [(i, int(i in CLEAN)) for i in (*CLEAN, *SPAM)])


def test_every_stage_works_on_what_the_one_before_it_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline_test")
        kept[name] = docs
        if name != "packing":
            assert docs.columns == columns
    ids = {name: Counter(r.doc_id for r in docs.select("doc_id").collect()) for name, docs in kept.items()}

    good = Counter([*CLEAN, *COPIED, REPEATED_ROW])
    assert ids["quality rules"] == good
    assert ids["quality classifier"] == good
    assert ids["near duplicates"] == Counter(CLEAN)
    mixed = ids["source mixing"]
    assert set(mixed) <= set(CLEAN) and max(mixed.values()) <= 3

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = Counter()
    for r in kept["source mixing"].collect():
        wanted[r.doc_id] += len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1
    packed, ends = Counter(), {}
    for r in kept["packing"].orderBy("sequence_id", "offset").collect():
        packed[r.doc_id] += r.length
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert packed == wanted and max(ends.values()) <= 4096


def test_empty_tables_give_an_empty_result(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], [])).count() == 0
