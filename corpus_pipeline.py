"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the corpus tables.  ``run`` writes every stage's result and
reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchdown.llm import host_rules, jobs, minhash_dedup, mixing, packing, quality_model
from touchdown.llm.storage import stored, text_session


def _columns(docs: DataFrame) -> list[str]:
    return [f"doc.`{c}`" for c in docs.columns]


def keep_by_host_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return host_rules.judge_documents(docs).where("kept").select(*_columns(docs))


def keep_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier gives a fair chance."""
    return quality_model.select_documents(docs, jobs.trained_quality_model(spark, sf_dir))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return minhash_dedup.drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the sources meet their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_by_host_rules),
    ("quality classifier", keep_by_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = text_session(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
