"""Jobs over the corpus tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm import (decontamination, embedding_dedup, host_rules, language_id, licenses, main_text, minhash_dedup, mixing,
                           packing, quality_model, target_sampling, warc)
from touchdown.llm.storage import stored, text_session
from touchdown.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return text_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _left_out(key: str, parts: int, part: int):
    """Rows kept from training, told by the remainder of the CRC-32 of the key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.embedding_duplicates(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    drawn = language_id.sample_labelled(docs.where(~_left_out("doc_id", 4, 2)), "doc_id", "text", "lang",
                                        language_id.SAMPLE_PER_LANGUAGE)
    model = language_id.fit_language_model(drawn["text"].tolist(), drawn["lang"].tolist())
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", _left_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def trained_quality_model(spark: SparkSession, data_dir: str) -> quality_model.QualityModel:
    """The quality classifier learned from the labelled documents, a fifth of which is held out."""
    labels = _table(spark, data_dir, "labels").where(~_left_out("doc_id", 5, 0))
    drawn = quality_model.sample_labelled(_table(spark, data_dir, "documents"), labels, "doc_id", "text", "quality",
                                          quality_model.SAMPLE)
    return quality_model.fit_quality_model(drawn["text"].tolist(), drawn["label"].tolist())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document."""
    docs = _table(spark, data_dir, "documents")
    scored = quality_model.score_quality(docs, trained_quality_model(spark, data_dir))
    return scored.select("doc_id", _left_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minhash_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=2)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    docs = _table(spark, data_dir, "documents")
    sizes = stored(docs.select(F.col("doc_id").alias("key"), "source", mixing.text_size(F.col("text")).alias("size")), "sizes")
    mixed = mixing.with_copies(sizes, mixing.mixing_plan(sizes), "key", "source")
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"),
                        F.col("licenses.license").alias("license_ids"), "licenses")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records read back from them."""
    folder = run_dir(spark, "warc")
    archives = warc.write_archives(_table(spark, data_dir, "pages"), folder=folder)
    return warc.read_archives(archives, folder).select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def documents_by_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, its source taken as its host."""
    judged = host_rules.judge_documents(_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *[f"fails_{r}" for r in host_rules.HOST_RULES])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which ones."""
    marked = decontamination.mark_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"),
                                                carry=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                         (F.size("spans") > 0).alias("contaminated"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents that is most like the benchmark's texts, in order of their scores."""
    found = target_sampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
