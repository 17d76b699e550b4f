"""Benchmark decontamination: finds passages of test items in training documents and removes them.

Everything here is built from DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.llm.storage import stored

#: A word is a run of ASCII letters, digits and characters beyond ASCII; gaps are all the rest.
#: The others are listed one by one: regular expressions look up single characters in a table, but test ranges in turn.
OTHERS = "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum())
WORD = f"[^{OTHERS}]+"
GAP = f"[{OTHERS}]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 10
#: Windows of test items that are broadcast at once, a few hundred bytes each; larger benchmarks are matched in blocks.
BROADCAST_WINDOWS = 500_000

NO_SPANS = "cast(array() AS array<struct<start: int, end: int>>)"
NO_ITEMS = "cast(array() AS array<string>)"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null one."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _word_hashes(words: str) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _window_hashes(hashes: str, length: int) -> Column:
    """One hash per word, of the window that starts there; the last windows of a text are shorter."""
    return F.transform(hashes, lambda h, i: F.xxhash64(F.slice(hashes, i + 1, length)))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``hash, gram, length, items``: the distinct windows of all items with the ids of the items that hold them.

    A window is ten consecutive words; an item with fewer is one window, an item
    without words has none.  Items without an id have windows, but are not listed.
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    words = words.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    places = words.select("item", "words", "length", F.explode(F.expr("sequence(0, size(words) - length)")).alias("at"))
    grams = places.select("item", "length", F.slice("words", F.col("at") + 1, F.col("length")).alias("gram"))
    return (grams.groupBy("gram", "length").agg(F.sort_array(F.collect_set("item")).alias("items"))
            .select(F.xxhash64(_word_hashes("gram")).alias("hash"), "gram", "length", "items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, digest, spans, items`` of every text that holds a window of a test item.

    ``spans`` are the stretches of words, counted from 0 with the end left out,
    that lie in such windows; ``items`` are the sorted ids of the items, as
    strings.  ``digest`` is a hash of the text: rows that share a key but not
    the text have results of their own, equal rows share one.

    The windows of the items are broadcast as a hash table, which every window of
    every document probes; where the hashes meet, the words are compared.
    """
    windows = stored(benchmark_windows(benchmark, item, item_text), "benchmark_windows")
    lengths = [r["length"] for r in windows.select("length").distinct().collect()] or [WINDOW]
    blocks = max(1, -(-windows.count() // BROADCAST_WINDOWS))
    hashed = (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), words_of(F.col(text)).alias("words"))
              .withColumn("hashes", _word_hashes("words")))
    starting = F.concat(*[_window_hashes("hashes", n) for n in lengths])
    seen = hashed.select("key", "digest", "words", F.posexplode(starting).alias("at", "hash"))
    seen = seen.withColumn("at", F.col("at") % F.size("words"))
    blocked = [seen.join(F.broadcast(windows.where(F.pmod("hash", F.lit(blocks)) == b)), "hash") for b in range(blocks)]
    hits = reduce(DataFrame.unionByName, [
        met.where(F.slice("words", F.col("at") + 1, F.col("length")) == F.col("gram"))
        .select("key", "digest", "at", "length", "items") for met in blocked])
    found = hits.groupBy("key", "digest").agg(F.collect_set(F.struct("at", "length")).alias("hits"),
                                              F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1)))
    found = found.withColumn("hit", F.sort_array(F.array_distinct(covered)))
    starts = F.filter("hit", lambda p, k: ~F.get("hit", k - 1).eqNullSafe(p - 1))
    ends = F.filter("hit", lambda p, k: ~F.get("hit", k + 1).eqNullSafe(p + 1))
    spans = F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), (e + 1).alias("end")))
    return found.select("key", "digest", spans.alias("spans"), F.sort_array("items").alias("items"))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       carry: Sequence[str] | None = None) -> DataFrame:
    """``doc, n_words, spans, items`` for every row of ``docs``.

    ``doc`` holds the input columns named in ``carry`` (all by default), so extra
    columns never clash.  Clean documents, among them those whose text is null
    or empty, have no spans and no items.  Rows without a key are judged like
    any other, repeated rows alike; an empty benchmark marks nothing.
    """
    found = stored(find_contamination(docs, benchmark, key, text), "contamination")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("doc"),
                        F.size(words_of(F.col(text))).cast("long").alias("n_words"),
                        F.col(key).alias("id"), F.xxhash64(text).alias("content"))
    same = F.col("id").eqNullSafe(F.col("key")) & (F.col("content") == F.col("digest"))
    return whole.join(found, same, "left").select("doc", "n_words", F.coalesce("spans", F.expr(NO_SPANS)).alias("spans"),
                                                  F.coalesce("items", F.expr(NO_ITEMS)).alias("items"))


def remove_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no window of a test item."""
    return mark_contamination(docs, benchmark, key, text).where(F.size("spans") == 0).select("doc.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, without the words that lie in windows of test items and the gaps between these words.

    Words and gaps take turns in a text, so the parts that stay are the slices
    between the spans.  Texts without a hit stay as they are.
    """
    body = F.col(f"doc.`{text}`")
    cut = mark_contamination(docs, benchmark, key, text).withColumn(
        "parts", F.when(F.size("spans") > 0, F.regexp_extract_all(body, F.lit(f"{WORD}|{GAP}"), F.lit(0)))
    ).withColumn("lead", F.when(F.get("parts", F.lit(0)).rlike(WORD), 0).otherwise(1))
    stay = F.expr("""transform(sequence(0, size(spans)), i -> struct(
        if(i = 0, 0, 2 * get(spans, i - 1).end + lead - 1) AS start,
        if(i = size(spans), size(parts), 2 * get(spans, i).start + lead) AS end))""")
    kept = F.flatten(F.transform("stay", lambda s: F.slice("parts", s["start"] + 1, s["end"] - s["start"])))
    cleaned = F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(body)
    return cut.withColumn("stay", stay).select(*[
        cleaned.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
