"""Quality rules judged by host: failures of single documents count where their host fails often.

Everything here is built from DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.llm.storage import stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"

#: Documents that fail one of these are rejected whatever their host.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Rules whose failures are weighed by host, as conditions on the counts.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
#: Below this shrunk failure rate a host's failing documents are taken for exceptions and judged by EASED_RULES.
TOLERATED_RATE = 0.02
#: The same rules with wider limits; ``ease`` grows from 0 at the tolerated rate to 1 where nothing fails.
EASED_RULES = {
    "symbols": "n_symbols > (0.1D + 0.9D * {ease}) * n_words",
    "repeated_lines": "n_dup_lines > (0.3D + 0.3D * {ease}) * n_lines",
    "word_length": "word_chars < (2 - 0.5D * {ease}) * n_words OR word_chars > (20 + 20 * {ease}) * n_words",
}
#: From this shrunk failure rate on, everything from the host goes.
BLOCKED_RATE = 0.9
#: The prior never weighs more than this many documents.
MAX_PRIOR_DOCUMENTS = 1000.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more.

    Windows are compared by 64-bit hash: sorted with their positions, equal
    ones become neighbours.  Each position then adds the words that the
    previous one has not covered yet.
    """
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    repeated = _let(F.sort_array(hashed), lambda s: F.filter(s, lambda x, k: (
        F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))))
    positions = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(positions, start, lambda acc, i: F.struct(
        i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")), lambda acc: acc["n"])
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(covered)


def rule_counts(text: Column) -> dict[str, Column]:
    """The counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")))
    lines = _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")))
    return {
        "words": words, "lines": lines,
        "word_chars": (F.length(text) - F.length(F.regexp_replace(text, WORD, ""))).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
    }


def host_priors(hosts: DataFrame, rules: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Beta prior (a, b) of each rule's failure rate, fitted to the hosts by moments.

    ``hosts`` has one row per host with ``n`` documents and a count of failures per
    rule.  The spread between hosts, less what chance alone gives, sets how many
    documents the prior weighs.
    """
    stats = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"), *[
        F.sum(F.col(r)).alias(r) for r in rules], *[
        F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_square") for r in rules]).first()
    priors = {}
    for r in rules:
        mean = ((stats[r] or 0) + 0.5) / ((stats["n"] or 0) + 1.0)
        spread = (stats[f"{r}_square"] or 0.0) / max(stats["n"] or 0, 1) - mean * mean
        chance = mean * (1 - mean) * stats["hosts"] / max(stats["n"] or 0, 1)
        between = max(spread - chance, mean * (1 - mean) / (MAX_PRIOR_DOCUMENTS + 1))
        weight = max(mean * (1 - mean) / between - 1, 1.0)
        priors[r] = (mean * weight, (1 - mean) * weight)
    return priors


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    carry: Sequence[str] | None = None) -> DataFrame:
    """Each document's counts and verdict.

    ``doc`` holds the input columns named in ``carry`` (all by default), so
    extra columns never clash.  ``base_failed``: fewer than 50 words, or over
    half of them in repeated 3-word windows.  ``kept`` is false for these, for
    documents that fail a host rule at a host with a noticeable shrunk failure
    rate, for those that fail it by far at any host, and for everything from a
    host where nearly all documents fail.
    Documents without a host form one host of their own.  Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    carry = list(docs.columns if carry is None else carry)
    counts = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), F.col(host).alias("host"),
                         *[c.alias(k) for k, c in rule_counts(F.col(text)).items()])
    counts = counts.select("doc", "host", F.col("words.n").alias("n_words"), "word_chars", "n_symbols",
                           F.col("lines.n").alias("n_lines"), F.col("lines.repeated").alias("n_dup_lines"),
                           F.col("words.repeated").alias("n_repeat_words"))
    counts = stored(counts, "rule_counts")
    failed = counts.withColumns({f"fails_{r}": F.expr(rule) for r, rule in HOST_RULES.items()} | {
        "base_failed": F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")})
    failed = failed.withColumn("fails_any", F.expr(" OR ".join(["base_failed", *(f"fails_{r}" for r in HOST_RULES)])))
    rules = [*HOST_RULES, "any"]
    hosts = failed.groupBy("host").agg(F.count("*").alias("n"), *[F.count_if(f"fails_{r}").alias(r) for r in rules])
    priors = host_priors(hosts, rules)
    rates = hosts.select(F.col("host").alias("judged"), *[
        ((F.col(r) + priors[r][0]) / (F.col("n") + sum(priors[r]))).alias(f"rate_{r}") for r in rules])
    judged = failed.join(rates, F.col("host").eqNullSafe(F.col("judged")), "left").drop("judged")
    rejected = F.col("rate_any") >= BLOCKED_RATE
    for r in HOST_RULES:
        by_far = F.expr(EASED_RULES[r].format(ease=f"greatest(0D, 1 - rate_{r} / {TOLERATED_RATE}D)"))
        rejected = rejected | (F.col(f"fails_{r}") & ((F.col(f"rate_{r}") >= TOLERATED_RATE) | by_far))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected)
