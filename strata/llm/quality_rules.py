"""Quality rules whose limits follow each language and source instead of fixed cutoffs.

Every document gets a few text statistics.  Quantile sketches of them are kept
per language and source; sketches merge, so a small group borrows the limits
of its language, and a small language those of the whole corpus.  A document
far above what is usual in its group in any measure is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MARKS = r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]"

#: Measure: (expression, quantile, allowance).  A group's limit is twice its quantile plus the allowance, which
#: matters where nearly all documents have none.  Noise shows in marks and symbols of a good part of the documents, so
#: their quantile is a low one; repeats are rare but normal in long texts.
MEASURES = {
    "marks_per_word": ("try_divide(n_marks, n_words)", 0.75, 0.05),
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.75, 0.03),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.99, 0.1),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.99, 0.05),
}
#: Groups with fewer documents use the sketch of the next wider group.
LEAST_DOCUMENTS = 30


def _repeat_words(hashes: str, n: str) -> tuple[str, str, str]:
    """SQL for the words inside three-word windows that a text holds twice or more, in three steps.

    Each window becomes one number: its hash above, its place in the text below
    (as many bits as the word count needs).  Sorting puts equal windows side by side.
    """
    places = f"(shiftleft(1L, length(bin({n}))) - 1)"
    windows = (f"CASE WHEN {n} >= 3 THEN sort_array(transform(sequence(0, {n} - 3), i -> "
               f"(xxhash64({hashes}[i], {hashes}[i + 1], {hashes}[i + 2]) & ~{places}) | i)) END")
    repeated = (f"sort_array(transform(filter(windows, (x, k) -> coalesce((x | {places}) = (get(windows, k - 1) | {places}), false) "
                f"OR coalesce((x | {places}) = (get(windows, k + 1) | {places}), false)), x -> x & {places}))")
    covered = ("aggregate(transform(repeated, (p, k) -> least(3L, coalesce(get(repeated, k + 1) - p, 3L))), 0L, (a, x) -> a + x)")
    return windows, repeated, covered


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its counts: words, their characters, symbols, marks, lines, repeated lines and words."""
    value = F.coalesce(F.col(text), F.lit(""))
    windows, repeated, covered = _repeat_words("hashes", "n_words")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(value, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    others = [c for c in documents.columns if c != text]
    counted = documents.select(
        *others, F.transform(F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("hashes"),
        (F.char_length(value) - count(r"[\x20\x09-\x0D]")).alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"), count(MARKS).alias("n_marks"), lines.alias("lines"))
    counted = counted.select("*", F.size("hashes").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
                             (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")).drop("lines")
    counted = counted.withColumn("n_words", F.col("n_words").cast("int")).withColumn("windows", F.expr(windows)).drop("hashes")
    counted = counted.withColumn("repeated", F.expr(repeated)).drop("windows")
    return (counted.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0).cast("long")))
            .withColumn("n_words", F.col("n_words").cast("long")).drop("repeated"))


def _limit(sketch: str, quantile: float, allowance: float) -> Column:
    usual = F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(quantile))
    return F.when(F.col("documents") > 0, 2 * usual + allowance)  # an empty sketch has no quantiles


def adaptive_limits(statistics: DataFrame) -> DataFrame:
    """One row of upper limits per (lang, source), from that group's sketches or those of the next wider group."""
    passed = statistics.where(~F.col("base_failed"))
    sketch = [F.kll_sketch_agg_double(F.expr(e)).alias(m) for m, (e, *_) in MEASURES.items()]
    merge = [F.kll_merge_agg_double(F.col(m)).alias(m) for m in MEASURES]
    total = F.sum("documents").alias("documents")
    groups = stored(passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents"), *sketch))
    limits = F.struct("documents", *[_limit(m, *rule).alias(m) for m, (_, *rule) in MEASURES.items()])
    overall = groups.agg(total, *merge).select(limits.alias("all")).first()["all"]
    everywhere = F.struct(*[F.lit(overall[c]).cast(kind).alias(c) for c, kind in [("documents", "long"), *((m, "double") for m in MEASURES)]])
    by_language = groups.groupBy(F.col("lang").alias("l")).agg(total, *merge).select("l", limits.alias("wide"))
    enough = lambda name: F.col(f"{name}.documents") >= LEAST_DOCUMENTS
    chosen = F.when(enough("own"), F.col("own")).when(enough("wide"), F.col("wide")).otherwise(everywhere)
    return groups.select("lang", "source", limits.alias("own")).join(by_language, F.expr("lang <=> l")).select("lang", "source", chosen.alias("limits"))


def judge_quality(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per input row: id, lang, source, the text's counts, base_failed and kept.

    ``base_failed``: fewer than 50 words, or over half of the words inside
    repeated three-word windows.  ``kept``: not so, and every measure is within
    the limit of the document's language and source.  A null text counts as
    empty and fails; a null lang or source is a group of its own; repeated rows
    are judged alike; an empty table gives an empty result.  Other columns are
    ignored.
    """
    chosen = documents.select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = stored(text_statistics(chosen).withColumn("base_failed", failed))
    limits = adaptive_limits(statistics).withColumnsRenamed({"lang": "l", "source": "s"})
    within = F.lit(True)
    for measure, (expression, *_) in MEASURES.items():
        within &= F.expr(expression) <= F.col(f"limits.{measure}")
    judged = statistics.join(limits, F.expr("lang <=> l AND source <=> s"), "left")
    return judged.select(F.col("id").alias(id), "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "n_marks", "n_lines", "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
