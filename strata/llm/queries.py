"""The operators applied to a folder of Parquet tables, with production settings.

Each function takes ``(spark, folder)`` and returns a DataFrame with a row per
document or page (packing: per piece).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import (chunk_dedup, exact_dedup, language_id, near_dedup, packing, quality_rules, source_mix, suffix_dedup, token_alignment,
                        token_counts, toxicity, url_filter)
from strata.llm.storage import read_table

#: Where pages come from decides before their words do: (verdict, host, path start).
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: A document with this score is toxic.
TOXIC_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(parts: int = 3, part: int = 1, id: str = "doc_id") -> F.Column:
    """One of ``parts`` equal shares of the documents, by a checksum of their id, never teaches a model that is applied to all."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % parts == part, F.lit(False))


def learned_lexicon(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.Lexicon:
    return toxicity.learn_lexicon(documents, read_table(spark, folder, "labels").where(~is_held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    documents = read_table(spark, folder, "documents")
    scores = toxicity.score_toxicity(documents, learned_lexicon(spark, documents, folder))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_section_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group whose texts are equal but for white space."""
    return exact_dedup.find_exact_copies(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, and when it is first read."""
    mix = source_mix.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "taken", "starts_at")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes its language's and source's limits."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, judged by its address."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and which one of each stays."""
    return near_dedup.find_near_copies(read_table(spark, folder, "documents"), shingle_words=2)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a checksum of the rest."""
    cut = suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", (F.size("edges") / 2).cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier ones hold."""
    return chunk_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common these links are."""
    return token_alignment.align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    held_out = is_held_out(4, 2)
    found = language_id.identify_languages(documents, language_id.learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
