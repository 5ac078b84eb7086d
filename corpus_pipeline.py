"""A training corpus from raw documents: clean, deduplicate, mix and pack.

Each stage takes ``(spark, documents, folder)`` and returns what the next one
reads; ``run`` writes every stage's result before the next begins.  The first
stage numbers the rows, and the others tell documents apart by that number, as
ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import exact_dedup, near_dedup, packing, queries, source_mix, toxicity
from strata.llm.storage import read_table, stored


#: The column with a row's number, fixed when the first stage's result is written.
ROW = "corpus_row"


def _only_kept(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows that have no verdict against them."""
    return documents.join(verdicts.where("NOT kept").select(ROW), ROW, "left_anti").select(*documents.columns)


def without_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned lexicon doesn't find toxic, numbered."""
    rows = documents.select(F.struct(*documents.columns).alias("document"), "text")
    scores = toxicity.score_toxicity(rows, queries.learned_lexicon(spark, documents, folder), id="document")
    return scores.where(F.col("score") < queries.TOXIC_SCORE).select("document.*", F.monotonically_increasing_id().alias(ROW))


def without_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _only_kept(documents, exact_dedup.find_exact_copies(documents, id=ROW))


def without_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return _only_kept(documents, near_dedup.find_near_copies(documents, id=ROW))


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that the source mix reads, as often as it does, in training order."""
    return source_mix.in_training_order(documents, source_mix.mix_sources(documents, id=ROW), id=ROW)


def packed_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Training sequences, as pieces of documents with their token ids."""
    return packing.pack_documents(documents, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed sequences."""
    documents = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, folder))
    return documents
