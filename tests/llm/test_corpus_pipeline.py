"""The corpus stages one after another, on small texts that the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline
from strata.llm import queries, toxicity
from strata.llm.storage import stored


def test_rows_with_missing_or_repeated_ids_are_judged_one_by_one(spark, monkeypatch):
    """The insult is made up."""
    lexicon = toxicity.Lexicon({"grobnik": 5.0}, (), (-5.0, 10.0, 0.0))
    monkeypatch.setattr(queries, "learned_lexicon", lambda *_: lexicon)
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choice("bako mitu relo nesa nuri sako".split()) for _ in range(60)) for _ in range(4))
    rows = [(None, a), (None, a), (None, b), (None, b + " x"), (7, c), (7, d), (7, d + " grobnik"), (None, "you grobnik")]
    documents = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        documents = stored(stage(spark, documents, ""))
    texts = sorted(r["text"].removesuffix(" x") for r in documents.collect())
    assert texts == sorted([a, b, c, d])
