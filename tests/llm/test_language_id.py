"""Languages of texts that the tests make up, and code lengths against a plain recount with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from strata.llm import language_id

SYLLABLES = {"aa": "ka ki ru mo te", "bb": "ström ø vik gård mø", "cc": "ция на ост под ли"}


def _text(rng: random.Random, language: str, words: int) -> str:
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def _bits(learned: list[str], text: str) -> float:
    """Bits to write ``text`` after ``learned``, byte by byte, with every context known."""
    followed = defaultdict(Counter)
    for one in learned:
        data = b"\n" * 3 + one.encode()
        for at in range(3, len(data)):
            for k in range(4):
                followed[data[at - k:at]][data[at]] += 1

    def share(context: bytes, byte: int) -> float:
        seen = followed[context]
        total, kinds = sum(seen.values()), len(seen)
        if byte in seen:
            return seen[byte] / (total + kinds)
        shorter = {b: share(context[1:], b) if context else 1 / 256 for b in (byte, *seen)}
        return kinds / (total + kinds) * shorter[byte] / (1 - sum(shorter[b] for b in seen))

    data, bits = b"\n" * 3 + text.encode(), 0.0
    for at in range(3, len(data)):
        context = next(data[at - k:at] for k in (3, 2, 1, 0) if followed.get(data[at - k:at]))
        bits -= math.log2(share(context, data[at]))
    return bits


def test_code_lengths_agree_with_a_recount(spark, monkeypatch):
    rng = random.Random(1)
    learned = {name: [_text(rng, name, 4) for _ in range(3)] for name in ("aa", "bb")}
    frame = spark.createDataFrame([(t, name) for name, texts in learned.items() for t in texts], "text string, lang string")
    model = language_id.learn_languages(frame)
    texts = ["kaki gård", "mo", "", "ruzte", learned["aa"][0]]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    starts = np.cumsum([0, *(len(t.encode()) for t in texts)])
    monkeypatch.setattr(language_id, "GROUP_BYTES", 5)  # long texts are coded in parts
    found = model.text_lengths(data, starts) - model.prior
    for row, text in zip(found, texts):
        assert np.allclose(row, [_bits(learned[name], text) for name in ("aa", "bb")], rtol=1e-5)
    for tree in model.trees.values():
        assert np.allclose(np.exp2(-tree.bits.astype(float)).sum(1), 1, atol=1e-5)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(n, _text(rng, name, rng.randrange(2, 30)), name, "x") for n, name in enumerate(rng.choices(list(SYLLABLES), (8, 1, 1), k=300))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string").repartition(4)
    model = language_id.learn_languages(frame.where("doc_id % 3 > 0"), contexts=60)
    assert all(len(tree.known) == 60 for tree in model.trees.values())
    right = language_id.identify_languages(frame, model).join(frame.select("doc_id", "lang"), "doc_id").where("doc_id % 3 = 0")
    assert right.where("language = lang").count() >= 0.98 * right.count()


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, id string"
    taught = spark.createDataFrame([(1, "kaki", "aa", ""), (2, "ström", "bb", ""), (3, None, "aa", ""), (4, "", "dd", ""), (5, "x", None, "")], schema)
    model = language_id.learn_languages(taught)
    assert list(model.trees) == ["aa", "bb"]
    odd = spark.createDataFrame([(1, None, "aa", ""), (2, "", None, ""), (3, " 12 !?\n", "aa", ""), (None, "ki ka", None, None), (5, "ö", "", ""), (5, "ö", "", ""),
                                 (6, "gård " * 50_000, "", "")], schema)
    found = [(r["doc_id"], r["language"], 0 <= r["score"] <= 1) for r in language_id.identify_languages(odd, model).collect()]
    assert found == [(1, "und", True), (2, "und", True), (3, "und", True), (None, "aa", True), (5, "bb", True), (5, "bb", True), (6, "bb", True)]
    assert language_id.identify_languages(odd.limit(0), model).count() == 0
    nothing = language_id.learn_languages(taught.limit(0))
    assert {(r["language"], r["score"]) for r in language_id.identify_languages(odd, nothing).collect()} == {("und", 0.0)}
