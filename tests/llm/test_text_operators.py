"""Scores, rules, token counts, packing and mixing, on small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import packing, quality_rules, source_mix, token_counts, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, id int, size string, density string"
WORDS = "ba ko mi tu re lo ne ri sa nu the of and".split()


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 1, "s", None) for i, t, lang, source in rows], SCHEMA)


ODD = [(1, None, None, None), (2, "", "en", "a"), (2, "", "en", "a"), (None, "one two", None, "b"), (4, "x" * 5000, "en", None)]


def test_page_verdicts(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
    pages = {"https://A.Example.ORG/es/1?x=1": ("a.example.org", "/es/1", "example.org/es/", "block"),
             "http://example.org/porn": ("example.org", "/porn", "org/", "allow"),
             "http://notexample.org": ("notexample.org", "", None, "allow"),
             "http://shop.com/DE/#/de/": ("shop.com", "/DE/", None, "allow"),
             "http://xxx.net/a": ("xxx.net", "/a", None, "block"),
             "http://free-bets.net/a": ("free-bets.net", "/a", None, "block"),
             "http://free.net/free": ("free.net", "/free", None, "allow"),
             "http://sussex-freedom.net/?q=free+bets": ("sussex-freedom.net", "/", None, "allow"),
             "http://sussex-freedom.net/?q=porn": ("sussex-freedom.net", "/", None, "block"), "www.porn.net/a": ("", "", None, "block"),
             "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    frame = spark.createDataFrame([(u, "old") for u in pages], "url string, host string")
    for row in url_filter.filter_urls(frame, rules).collect():
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == pages[row["url"]]
    assert url_filter.filter_urls(frame.limit(0), rules).count() == 0


def test_text_statistics_and_adaptive_limits(spark):
    rng = random.Random(1)
    rows = [(n, _prose(rng, 80), "en", "a") for n in range(60)]
    rows += [(60 + n, _prose(rng, 80).replace(" ", "$$$ "), "en", "a") for n in range(5)]
    rows += [(65, "same words here " * 40, "en", "b"), (66, "a b c\na b c\n\nx", "fr", "b"), (67, None, None, None)]
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(_frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert found[i]["kept"] == (i < 60)


def test_unlike_sources_have_unlike_limits(spark):
    """What is noise among stories is usual in a source full of prices."""
    rng = random.Random(8)

    def priced(share: float) -> str:
        return " ".join(f"${w}" if rng.random() < share else w for w in _prose(rng, 100).split())

    rows = [(n, priced(0.5 if n % 2 else 0.0), "en", "shop" if n % 2 else "stories") for n in range(200)] + [(200, priced(0.5), "en", "stories")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(_frame(spark, rows)).collect()}
    assert [n for n in kept if not kept[n]] == [200]


def test_source_mix(spark):
    rng = random.Random(2)
    rows = [(n, _prose(rng, rng.randint(1, 60)), "en", "hot" if n % 3 else f"s{n % 7}") for n in range(400)] + ODD
    mix = source_mix.mix_sources(_frame(spark, rows)).collect()
    sources = sorted({r["source"] for r in mix}, key=lambda s: (s is None, s))
    size = {s: sum(r["size"] for r in mix if r["source"] == s) for s in sources}
    weight = {s: k % 3 + 1 for k, s in enumerate(sources)}
    target, full = {}, set()
    while True:  # what full sources can't use goes to the others
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weight[s] for s in sources if s not in full)
        target = {s: 3 * size[s] if s in full else level * weight[s] for s in sources}
        if not (more := {s for s in sources if target[s] > 3 * size[s]}):
            break
        full |= more
    for s in sources:
        own = [r for r in mix if r["source"] == s]
        assert abs(sum(r["taken"] for r in own) - target[s]) <= 1 and own[0]["target"] == pytest.approx(target[s])
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in mix) and len(mix) == len(rows)
    frame = _frame(spark, rows)
    ordered = source_mix.in_training_order(frame, source_mix.mix_sources(frame))
    times = Counter(r["doc_id"] for r in ordered.collect())
    assert ordered.columns == frame.columns
    assert all(times[r["doc_id"]] == -(-r["taken"] // r["size"]) for r in mix if r["size"] and r["doc_id"] not in (None, 1, 2, 4))


def test_reading_times_invert_the_schedule(spark):
    rows = spark.range(101).selectExpr("id / 100D AS t").select("t", *[source_mix.time_of((1 - s) * source_mix.F.col("t") + s * source_mix.F.col("t") ** 2, source_mix.F.lit(s)).alias(f"s{k}")
                                                                       for k, s in enumerate((-0.5, 0.0, 0.5))]).collect()
    assert all(r[k] == pytest.approx(r["t"], abs=1e-9) for r in rows for k in (1, 2, 3))


@pytest.fixture(scope="module")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_section_tokens(spark, tokenizers):
    ranks = f"{tokenizers}/byte_bpe_50k.tiktoken"
    rows = [(10, "a line\nand another one\n\nlast, ré", "en", "web"), (11, "\n\n\n\nx", "en", "web"), *ODD]
    encoding, lengths = token_counts.load_encoding(ranks)
    for row in token_counts.count_section_tokens(_frame(spark, rows), ranks, ("source", "text")).collect():
        assert sum(row["section_tokens"]) == sum(row["field_tokens"]) == row["n_tokens"]
        if row["doc_id"] == 10:
            ids = encoding.encode_ordinary("web\n" + rows[0][1])
            assert lengths[ids].sum() == len(("web\n" + rows[0][1]).encode()) and row["n_tokens"] == len(ids) and len(row["section_tokens"]) == 5
    for text in ("a" + " " * 150_000 + "b  c", "a\n" + " \n" * 60_000, " " * 100_000):
        assert token_counts.encode(encoding, text).tolist() == encoding.encode_ordinary(text)
    spaces = " " * 5_000_000
    assert lengths[token_counts.encode(encoding, f"a{spaces}b")].sum() == 5_000_002
    # A token over a border goes where its middle byte is, of two to the first.
    assert token_counts.attribute_tokens(np.array([2, 3, 4]), np.array([1, 3, 7, 9])).tolist() == [1, 0, 2, 0]


def test_words_are_encoded_as_the_tokenizer_does(tokenizers, monkeypatch):
    """Also after rare words were forgotten, and where words hold names of special tokens in any case."""
    monkeypatch.setattr(packing, "MEMORY", 300)
    path, rng = f"{tokenizers}/word_bpe_49k.json", random.Random(6)
    encoder, plain = packing.WordEncoder(path), Tokenizer.from_file(path)
    names = ["<|EndOfText|>", "x<|endoftext|>y", "A<|startoftext|>B", "<|", "<|Other|>", "ÉLAN"]
    for _ in range(6):
        texts = [_prose(rng, 100) + f" Word{rng.randrange(10**6)} " + rng.choice(names) for _ in range(30)] + [None, "", names[0], "<|"]
        ids, starts = encoder.encode(pa.array(texts))
        for k, text in enumerate(texts):
            assert ids[starts[k]:starts[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_short_documents_leave_no_padding(spark, tokenizers):
    frame = spark.createDataFrame([(n, "a b") for n in range(20_000)], "doc_id long, text string").repartition(4)
    pieces = packing.pack_documents(frame, f"{tokenizers}/word_bpe_49k.json").groupBy("sequence_id").agg(F.sum("length").alias("tokens")).collect()
    padded = sum(r["tokens"] if r["tokens"] & (r["tokens"] - 1) == 0 else 4096 for r in pieces)
    assert sum(r["tokens"] for r in pieces) == 60_000 and padded < 1.05 * 60_000


@pytest.mark.parametrize("limits", [packing.Limits(64, 100, 64), packing.Limits(64, 3, 64), packing.Limits(64, 100, 20)])
def test_packing(spark, tokenizers, limits):
    from tokenizers import Tokenizer
    path, rng = f"{tokenizers}/word_bpe_49k.json", random.Random(3)
    texts = {n: _prose(rng, rng.choice((0, 1, 3, 10, 40, 300))) + rng.choice(("", ".", " İÄ́ 日本語's x")) for n in range(120)} | {120: None}
    frame = spark.createDataFrame([(n, t, n % 5) for n, t in texts.items()], "doc_id long, text string, prompt int").repartition(3)
    pieces = packing.pack_documents(frame, path, limits, prompt_tokens="prompt").collect()
    ids, plain = {}, Tokenizer.from_file(path)
    for p in sorted(pieces, key=lambda p: p["start"]):
        ids.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
        assert len(p["ids"]) == 4 * p["length"] and len(ids[p["doc_id"]]) == p["start"] + p["length"]
    assert ids == {n: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for n, t in texts.items()}
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        sequences.setdefault(p["sequence_id"], []).append(p)
    for own in sequences.values():
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own) <= limits.tokens and len(own) <= limits.segments
        assert sum(max(0, p["start"] + p["length"] - max(p["start"], p["doc_id"] % 5)) for p in own) <= limits.loss_tokens


def test_toxicity(spark):
    """The insults are made up; a third of their uses is disguised."""
    rng = random.Random(4)
    disguise = {"grobnik": "gr0bn1k", "snarfel": "snаrfel"}  # the second has a Cyrillic letter
    rows = []
    for n in range(600):
        words = _prose(rng, rng.randint(20, 200)).split()
        if n % 6 == 0:
            term = rng.choice(list(disguise))
            words.insert(rng.randrange(len(words)), disguise[term] if n % 18 == 0 else term + rng.choice(("", "s", "ov")))
        rows.append((n, " ".join(words), "en", "a"))
    documents = _frame(spark, rows)
    labels = spark.createDataFrame([(n, int(n % 6 == 0)) for n in range(400)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(documents, labels, exceptions=("snarfel tree",))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents, lexicon).collect()}
    assert np.mean([(scores[n] >= 0.7) == (n % 6 == 0) for n in range(400, 600)]) > 0.97
    matcher = toxicity.Matcher(lexicon)
    assert matcher.total("the snarfel sat") > 0 == matcher.total("the snarfel tree stood") == matcher.total("unsnarfel")
    odd = toxicity.score_toxicity(_frame(spark, ODD), lexicon).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] < 0.5 for r in odd)
    assert toxicity.learn_lexicon(documents, labels.limit(0)).weights == {}


def test_odd_and_empty_tables(spark, tokenizers):
    frame = _frame(spark, ODD)
    operators = [lambda d: quality_rules.judge_quality(d), lambda d: source_mix.mix_sources(d), lambda d: toxicity.score_toxicity(d, toxicity.Lexicon({})),
                 lambda d: token_counts.count_section_tokens(d, f"{tokenizers}/byte_bpe_50k.tiktoken"), lambda d: packing.pack_documents(d, f"{tokenizers}/word_bpe_49k.json")]
    for operator in operators:
        assert operator(frame).count() >= len(ODD) and operator(frame.limit(0)).count() == 0
