"""Duplicate finders against brute force, on small texts that the tests make up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from strata.llm import chunk_dedup, components, exact_dedup, near_dedup, storage, suffix_dedup
from strata.llm.components import connected_components

SCHEMA = "text_sha256 int, doc_id long, text string, key string, component string"  # names that operators use too
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "ré", "sch") for b in ("lo", "ne", "ri", "sa", "ñu", "t")]


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random prose with shared passages, exact and near copies, white-space variants, repeated lines and odd rows."""
    rng = random.Random(5)
    passage = _prose(rng, 60)
    out: dict[int, str | None] = {n: _prose(rng, rng.randint(1, 120)) for n in range(60)}
    for n in range(60, 80):
        out[n] = f"{_prose(rng, 20)}\n{passage}\n{_prose(rng, 15)}"
    for n in range(80, 100):
        words = out[n - 40].split()
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        out[n] = " ".join(words)
    out |= {100: None, 101: "", 102: "  \n", 103: out[3], 104: out[3].replace(" ", "\t\n") + " ", 105: "aaaa " * 300, 106: "aaaa " * 299,
            107: "x", 108: "X", 109: _prose(rng, 5000), 110: "the same line\n" * 50}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(1, i, t, "k", "c") for i, t in texts.items()], SCHEMA)


def _by_id(frame):
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("primes", [exact_dedup.PRIMES, (3, 2)])
def test_exact_copies(documents, texts, primes):
    """Also with fingerprints so weak that nearly all collide."""
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    found = _by_id(exact_dedup.find_exact_copies(documents, primes=primes))
    for i, row in found.items():
        group = [j for j in texts if plain[j] == plain[i]]
        assert row["keep_id"] == min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (row["group_size"], row["kept"]) == (len(group), row["keep_id"] == i)


def test_exact_copies_with_missing_or_repeated_ids(spark):
    """Other texts of rows that share an id, or have none, don't part equal texts."""
    rows = [(5, "zebra"), (None, "zebra"), (None, "zoo"), (7, "apple"), (8, "apple"), (8, "pear")]
    found = exact_dedup.find_exact_copies(spark.createDataFrame([(None, i, t, None, None) for i, t in rows], SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"]) for r in found) == [(0, 0, 1), (0, 5, 2), (5, 5, 2), (7, 7, 2), (8, 7, 2), (8, 8, 1)]


def test_fingerprints_combine():
    raw = random.Random(1).randbytes(5000)
    for prime in exact_dedup.PRIMES:
        whole = exact_dedup._piece_fingerprint(raw, prime)
        assert whole == sum(b * pow(exact_dedup.BASE, len(raw) - 1 - k, prime) for k, b in enumerate(raw)) % prime
        assert whole == exact_dedup.combine(exact_dedup._piece_fingerprint(raw[:1234], prime), exact_dedup._piece_fingerprint(raw[1234:], prime), len(raw) - 1234, prime)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    for text in (rng.integers(97, 100, 3000), np.full(200, 97), np.tile([98, 97, 97], 70), np.array([7])):
        raw = text.astype(np.uint8).tobytes()
        order = suffix_dedup.sort_suffixes(text.astype(np.uint8))
        assert sorted(order.tolist()) == list(range(len(raw)))
        heads = [raw[k:k + suffix_dedup.LENGTH] for k in order]
        assert heads == sorted(heads)


@pytest.mark.parametrize("common", [suffix_dedup.COMMON_BLOCKS, 1])
def test_repeated_strings(documents, texts, common, monkeypatch):
    """Every 50-byte string of a smaller id is removed, and nothing else."""
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 3000)
    found = _by_id(suffix_dedup.remove_repeated_strings(documents.repartition(4)))
    seen: set[bytes] = set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        strings = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + d for k, s in enumerate(strings) if s in seen for d in range(50)}
        seen.update(strings)
        assert bytes(found[i]["kept_bytes"]) == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert found[i]["n_removed"] == len(gone)


def test_repeated_passages(documents, texts):
    found = _by_id(chunk_dedup.remove_repeated_passages(documents))
    assert found[60]["text"] == texts[60]
    assert sum(found[n]["n_removed"] > 150 for n in range(61, 80)) >= 18
    assert all(found[n]["n_removed"] == 0 for n in range(60)) and found[100]["text"] == ""
    assert found[103]["text"] == "" or len(texts[3]) < chunk_dedup.LEAST_RUN


def test_whole_passages_go(spark):
    """Passages of about 300 bytes, also with letters of several bytes, go to within a few bytes; the texts around them stay."""
    rng = random.Random(12)
    passages = [_prose(rng, 50) + " é漢" * (n % 3) for n in range(40)]
    rows, own = [], {}
    for n in range(200):
        own[n] = _prose(rng, 60) + " ", " " + _prose(rng, 60)
        rows.append((None, n, own[n][0] + passages[n % 40] + own[n][1], None, None))
    found = _by_id(chunk_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)))
    assert all(found[n]["n_removed"] == 0 for n in range(40))
    gone = [found[n]["n_removed"] / len(passages[n % 40].encode()) for n in range(40, 200)]
    assert np.mean([0.9 <= g <= 1.1 for g in gone]) > 0.98
    assert all(len(found[n]["text"].encode()) == found[n]["n_bytes"] - found[n]["n_removed"] for n in own)


def test_chunks_end_where_the_hash_peaks():
    for size in (1, 2, 30, 60, 5000):
        data = np.frombuffer(_prose(random.Random(1), size).encode()[:size], np.uint8)
        hashes = [int(h) if k + 1 == len(data) or data[k + 1] & 0xC0 != 0x80 else 0 for k, h in enumerate(chunk_dedup.gear_hashes(data))]
        near = chunk_dedup.AROUND
        peaks = [k + 1 for k, h in enumerate(hashes[:-1]) if h > max(hashes[max(0, k - near):k], default=0) and h >= max(hashes[k + 1:k + near + 1])]
        assert chunk_dedup.chunk_borders(data) == [0, *peaks, len(data)]


def test_chunks_resist_insertions():
    raw = _prose(random.Random(2), 2000).encode()

    def cut(text: bytes) -> set[bytes]:
        borders = chunk_dedup.chunk_borders(np.frombuffer(text, np.uint8))
        return {text[a:b] for a, b in zip(borders, borders[1:])}

    assert len(cut(raw) & cut(raw[:3000] + b"inserted" + raw[3000:])) > 0.97 * len(cut(raw))


def _components(texts, size):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while any(label[i] != label[j] for i, j in links):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return sets, label


@pytest.mark.parametrize("size, most", [(2, 512), (5, 512), (2, 6)])
def test_near_copies(documents, texts, size, most, monkeypatch):
    """Also with clusters spread over several tasks."""
    monkeypatch.setattr(near_dedup, "MOST_COMPARED", most)
    sets, label = _components(texts, size)
    for i, row in _by_id(near_dedup.find_near_copies(documents, shingle_words=size)).items():
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), label[i], label[i] == i)


def test_a_large_family_of_near_copies_stays_whole(spark, monkeypatch):
    """Pages from one template, each with a word of its own, in regions that have to be split."""
    monkeypatch.setattr(near_dedup, "MOST_IN_REGION", 20)
    words = _prose(random.Random(6), 1000)
    pages = spark.createDataFrame([(None, n, f"{words} page{n}", None, None) for n in range(100)], SCHEMA)
    assert {r["component_id"] for r in near_dedup.find_near_copies(pages, shingle_words=2).collect()} == {0}


def test_pairs_in_crowded_regions_are_found(spark, monkeypatch):
    """Form letters share many words, so they crowd the same regions; each has just one near copy, barely similar enough."""
    rng = random.Random(21)
    form, texts = _prose(rng, 91), {}
    for n in range(0, 300, 2):
        own = _prose(rng, 45).split()
        texts[n], texts[n + 1] = f"{form} {' '.join(own)}", f"{form} {' '.join(own[:31] + _prose(rng, 14).split())}"
    monkeypatch.setattr(near_dedup, "MOST_IN_REGION", 2)
    found = _by_id(near_dedup.find_near_copies(spark.createDataFrame([(None, n, t, None, None) for n, t in texts.items()], SCHEMA), shingle_words=2))
    assert {n: row["component_id"] for n, row in found.items()} == {n: n - n % 2 for n in texts}


def test_near_copies_with_missing_or_repeated_ids(spark):
    """Rows that share an id, or have none, don't connect the texts that each of them resembles."""
    rng = random.Random(7)
    a, b, c = (_prose(rng, 200) for _ in range(3))
    rows = [(1, a), (2, b), (None, a + " x"), (None, b + " x"), (3, c), (3, a + " y")]
    found = near_dedup.find_near_copies(spark.createDataFrame([(None, i, t, None, None) for i, t in rows], SCHEMA), shingle_words=2).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found) == [
        (0, 1, False), (0, 2, False), (1, 1, True), (2, 2, True), (3, 1, False), (3, 3, True)]


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, 160), (1, 2), (3, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 7 for k in [7, *range(100, 161)]}, 1: 1, 2: 1}


def test_components_of_a_dense_group_take_its_links_up_once(spark, monkeypatch):
    rows = []

    def stored(frame):
        rows.append((frame := storage.stored(frame)).count())
        return frame

    monkeypatch.setattr(components, "stored", stored)
    links = [(a, b) for a in range(60) for b in range(60) if a != b]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(n, 0) for n in range(60)}
    assert sum(rows) < 60 * 59 / 2 + 5 * 60


FINDERS = [exact_dedup.find_exact_copies, suffix_dedup.remove_repeated_strings, chunk_dedup.remove_repeated_passages, near_dedup.find_near_copies]


@pytest.mark.parametrize("find", FINDERS)
def test_empty_tables_and_repeated_or_missing_ids(spark, find):
    assert find(spark.createDataFrame([], SCHEMA)).collect() == []
    text = _prose(random.Random(4), 80)
    rows = [(None, i, t, None, None) for i, t in ((1, text), (1, text), (None, text), (None, None), (2, None))]
    assert sorted(str(r["doc_id"]) for r in find(spark.createDataFrame(rows, SCHEMA)).collect()) == ["1", "1", "2", "None", "None"]
