"""Token links, groups and their counts against a plain recount, on texts that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import token_alignment

WORDS = "the of internationalization reading tokens Zürich élève 1234567 !!! -- 日本語 🙂 don't  \n\t x".split(" ")


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends], ends))


def _recount(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Each text's row, from the tokenizers' own output and loops over all pairs of tokens."""
    a_file, b_file = _files()
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    code = token_alignment.visible_bytes()
    links, shape = {}, {}
    for doc, text in texts.items():
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(code[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            links[doc], shape[doc] = [], (0, 0, 0, "")
            continue
        spans_a, spans_b = _spans(bytes_a), _spans(bytes_b)
        links[doc] = [(x, y) for x, (s, e) in zip(ids_a, spans_a) for y, (t, f) in zip(ids_b, spans_b) if s < f and t < e]
        borders = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = [(",".join(str(x) for x, (s, e) in zip(ids_a, spans_a) if lo < e <= hi), ",".join(str(x) for x, (s, e) in zip(ids_b, spans_b) if lo < e <= hi))
                  for lo, hi in zip([0, *borders], borders)]
        shape[doc] = (len(ids_a), len(ids_b), len(groups), ";".join("|".join(g) for g in groups))
    held = Counter(pair for found in links.values() for pair in set(found))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return {doc: (*shape[doc][:3], len(found), sum(held[p] == highest[p[0]] for p in found), sum(held[p] for p in found), shape[doc][3])
            for doc, found in links.items()}


def test_alignment_agrees_with_a_recount(spark, monkeypatch):
    rng = random.Random(3)
    texts = {n: " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 60))) for n in range(40)}
    texts |= {100: None, 101: "", 102: " ", 103: "a ▁ b", 104: "say <|endoftext|> and </s>", 105: "\0﻿é ﬁ", 106: "ab" * 3000, 107: texts[0]}
    frame = spark.createDataFrame([(n, t, "x", n) for n, t in texts.items()], "doc_id long, text string, chunk string, id int").repartition(3)
    want = _recount(texts)
    rows = token_alignment.align_tokenizers(frame, *_files(), with_groups=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) == want[r["doc_id"]]
        assert r["groups_sha256"] == (hashlib.sha256(r["groups"].encode()).hexdigest() if r["groups"] else "")
    empty = token_alignment.align_tokenizers(frame.limit(0), *_files())
    assert empty.count() == 0 and "groups" not in empty.columns


def test_long_runs_of_white_space_are_encoded():
    encoder = token_alignment.load_tokenizers(*_files())[0]
    text = " " * 1_500_000 + "a"
    assert len(encoder.bytes.join(encoder.encode(text))) == len(text)


def test_products_of_token_matrices():
    rng = np.random.default_rng(5)
    for size in (1, 7, 60):
        a, b = (np.append(np.flatnonzero(rng.random(size - 1) < 0.4) + 1, size) for _ in range(2))
        token_a, token_b = (np.searchsorted(ends, np.arange(size), "right") for ends in (a, b))
        dense_a, dense_b = np.eye(len(a), dtype=int)[:, token_a], np.eye(len(b), dtype=int)[:, token_b]
        rows, columns, shared = token_alignment.overlaps(a, b)
        found = np.zeros((len(a), len(b)), int)
        found[rows, columns] = shared
        assert (found == dense_a @ dense_b.T).all() and (shared > 0).all()
        borders = token_alignment.common_ends(a, b)
        rows, columns, values = token_alignment.shared_groups(a, b)
        pairs = {(i, j) for i in range(len(a)) for j in range(len(b)) if np.searchsorted(borders, a[i]) == np.searchsorted(borders, b[j])}
        assert set(zip(rows.tolist(), columns.tolist())) == pairs and (values == 1).all() and len(rows) == len(pairs)
    unordered = token_alignment.Sparse(np.array([0, 2]), np.array([1, 0])), token_alignment.Sparse(np.array([0, 1, 3]), np.array([2, 0, 2]))
    assert [x.tolist() for x in token_alignment.multiply(*unordered)] == [[0, 0], [0, 2], [1, 2]]
