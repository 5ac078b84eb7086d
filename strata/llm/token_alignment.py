"""Which tokens of two tokenizers cover the same bytes of a text.

Models with different tokenizers meet on text alone: to carry scores, labels or
embeddings from one to the other, one must know which tokens lie on the same
bytes.  A text's tokens and bytes form a 0/1 matrix for each tokenizer, with a
row per token.  The product of one with the transpose of the other holds a
number for each pair of tokens that overlap: how many bytes they share.  Where
both tokenizers end a token at the same byte, the text falls into groups; the
product of the token-group matrices links all tokens of a group.

A link is worth more if it is common, so pairs of ids are counted over the
whole corpus.  Documents are worked on in chunks.  A chunk asks for the counts of
its different pairs, so neither all counts nor all links meet in one place.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from strata.llm.storage import stored
from strata.llm.texts import flat, groups
from strata.llm.token_counts import PATTERN

#: A pair of ids is one number: the first tokenizer's id times this, plus the second's.
PAIR = 1 << 32


@dataclass(frozen=True)
class Sparse:
    """A 0/1 matrix in compressed rows: row ``r`` has ones in ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def multiply(left: Sparse, right: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the product's nonzero entries, in order.

    Each row of the product is the sum of those rows of ``right`` that the row of
    ``left`` names, so only entries that exist are ever touched.
    """
    sizes = np.diff(right.starts)[left.columns]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    entries = right.columns[np.repeat(right.starts[:-1][left.columns] - ends[:-1], sizes) + np.arange(ends[-1])]
    rows = np.repeat(np.arange(len(left.starts) - 1, dtype=np.int32), np.diff(ends[left.starts]))
    same_row = rows[1:] == rows[:-1]
    if (same_row & (entries[1:] < entries[:-1])).any():
        order = np.lexsort((entries, rows))
        entries = entries[order]
    first = np.flatnonzero(np.concatenate(([True], ~same_row | (entries[1:] != entries[:-1])))[:len(rows)])
    return rows[first], entries[first], np.diff(np.append(first, len(rows)))


def by_token(ends: np.ndarray, size: int) -> Sparse:
    """The token-byte matrix of tokens that lie end to end."""
    return Sparse(np.concatenate(([0], ends)), np.arange(size, dtype=np.int32))


def by_byte(ends: np.ndarray) -> Sparse:
    """Its transpose: each byte's token."""
    lengths = np.diff(np.concatenate(([0], ends)))
    owner = np.repeat(np.arange(len(ends), dtype=np.int32), lengths)
    return Sparse(np.arange(len(owner) + 1, dtype=np.int32), owner)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many bytes."""
    size = int(ends_a[-1]) if len(ends_a) else 0
    return multiply(by_token(ends_a, size), by_byte(ends_b))


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Where both tokenizers end a token: the ends of the groups."""
    return ends_a[np.isin(ends_a, ends_b, assume_unique=True)]


def shared_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens in the same group."""
    borders = common_ends(ends_a, ends_b)
    a, b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
    return multiply(Sparse(np.arange(len(a) + 1), a), Sparse(np.searchsorted(b, np.arange(len(borders) + 1)), np.arange(len(b))))


class TokenBytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.data[np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def visible_bytes() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """A byte-level tokenizer file; strings of special tokens are plain text to it."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        model, code = json.loads(Path(path).read_text()), visible_bytes()
        special = {x["id"] for x in model["added_tokens"]}
        vocabulary = {i: bytes(code[c] for c in token) for token, i in model["model"]["vocab"].items() if i not in special}
        self.bytes = TokenBytes([vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)])
        # The same vocabulary as ranks encodes four times as fast.
        self.ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={b: i for i, b in vocabulary.items()}, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.ranks.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # it can't match very long runs of white space
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)


class SentencePieces:
    """A SentencePiece model that writes a space before each text."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = TokenBytes([bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                                 for i, name in enumerate(names)])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)


@functools.cache
def load_tokenizers(byte_file: str, piece_file: str) -> tuple[BytePairs, SentencePieces, pa.Array]:
    """Both tokenizers, and every id as decimal digits with each of the three separators; once per Python worker."""
    a, b = BytePairs(byte_file), SentencePieces(piece_file)
    most = max(len(a.bytes.lengths), len(b.bytes.lengths))
    return a, b, pa.array([f"{i}{mark}" for i in range(most) for mark in ",|;"], pa.large_string())


@dataclass
class Tokens:
    """The tokens of many texts, laid end to end: ids, where each ends in the bytes, and where each text's tokens start."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def _tokens(encoded: list[np.ndarray], table: TokenBytes) -> Tokens:
    ids = np.concatenate([np.zeros(0, np.int64), *encoded])
    return Tokens(ids, np.cumsum(table.lengths[ids]), np.concatenate(([0], np.cumsum([len(x) for x in encoded]))).astype(np.int64))


def encode_both(texts: list[str | None], a: BytePairs, b: SentencePieces) -> tuple[Tokens, Tokens]:
    """Tokens of a space and each text by both tokenizers; a text that either can't give back has none."""
    none = np.zeros(0, np.int64)
    found_a, found_b = [], []
    for text in texts:
        whole = np.frombuffer(f" {text or ''}".encode(), np.uint8)
        ids_a, ids_b = (a.encode(f" {text}"), b.encode(text)) if text else (none, none)
        whole_again = text and all(np.array_equal(t.bytes.join(ids), whole) for t, ids in ((a, ids_a), (b, ids_b)))
        found_a.append(ids_a if whole_again else none)
        found_b.append(ids_b if whole_again else none)
    return _tokens(found_a, a.bytes), _tokens(found_b, b.bytes)


def group_texts(a: Tokens, b: Tokens, borders: np.ndarray, digits: pa.Array) -> list[memoryview]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
    ends, ids = np.concatenate((a.ends, b.ends)), np.concatenate((a.ids, b.ids))
    group = np.searchsorted(borders, ends)
    last = borders[group] == ends  # the last token of its side in the group
    place = np.argsort(2 * group + side, kind="stable")
    words = digits.take(pa.array((3 * ids + np.where(last, 1 + side, 0))[place]))
    data, starts = flat(words)
    edges = starts[a.first + b.first]
    return [memoryview(data[lo:max(lo, hi - 1)]) for lo, hi in zip(edges[:-1], edges[1:])]


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str, id: str = "doc_id", text: str = "text",
                     with_groups: bool = False) -> DataFrame:
    """One row per input row: how the tokens of two tokenizers lie on each other.

    ``byte_file`` is a byte-level tokenizer, ``piece_file`` a SentencePiece model;
    both encode the text after a space.  ``n_a`` and ``n_b`` count tokens,
    ``n_groups`` the stretches between common token ends, ``n_links`` the pairs of
    tokens that overlap.  A pair of ids counts once for each document that links
    it; ``count_sum`` adds these counts over the links, and ``n_best`` counts the
    links whose count is the highest of their first id.  ``groups_sha256`` is a
    checksum of the groups written as ``a1,a2|b1;a3|b2,b3``, and ``with_groups``
    adds that text as ``groups``.

    A null or empty text, and one that a tokenizer doesn't give back byte for
    byte, has no tokens, zeros and an empty checksum.  Repeated rows are counted
    each; an empty table gives an empty result; other columns are ignored.  A
    text is never cut, so memory grows with the longest one.
    """
    chosen = documents.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, digits = load_tokenizers(byte_file, piece_file)
        chunk = TaskContext.get().partitionId() << 32
        for batch in groups(batches, "text"):
            tokens_a, tokens_b = encode_both(batch.column("text").to_pylist(), a, b)
            borders = common_ends(tokens_a.ends, tokens_b.ends)
            in_a, in_b, _ = overlaps(tokens_a.ends, tokens_b.ends)
            link_starts = np.searchsorted(in_a, tokens_a.first)
            pairs = pa.array(tokens_a.ids[in_a] * PAIR + tokens_b.ids[in_b]).dictionary_encode()
            n_pairs = max(1, len(pairs.dictionary))
            row = np.repeat(np.arange(len(batch)), np.diff(link_starts))
            held, times = np.unique(row * n_pairs + pairs.indices.to_numpy(), return_counts=True)
            texts = group_texts(tokens_a, tokens_b, borders, digits)
            ends = np.concatenate(([0], tokens_a.ends))[tokens_a.first]
            rows = {"id": batch.column("id").to_pylist(), "n_a": np.diff(tokens_a.first), "n_b": np.diff(tokens_b.first),
                    "n_groups": np.diff(np.searchsorted(borders, ends, "right")), "n_links": np.diff(link_starts),
                    "n_pairs": np.diff(np.searchsorted(held, np.arange(len(batch) + 1) * n_pairs)),
                    "groups_sha256": [hashlib.sha256(x).hexdigest() if len(x) else "" for x in texts],
                    "groups": [str(x, "ascii") if with_groups else None for x in texts]}
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk], pa.int64()), **{name: pa.array([values], pa.list_(
                    batch.schema.field("id").type if name == "id" else pa.string() if name.startswith("groups") else pa.int64()))
                    for name, values in rows.items()},
                "pairs": pa.array([pairs.dictionary.to_numpy()], pa.list_(pa.int64())),
                "documents": pa.array([np.bincount(held % n_pairs, minlength=len(pairs.dictionary))], pa.list_(pa.int32())),
                "held": pa.array([(held % n_pairs).astype("<u4").tobytes()], pa.binary()),
                "times": pa.array([times.astype("<u4").tobytes()], pa.binary())})
            chunk += 1

    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_pairs")
    chunks = stored(chosen.mapInArrow(run, f"chunk long, id array<{kind}>, {', '.join(f'{n} array<long>' for n in numbers)}, "
                                      "groups_sha256 array<string>, groups array<string>, pairs array<long>, documents array<int>, "
                                      "held binary, times binary"))
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "x")).select(
        "chunk", "place", "x.pairs", "x.documents")
    counts = asked.groupBy("pairs").agg(F.sum("documents").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32))))
    answers = asked.join(counts, "pairs").groupBy("chunk").agg(F.collect_list(F.struct("place", "count", "best")).alias("answers"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                one = {name: batch.column(name)[k] for name in batch.schema.names}
                held, times = (np.frombuffer(one[name].as_py(), "<u4").astype(np.int64) for name in ("held", "times"))
                count, best = np.zeros(len(held), np.int64), np.zeros(len(held), bool)
                if one["answers"].is_valid:
                    answer = one["answers"].values
                    place = np.argsort(answer.field("place").to_numpy())
                    count = answer.field("count").to_numpy()[place][held]
                    best = answer.field("best").to_numpy(zero_copy_only=False)[place][held]
                edges = np.concatenate(([0], np.cumsum(one["n_pairs"].values.to_numpy())))
                sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[edges]) for x in (times * best, times * count)]
                yield pa.RecordBatch.from_arrays(
                    [one[name].values for name in ("id", *numbers[:4])] + [pa.array(x) for x in sums] + [one["groups_sha256"].values, one["groups"].values],
                    names=["id", *numbers[:4], "n_best", "count_sum", "groups_sha256", "groups"])

    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, groups string"
    out = chunks.drop("pairs", "documents").join(answers, "chunk", "left").mapInArrow(add_up, schema).withColumnRenamed("id", id)
    return out if with_groups else out.drop("groups")
