"""Packing tokenized documents into training sequences under several limits at once.

A sequence has a limit on tokens, on segments and on tokens that bear loss.
Its fullness is a vector, and so is what a document needs; the next document is
the one that fits and has the largest dot product of its needs with what is
still free, so long and short, prompt-heavy and answer-heavy documents mix.
When nothing fits whole, the document that can fill the rest is cut.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from strata.llm.texts import GROUP_BYTES, IS_SPACE, flat, groups, lower_case, word_borders


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most; by default only tokens count."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


#: Documents among which the packer of a task chooses.
POOL = 1024
#: Beyond this many words, a Python worker forgets the encodings of rare ones.
MEMORY = 1_000_000


class WordEncoder:
    """Encodes texts for tokenizers that never join words across white space, encoding each different word once."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words = pa.array([], pa.large_string())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.met = np.zeros(0, np.int64)  # in how many groups of texts each word stood

    def forget(self) -> None:
        """Keep the words met most often, at most half of them and none that was met once."""
        kept = self.met > max(1, np.median(self.met))
        lengths = np.diff(self.starts)
        self.ids, self.starts = self.ids[np.repeat(kept, lengths)], np.concatenate(([0], np.cumsum(lengths[kept])))
        self.words, self.met = self.words.filter(pa.array(kept)), self.met[kept]

    def learn(self, words: pa.Array) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))))
        self.words, self.met = pa.concat_arrays([self.words, words]), np.append(self.met, np.zeros(len(words), np.int64))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids start (plus the end)."""
        if len(self.words) > MEMORY:
            self.forget()
        data, borders = flat(texts)
        begins, word_ends, first = word_borders(data, borders)
        offsets = np.concatenate(([0], np.cumsum(word_ends - begins))).astype(np.int64)
        letters = _one_case(data, begins, word_ends)[~IS_SPACE[data]]
        words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(letters))
        words = words.dictionary_encode()
        slots = pc.index_in(words.dictionary, self.words)
        new = slots.is_null().to_numpy(zero_copy_only=False)
        slots = slots.fill_null(0).to_numpy().copy()
        slots[new] = len(self.words) + np.arange(new.sum())
        self.learn(words.dictionary.filter(pa.array(new)))
        self.met[slots] += 1
        slots = slots[words.indices.to_numpy()]
        count = self.starts[slots + 1] - self.starts[slots]
        ends = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.starts[slots] - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[first]


def _one_case(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Lower case, as the tokenizer ignores it, but for words that may hold the name of a special token, where case tells."""
    out = lower_case(data)
    marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    for word in np.unique(np.searchsorted(begins, marks, "right") - 1):
        out[begins[word]:ends[word]] = data[begins[word]:ends[word]]
    return out


@functools.cache
def load_encoder(path: str) -> WordEncoder:
    """One per Python worker, so that tasks after the first one know most words."""
    return WordEncoder(path)


class Packer:
    """Fills sequences from a pool of document rests; ``placed`` gets (document, start, length, sequence, offset)."""

    def __init__(self, limits: Limits) -> None:
        self.limits, self.sequence = limits, 0
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[list[int]] = []  # document, start, end, where its loss-bearing tokens start
        self.placed: list[tuple[int, int, int, int, int]] = []

    def add(self, document: int, length: int, loss_from: int = 0) -> None:
        """Cut off full sequences; the rest waits."""
        start, full = 0, min(self.limits.tokens, self.limits.loss_tokens)
        while length - start >= full:
            self.placed.append((document, start, full, self.sequence, 0))
            self.sequence, start = self.sequence + 1, start + full
        if length > start:
            self.waiting.append([document, start, length, loss_from])

    def pack(self, leave: int) -> None:
        """Fill sequences until at most ``leave`` documents, or less than a sequence of tokens, wait."""
        while len(self.waiting) > leave:
            table = np.array(self.waiting, np.int64)
            sizes = table[:, 2] - table[:, 1]
            needs = np.column_stack((sizes, np.ones(len(table)), table[:, 2] - np.clip(table[:, 3], table[:, 1], table[:, 2]))) / self.capacity
            here, total, gone = np.ones(len(table), bool), int(sizes.sum()), 0
            while gone < POOL // 4 and here.sum() > leave and total:
                before = int(here.sum())
                total -= self._fill(table, sizes, needs, here, total)
                gone += before - int(here.sum())
            self.waiting = [list(map(int, row)) for row in table[here]]
            if not gone and not total:
                break

    def _fill(self, table: np.ndarray, sizes: np.ndarray, needs: np.ndarray, here: np.ndarray, total: int) -> int:
        """Fill one sequence and return how many tokens it took."""
        # The last sequences are as long as a power of two, which needs no padding.
        most = self.limits.tokens if total >= self.limits.tokens else 1 << (total.bit_length() - 1)
        free, offset = np.array([most / self.limits.tokens, 1.0, 1.0]), 0
        one = 1 / self.limits.segments
        while offset < most and free[1] > one / 2:
            fits = here & (needs <= free + 1e-9).all(1)
            if free[1] < 1.5 * one:  # the last segment has to fill the rest
                fits &= sizes >= most - offset
            if fits.any():
                k = int(np.argmax(np.where(fits, needs @ free, -1.0)))
                take = int(sizes[k])
            else:
                k = int(np.argmax(np.where(here, sizes, -1)))
                if sizes[k] <= 0 or not here[k]:
                    break
                start, loss_from = int(table[k, 1]), int(table[k, 3])
                take = min(int(sizes[k]), most - offset, max(0, loss_from - start) + round(free[2] * self.limits.loss_tokens))
                if not take:
                    break
            start = int(table[k, 1])
            bearing = max(0, start + take - max(start, int(table[k, 3])))
            self.placed.append((int(table[k, 0]), start, take, self.sequence, offset))
            free -= np.array([take, 1, bearing]) / self.capacity
            offset += take
            table[k, 1] += take
            sizes[k] -= take
            needs[k] = np.array([sizes[k], 1, table[k, 2] - max(int(table[k, 1]), min(int(table[k, 3]), int(table[k, 2])))]) / self.capacity
            here[k] = sizes[k] > 0
        self.sequence += 1
        return offset


def pack_documents(documents: DataFrame, tokenizer_file: str, limits: Limits = Limits(), id: str = "doc_id", text: str = "text",
                   prompt_tokens: str | None = None, end_id: int = 2) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id and offset.

    A document's ids are those of ``text`` and ``end_id``; ``start`` counts its
    ids before the piece, ``offset`` those before it in its sequence, and ``ids``
    holds the piece as little-endian 32-bit numbers.  ``prompt_tokens`` names a
    column with how many first ids bear no loss (null: none).  Each task packs
    its own rows and ends with sequences as long as powers of two, so padding is
    left only where a limit other than that on tokens is reached.  A null text
    counts as empty and still has its end id; repeated rows are packed each; an
    empty table gives an empty result; other columns are ignored.

    ``tokenizer_file`` must be a tokenizer that splits at white space and drops it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = load_encoder(tokenizer_file), Packer(limits)
        first = TaskContext.get().partitionId() << 32
        texts: dict[int, tuple[object, np.ndarray]] = {}
        left: dict[int, int] = {}
        number = 0

        def placed() -> pa.RecordBatch:
            rows, packer.placed = packer.placed, []
            out = [(texts[d][0], start, length, texts[d][1][start:start + length].tobytes(), len(texts[d][1]), first + sequence, offset)
                   for d, start, length, sequence, offset in rows]
            for d, _, length, *_ in rows:
                left[d] -= length
                if not left[d]:
                    del texts[d], left[d]
            return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*out) if out else [()] * 7, schema)], schema=schema)

        schema = None
        for batch in groups(batches, "text", 4 * GROUP_BYTES):  # larger groups look fewer words up
            schema = schema or pa.schema([("id", batch.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                                          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            ids, starts = encoder.encode(batch.column("text"))
            for k, (name, prompt) in enumerate(zip(batch.column("id").to_pylist(), batch.column("prompt").to_pylist())):
                texts[number] = name, np.append(ids[starts[k]:starts[k + 1]], np.uint32(end_id)).astype("<u4")
                left[number] = len(texts[number][1])
                packer.add(number, left[number], min(prompt or 0, left[number]))
                number += 1
                if len(packer.waiting) >= POOL:
                    packer.pack(POOL // 2)
            yield placed()
        if schema:
            packer.pack(0)
            yield placed()

    chosen = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), (F.col(prompt_tokens) if prompt_tokens else F.lit(0)).cast("long").alias("prompt"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", id)
