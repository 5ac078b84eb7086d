"""The language of a text, by how few bits each language needs to write it.

Every language has a tree of byte contexts: how often each byte followed the
last one, two and three bytes.  A byte that the longest known context has seen
is coded with its share there.  Otherwise the code pays for an escape and goes
on with the next shorter context, in which bytes that the longer one would have
coded no longer count, so all codes of a context add up to one.  The counts
are fixed after learning, so a text's length in bits doesn't depend on what was
scored before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.texts import GROUP_BYTES, flat, groups

#: Bytes of the longest context.
ORDER = 3
#: Contexts in a language's tree: those met most often.  Each takes a kilobyte of memory.
CONTEXTS = 4096
#: The byte that stands before a text's first one.
BEFORE = 10
#: The language of a text without letters.
UNDETERMINED = "und"


def bytes_with_context(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For texts laid end to end: each byte's text, and the byte below the three before it in that text as one number.

    Long texts come in several parts, so that memory doesn't depend on their length.
    """
    for lo in range(0, len(data), GROUP_BYTES):
        hi = min(len(data), lo + GROUP_BYTES)
        text = np.repeat(np.arange(len(starts) - 1), np.diff(np.clip(starts, lo, hi)))
        place = np.arange(lo, hi) - starts[text]
        numbers = data[lo:hi].astype(np.uint32)
        for k in range(1, ORDER + 1):
            earlier = np.where(place < k, BEFORE, data[np.maximum(0, np.arange(lo - k, hi - k))])
            numbers |= earlier.astype(np.uint32) << np.uint32(8 * k)
        yield text, numbers


@dataclass(frozen=True)
class ContextTree:
    """One language: ``bits[node, byte]`` to write a byte in each known context.

    ``known`` holds the contexts as sorted numbers, the context's length above its bytes.
    """

    known: np.ndarray
    bits: np.ndarray

    @classmethod
    def from_counts(cls, length: np.ndarray, context: np.ndarray, byte: np.ndarray, count: np.ndarray) -> ContextTree:
        """From how often each byte followed each context; a context's shorter ends must be there too."""
        known, node = np.unique((length.astype(np.int64) << 32) | context, return_inverse=True)
        counts = np.zeros((len(known), 256))
        counts[node, byte] = count
        share = np.zeros_like(counts)
        for k in range(ORDER + 1):
            here = np.flatnonzero(known >> 32 == k)
            shorter = ((k - 1) << 32) | (known[here] & ((1 << 8 * max(0, k - 1)) - 1))
            above = share[np.searchsorted(known, shorter)] if k else np.full((len(here), 256), 1 / 256)
            seen, total = counts[here] > 0, counts[here].sum(1, keepdims=True)
            kinds = seen.sum(1, keepdims=True)
            rest = np.where(seen, 0, above)
            left = rest.sum(1, keepdims=True)
            escape = np.where(kinds < 256, kinds / (total + kinds), 0)
            share[here] = counts[here] / total * (1 - escape) + rest / np.where(left > 0, left, 1) * escape
        return cls(known, -np.log2(share).astype(np.float32))

    def code_lengths(self, numbers: np.ndarray) -> np.ndarray:
        """Bits for each byte after the longest known end of its context."""
        node = np.zeros(len(numbers), np.int64)
        for k in range(ORDER + 1):
            wanted = (k << 32) | ((numbers >> 8).astype(np.int64) & ((1 << 8 * k) - 1))
            at = np.minimum(np.searchsorted(self.known, wanted), len(self.known) - 1)
            node = np.where(self.known[at] == wanted, at, node)
        return self.bits[node, numbers & 255]


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, and the bits that naming the language costs."""

    trees: dict[str, ContextTree]
    prior: np.ndarray

    def text_lengths(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits per text (rows) and language (columns), the language's name included."""
        out = np.tile(self.prior, (len(starts) - 1, 1))
        for text, numbers in bytes_with_context(data, starts):
            distinct = pa.array(numbers).dictionary_encode()
            place = distinct.indices.to_numpy()
            for column, tree in enumerate(self.trees.values()):
                out[:, column] += np.bincount(text, tree.code_lengths(distinct.dictionary.to_numpy())[place], len(out))
        return out


def learn_languages(documents: DataFrame, text: str = "text", language: str = "lang", contexts: int = CONTEXTS) -> LanguageModel:
    """A model of every language in ``documents``, counted over all their texts.

    A tree keeps the ``contexts`` most frequent contexts of its language, so the
    model's size depends on the number of languages alone.  Rows without a text or
    a language teach nothing; repeated rows count each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            names = batch.column("language").dictionary_encode()
            spoken = names.indices.to_numpy().astype(np.int64)
            for row, numbers in bytes_with_context(*flat(batch.column("text"))):
                found = pa.array((spoken[row] << 32) | numbers).value_counts()
                key = found.field("values").to_numpy()
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(key >> 32)), pa.array(key & 0xFFFFFFFF), found.field("counts")],
                                                 names=["language", "number", "count"])

    taught = documents.where(F.col(text).isNotNull() & F.col(language).isNotNull() & (F.length(text) > 0))
    taught = taught.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
    seen = taught.mapInArrow(run, "language string, number long, count long").groupBy("language", "number").agg(F.sum("count").alias("count"))
    before = F.shiftright("number", 8)
    ends = F.array(*[F.struct(F.lit(k).alias("length"), before.bitwiseAND((1 << 8 * k) - 1).alias("context")) for k in range(ORDER + 1)])
    followed = seen.select("language", F.inline(ends), F.col("number").bitwiseAND(255).alias("byte"), "count")
    followed = followed.groupBy("language", "length", "context", "byte").agg(F.sum("count").alias("count"))
    nodes = followed.groupBy("language", "length", "context").agg(
        F.sum("count").alias("total"), F.collect_list(F.struct("byte", "count")).alias("bytes"))
    # A shorter end of a context is met at least as often, and comes first if it is met as often.
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("total"), "length", "context"))
    kept = nodes.withColumn("rank", rank).where(F.col("rank") <= contexts).select("language", "length", "context", F.inline("bytes")).toPandas()
    # Naming a language costs bits by its share of all bytes.
    sizes = kept[kept.length == 0].groupby("language")["count"].sum()
    trees = {name: ContextTree.from_counts(*(part[c].to_numpy() for c in ("length", "context", "byte", "count")))
             for name, part in kept.groupby("language")}
    return LanguageModel(trees, -np.log2(sizes / sizes.sum()).to_numpy())


def identify_languages(documents: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, language and score.

    The language is the one whose tree writes the whole text in the fewest bits
    (of equals the first by name); ``score`` is its probability if one of the
    known languages wrote the text.  A null text and one without letters are
    ``und`` with score 0, and so is every text if the model knows no language.
    Repeated rows are judged alike, an empty table gives an empty result, and
    other columns are ignored.
    """
    names = np.array([*model.trees, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            if model.trees:
                bits = model.text_lengths(*flat(batch.column("text")))
                written = batch.column("written").to_numpy(zero_copy_only=False)
                best = np.where(written, bits.argmin(1), best)
                score = np.where(written, 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)], names=["id", "language", "score"])

    chosen = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("written"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, language string, score double").withColumnRenamed("id", id)
