"""Hard negatives for training embeddings: wrong answers that score nearly as well as the right ones.

Scores are inner products of whole numbers and must be exact, since ties and
limits decide who is chosen.  32-bit floats multiply matrices fastest but are
exact only up to 2**24.  So the matrices are multiplied modulo several small
primes, where every sum stays below that, and the remainders of a score give the
score itself, sign included, as long as the primes' product is larger than the
range of possible scores.

Queries meet all vectors in blocks.  The blocks are dealt over a grid, so that a
task holds one block of each side at a time, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.storage import stored

#: Vectors in a block.
BLOCK = 2048
#: Queries whose scores with a block are worked on at once, so that they stay in the processor's cache.
STRIP = 256
#: The grid: all vectors are dealt to this many lanes, each of which meets a copy of the queries...
LANES = 64
#: ...and this many blocks of queries share a copy of the vectors.
QUERY_BLOCKS = 128
#: Scores below this, times the places in a block, fit 64 bits.
MOST_SCORE = 1 << 50
#: Primes below 256, the largest first.
PRIMES = [p for p in range(255, 16, -1) if all(p % q for q in range(2, 16))]


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainders of whole numbers below 2**24 that lie nearest to zero, as 32-bit floats."""
    x = x - np.float32(prime) * np.rint(x * np.float32(1 / prime))
    # The quotient of a large number may be rounded to the wrong side.
    return x - np.float32(prime) * np.rint(x * np.float32(1 / prime))


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of whole numbers, by remainders modulo small primes."""
    longest = [np.sqrt((m.astype(float) ** 2).sum(1).max(initial=0)) for m in (left, right)]
    bound = longest[0] * longest[1] * (1 + 1e-9) + 1
    if bound > MOST_SCORE:
        raise ValueError(f"scores may reach {bound:.3g}, more than can be ranked; scale the vectors down")
    width = (1 << 24) // (PRIMES[0] // 2 + 1) ** 2 - 1  # so many products of remainders add up exactly
    total, step, digits = np.float32(0), 1, []
    for prime in PRIMES:
        a, b = (((m + prime // 2) % prime - prime // 2).astype(np.float32) for m in (left, right))
        rest = np.zeros((len(left), len(right)), np.float32)
        for first in range(0, left.shape[1], width):
            rest = centred(rest + a[:, first:first + width] @ b[:, first:first + width].T, prime)
        # Take off the digits found so far and divide by their primes: what is left is the next digit.
        for digit, earlier in digits:
            rest = centred((rest - digit) * np.float32(pow(earlier, -1, prime)), prime)
        digits.append((rest, prime))
        total = total + (rest * np.float32(step) if step * prime < 1 << 24 else rest.astype(np.int64) * step)
        step *= prime
        if step > 2 * bound:
            break
    return total.astype(np.int64)


@dataclass(frozen=True)
class Block:
    """Up to ``BLOCK`` vectors in order of their ids; for queries also the scores that set their limits."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, side: str, row: int) -> Block:
        ids, labels, *tables = (batch.column(f"{side}_{name}")[row].values.to_numpy() for name in COLUMNS)
        return cls(ids, labels, *(x.reshape(len(ids), -1) for x in tables))


#: Columns of a block, and their types.
COLUMNS = {"ids": "array<long>", "labels": "array<int>", "vectors": "array<int>", "scores": "array<long>"}


def _flat_table(rows: pa.ListArray) -> np.ndarray:
    """Lists as the rows of a matrix, laid end to end; shorter ones end in zeros."""
    sizes = np.diff(rows.offsets.to_numpy())
    values = rows.flatten().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out.ravel()


def _blocks(rows: DataFrame, side: str, most_blocks: int) -> DataFrame:
    """Rows (id, label, vector, scores) as blocks, in at most ``most_blocks`` partitions."""
    names = [f"{side}_{name}" for name in COLUMNS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                id, label, *tables = part.take(pc.sort_indices(part.column("id"))).columns
                yield pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in zip(
                    names, (id, label, *(pa.array(_flat_table(t)) for t in tables)))})

    # Few rows in many partitions would make many small blocks.
    return rows.coalesce(most_blocks).mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in zip(names, COLUMNS.values())))


def best_in_limits(scores: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, limits and columns of the ``keep`` highest allowed scores of each row within each of its limits.

    Of equal scores the first columns are taken.
    """
    size, none = scores.shape[1], np.iinfo(np.int64).min
    ranked = np.sort(np.where(allowed, scores * size + np.arange(size)[::-1], none), 1)
    after = np.stack([np.searchsorted(row, (high + 1) * size) for row, high in zip(ranked, most)])
    place = after[:, :, None] - np.arange(1, keep + 1)
    found = np.take_along_axis(ranked[:, None, :], np.maximum(place, 0), 2)
    row, limit, k = np.nonzero((place >= 0) & (found > none) & (found >= (least * size)[:, :, None]))
    return row, limit, size - 1 - found[row, limit, k] % size


def _best_partners(queries: DataFrame, vectors: DataFrame, same_label: bool, keep: int, limits: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each query and each of its scores, the best ``keep`` vectors within the limits that the score sets.

    Vectors have the query's label and another id, or another label.  Returns
    query, limit (the score's place), id, score and rank.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                asked, given = Block.read(batch, "q", k), Block.read(batch, "v", k)
                wide = min(asked.vectors.shape[1], given.vectors.shape[1])
                for first in range(0, len(asked.ids), STRIP):
                    strip = slice(first, first + STRIP)
                    scores = exact_products(asked.vectors[strip, :wide], given.vectors[:, :wide])
                    alike = asked.labels[strip, None] == given.labels
                    allowed = alike & (asked.ids[strip, None] != given.ids) if same_label else ~alike
                    row, limit, column = best_in_limits(scores, allowed, *limits(asked.scores[strip]), keep)
                    yield pa.RecordBatch.from_arrays([pa.array(asked.ids[strip][row]), pa.array(limit.astype(np.int32)), pa.array(given.ids[column]),
                                                      pa.array(scores[row, column])], names=["query", "limit", "id", "score"])

    queries = stored(queries)
    blocks = queries.count() // BLOCK + 1
    copies = blocks // QUERY_BLOCKS + 1
    dealt = lambda places: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(places)).cast("int")
    asked = stored(_blocks(queries, "q", blocks).withColumn("copy", dealt(copies))).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    given = vectors.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    # The stored size of the queries doesn't show that every lane gets a copy, so Spark might broadcast them all.
    found = given.join(asked.hint("merge"), ["lane", "copy"]).drop("lane", "copy").mapInArrow(run, "query long, limit int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query", "limit").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
                        positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Each component counts as the whole number not above ``scale`` times itself,
    and a score is the inner product with the anchor.  An anchor's positives are
    the ``positives`` other vectors of its label with the highest scores.  For each
    of them follow the ``negatives`` highest scores of other labels that lie between
    the given percentages of the positive's score.  Of equal scores the smaller id
    comes first.

    Rows without an id or a label, without a vector, or with a component that is
    null or not finite take no part.  A shorter vector counts as if it ended in
    zeros.  An anchor whose id repeats is asked once, by its smallest vector; other
    repeated rows count each.  An empty table gives an empty result; other columns
    are ignored.  Vectors so large that scores could pass 2**50 raise an error.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("int").alias("label"), whole.alias("vector"), F.array(F.lit(0).cast("long")).alias("scores"),
        is_anchor.alias("asks"))
    lane = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(LANES)).cast("int")
    blocks = stored(_blocks(rows.drop("asks"), "v", vectors.count() // BLOCK + 1).withColumn("lane", lane))
    anchors = stored(rows.where("asks").groupBy("id").agg(F.min(F.struct("vector", "label", "scores")).alias("x")).select("id", "x.label", "x.vector", "x.scores"))
    right = stored(_best_partners(anchors, blocks, True, positives, lambda score: (score - MOST_SCORE, score + MOST_SCORE)))
    scores = right.groupBy(F.col("query").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
    wrong = _best_partners(anchors.drop("scores").join(scores, "id").select("id", "label", "vector", F.col("found.score").alias("scores")), blocks, False, negatives,
                           lambda score: (-(-percent[0] * score // 100), percent[1] * score // 100))
    pairs = right.select("query", (F.col("rank") - 1).alias("limit"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(wrong, ["query", "limit"]).select(F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                                        F.col("score").alias("negative_score"))
