"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

A text's bytes are the digits of a number in a large base, taken modulo two
primes.  Pieces are hashed on their own; joining two shifts the left one by
the right one's length, so a very long text is hashed piece by piece.  Texts
with equal fingerprints are then compared chunk by chunk: the least and the
greatest chunk at each place of a group must be the same, which needs neither
pairs nor a whole group in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.storage import stored
from strata.llm.texts import WHITE_SPACE, groups, or_null, whole_id

PRIMES = (2**31 - 1, 2**31 - 19)
BASE = 1_000_003
#: Digits that one floating-point dot product sums without rounding: 255 * 2**31 * 1024 < 2**53.
DIGITS = 1024
#: Bytes hashed at once, and bytes of a chunk that is compared.
PIECE_BYTES, CHUNK_BYTES = 4 << 20, 32 << 10
#: Tells a row from others with its id, or without one: ``look`` is a hash of its text.
ROW = ["id", "look"]


def combine(left: int, right: int, right_length: int, prime: int) -> int:
    """Fingerprint of two texts one after the other."""
    return (left * pow(BASE, right_length, prime) + right) % prime


def _piece_fingerprint(piece: bytes, prime: int) -> int:
    rows = -(-len(piece) // DIGITS)
    digits = np.zeros(rows * DIGITS, np.float64)
    digits[rows * DIGITS - len(piece):] = np.frombuffer(piece, np.uint8)  # leading zeros don't count
    powers = _powers(BASE, DIGITS, prime).astype(np.float64)
    parts = (digits.reshape(rows, DIGITS) @ powers).astype(np.uint64) % np.uint64(prime)
    shifts = _powers(pow(BASE, DIGITS, prime), rows, prime)
    return int((parts * shifts % np.uint64(prime)).sum() % np.uint64(prime))


_KNOWN: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    """base**(count - 1) down to base**0, modulo ``prime``."""
    known = _KNOWN.get((base, prime), np.ones(1, np.uint64))
    while len(known) < count:
        known = np.concatenate((known, known * np.uint64(pow(base, len(known), prime)) % np.uint64(prime)))
    _KNOWN[base, prime] = known
    return known[:count][::-1]


def fingerprint(text: bytes, primes: tuple[int, int] = PRIMES) -> int:
    """Both remainders of ``text`` in one number."""
    found = []
    for prime in primes:
        value = 0
        for start in range(0, len(text), PIECE_BYTES):
            piece = text[start:start + PIECE_BYTES]
            value = combine(value, _piece_fingerprint(piece, prime), len(piece), prime)
        found.append(value)
    return found[0] << 31 | found[1]


def _normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(None, WHITE_SPACE)


def _fingerprints(documents: DataFrame, primes: tuple[int, int]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            texts = [_normalised(x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *batch.select([*ROW, "n_chars"]).columns, pa.array(map(len, texts), pa.int64()),
                pa.array([fingerprint(x, primes) for x in texts], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in texts])], [*ROW, "n_chars", "n_bytes", "fingerprint", "text_sha256"])

    return documents.mapInArrow(run, "id long, look long, n_chars long, n_bytes long, fingerprint long, text_sha256 string")


def _chunks(documents: DataFrame) -> DataFrame:
    """A row per chunk of each normalised text, beside the other columns."""
    others = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            cut = [[x[i:i + CHUNK_BYTES] for i in range(0, len(x), CHUNK_BYTES)] for x in map(_normalised, batch.column("text").to_pylist())]
            rows = batch.select(others).take(pa.array(np.repeat(np.arange(len(cut)), [len(x) for x in cut])))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([k for x in cut for k in range(len(x))], pa.int64()),
                                              pa.array([c for x in cut for c in x], pa.binary())], [*others, "place", "chunk"])

    kinds = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in others)
    return documents.mapInArrow(run, f"{kinds}, place long, chunk binary")


GROUP = ["fingerprint", "n_bytes", "variant"]


def _split_collisions(documents: DataFrame, prints: DataFrame) -> DataFrame:
    """Give texts that differ though their fingerprints agree different values of ``variant``."""
    pending = stored(prints.groupBy(*GROUP).count().where("count > 1 AND n_bytes > 0").drop("count"))
    while True:
        members = prints.join(pending, GROUP, "left_semi").select(*ROW, *GROUP).distinct()
        chunks = _chunks(documents.join(members, ROW).select(*ROW, *GROUP, "text"))
        mixed = stored(chunks.groupBy(*GROUP, "place").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
                       .where("least <> greatest").drop("greatest"))
        if mixed.isEmpty():
            return prints
        other = (chunks.join(mixed, [*GROUP, "place"]).where("chunk <> least").groupBy(*ROW)
                 .agg(F.array_join(F.sort_array(F.collect_set("place")), ",").alias("places")))
        touched = mixed.select(*GROUP).distinct()
        prints = stored(prints.join(other, ROW, "left")
                        .withColumn("variant", F.concat("variant", F.coalesce(F.concat(F.lit("/"), "places"), F.lit("")))).drop("places"))
        pending = stored(prints.groupBy(*GROUP).count().where("count > 1").drop("count").join(
            touched.select("fingerprint", "n_bytes").distinct(), ["fingerprint", "n_bytes"], "left_semi"))


def find_exact_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", primes: tuple[int, int] = PRIMES) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are so without their white space.  Of equal ones,
    that with the most characters stays, then that with the smallest id.  A null
    text counts as empty, and empty texts equal each other.  Rows that repeat an
    id count one by one, and all rows with the kept id are kept.  An empty table
    gives an empty result; other columns are ignored.  Ids are integers; rows
    without one count as one document that comes last.
    """
    chosen = documents.select(whole_id(id).alias("id"), F.col(text).alias("text"),
                              F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("n_chars"), F.xxhash64(text).alias("look"))
    prints = stored(_fingerprints(chosen, primes).withColumn("variant", F.lit("")))
    prints = _split_collisions(chosen.drop("n_chars"), prints)
    best = stored(prints.groupBy(*GROUP).agg(F.min(F.struct((-F.col("n_chars")).alias("n"), "id")).alias("best"), F.count(F.lit(1)).alias("group_size"))
                  .where("group_size > 1"))
    joined = prints.join(best, GROUP, "left")
    keep = F.coalesce("best.id", "id")
    return joined.select(or_null("id").alias(id), or_null(keep).alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         (F.col("id") == keep).alias("kept"), "text_sha256")
