"""Removing passages that earlier documents hold, by content-defined chunks.

A gear hash rolls over each text's bytes; a chunk ends where the hash is higher
than all around it, so borders depend on the nearby text alone and come back into
step after an insertion.  A chunk whose digest also stands in a document with a
smaller id is a repeat.  Passages seldom begin or end at a chunk's border, so runs
of repeats are extended on both sides, byte by byte, as far as the earlier document
agrees.  Those that are long enough then are cut out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from strata.llm.storage import stored
from strata.llm.texts import groups, or_null, whole_id

#: A chunk ends where the hash is the highest within this many bytes on both sides, on average after twice as many.
AROUND = 24
#: Uniform text, which has no highest hash, is cut after this many bytes.
MOST_CHUNK = 1024
#: Runs of repeated chunks from this length on are extended; shorter repeats after that are common phrases and stay.
LEAST_SEED, LEAST_RUN = 40, 150
#: How far a run is extended at most; longer chunks, one in a thousand, may leave the rest of their part.
REACH = 256
_GEAR = np.random.default_rng(8).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The hash after each byte: twice the one before plus the byte's code, modulo 2**32, so the last 32 bytes count."""
    hashes = _GEAR[data]
    for size in (1, 2, 4, 8, 16):
        hashes = np.concatenate((hashes[:size], hashes[size:] + (hashes[:-size] << np.uint32(size))))
    return hashes


def chunk_borders(data: np.ndarray) -> list[int]:
    """Where chunks begin, and the end of the text; characters are never split."""
    whole = np.append(data[1:] & 0xC0 != 0x80, True)
    hashes = np.where(whole, gear_hashes(data), np.uint32(0))
    highest = np.concatenate((np.zeros(AROUND, np.uint32), hashes, np.zeros(AROUND, np.uint32)))
    size = 1  # each number becomes the highest of itself and those after it, AROUND in all
    while size < AROUND:
        step = min(size, AROUND - size)
        highest = np.maximum(highest[:-step], highest[step:])
        size += step
    peaks = (hashes > highest[:len(data)]) & (hashes >= highest[AROUND + 1:][:len(data)]) if len(data) > 1 else np.zeros(len(data), bool)
    borders, last = [0], 0
    for end in [*(np.flatnonzero(peaks[:-1]) + 1).tolist(), len(data)]:
        while end - last > MOST_CHUNK:
            last += MOST_CHUNK
            while data[last] & 0xC0 == 0x80:
                last -= 1
            borders.append(last)
        borders.append(end)
        last = end
    return borders


def _chunks(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            counts, begins, sizes, digests = [], [], [], []
            for text in batch.column("text").to_pylist():
                raw = (text or "").encode()
                borders = chunk_borders(np.frombuffer(raw, np.uint8)) if raw else [0]
                counts.append(len(borders) - 1)
                begins += borders[:-1]
                sizes += [b - a for a, b in zip(borders, borders[1:])]
                digests += [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(borders, borders[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("id").to_numpy(), counts)), pa.array(begins, pa.int32()), pa.array(sizes, pa.int32()),
                                              pa.array(np.array(digests, np.uint64).view(np.int64))], ["id", "begin", "size", "digest"])

    return documents.mapInArrow(run, "id long, begin int, size int, digest long")


def _run_ends(repeats: DataFrame) -> DataFrame:
    """Both ends of every run of repeated chunks, and where in an earlier document the text beyond them is.

    Chunks of a run may have been met first in different documents; the one that holds most of the run tells.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, chunks in zip(batch.column("id").to_pylist(), batch.column("repeats").to_pylist()):
                runs: list[list[dict]] = []
                for chunk in sorted(chunks, key=lambda c: c["begin"]):
                    if runs and runs[-1][-1]["begin"] + runs[-1][-1]["size"] == chunk["begin"]:
                        runs[-1].append(chunk)
                    else:
                        runs.append([chunk])
                for own in runs:
                    begin, end = own[0]["begin"], own[-1]["begin"] + own[-1]["size"]
                    if end - begin >= LEAST_SEED:
                        held: Counter[tuple[int, int]] = Counter()
                        for chunk in own:
                            held[chunk["owner"]["id"], chunk["owner"]["begin"] - chunk["begin"]] += chunk["size"]
                        owner, shift = max(held, key=held.get)
                        out += [(name, begin, end, True, owner, max(0, begin + shift)), (name, begin, end, False, owner, max(0, end + shift))]
            columns = zip(*out) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int32()))],
                                             ["id", "begin", "end", "before", "owner", "place"])

    return repeats.mapInArrow(run, "id long, begin int, end int, before boolean, owner long, place int")


def _surroundings(documents: DataFrame) -> DataFrame:
    """The bytes before or after each of the wanted places of a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            out = []
            for name, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "places"))):
                raw = (text or "").encode()
                out += [(name, p["place"], p["before"], raw[max(0, p["place"] - REACH):p["place"]] if p["before"] else raw[p["place"]:p["place"] + REACH])
                        for p in places]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.bool_(), pa.binary()))],
                                             ["owner", "place", "before", "near"])

    return documents.mapInArrow(run, "owner long, place int, before boolean, near binary")


def extended_runs(raw: bytes, ends: list[dict]) -> list[list[int]]:
    """Where repeated passages begin and end, from the ends of their runs and what the earlier documents hold beyond them.

    Characters are never split; passages that overlap or touch become one.
    """
    found: dict[tuple[int, int], list[int]] = {}
    for end in ends:
        run = found.setdefault((end["begin"], end["end"]), [end["begin"], end["end"]])
        if end["before"]:
            run[0] -= len(commonprefix([raw[max(0, run[0] - REACH):run[0]][::-1], end["near"][::-1]]))
        else:
            run[1] += len(commonprefix([raw[run[1]:run[1] + REACH], end["near"]]))
    merged: list[list[int]] = []
    for begin, end in sorted(found.values()):
        while begin < end and raw[begin:begin + 1] and raw[begin] & 0xC0 == 0x80:
            begin += 1
        while end > begin and raw[end:end + 1] and raw[end] & 0xC0 == 0x80:
            end -= 1
        if end - begin < LEAST_RUN:
            continue
        if merged and merged[-1][1] >= begin:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([begin, end])
    return merged


def _cut(documents: DataFrame) -> DataFrame:
    """Texts without their repeated passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            out = []
            for name, text, ends in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "ends"))):
                raw = (text or "").encode()
                runs = extended_runs(raw, ends or [])
                edges = [0, *[x for r in runs for x in r], len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
                out.append((name, len(raw), sum(b - a for a, b in runs), len(runs), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.string()))], ["id", "n_bytes", "n_removed", "n_spans", "text"])

    return documents.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, text string")


def remove_repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, n_spans and the text without repeated passages.

    The smallest id keeps a passage; repeats inside one document stay.  A null
    text counts as empty.  Ids are integers; rows that repeat an id
    lose the same passages, and rows without one come last.  An empty table gives an empty result; other columns
    are ignored.
    """
    chosen = documents.select(whole_id(id).alias("id"), F.col(text).alias("text"))
    chunks = stored(_chunks(chosen))
    owners = stored(chunks.groupBy("digest").agg(F.min(F.struct("id", "begin")).alias("owner"), F.max("id").alias("last")).where("owner.id < last").drop("last"))
    repeats = (chunks.join(owners, "digest").where("id > owner.id").groupBy("id")
               .agg(F.collect_set(F.struct("begin", "size", "owner")).alias("repeats")))
    ends = stored(_run_ends(repeats))
    place = ["owner", "place", "before"]
    places = ends.select(place).distinct().groupBy("owner").agg(F.collect_list(F.struct("place", "before")).alias("places"))
    near = _surroundings(chosen.join(places, F.col("id") == F.col("owner")).select("id", "text", "places")).groupBy(place).agg(F.min("near").alias("near"))
    near = stored(near)  # so the next join reads both sides as they are, and Spark can split a passage that very many documents repeat
    known = ends.join(near, place).groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("begin", "end", "before", "near")).alias("ends"))
    joined = chosen.join(known, F.col("id") == F.col("of"), "left").select("id", "text", "ends")
    return _cut(joined).withColumn("id", or_null("id")).withColumnRenamed("id", id)
