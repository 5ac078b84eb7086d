"""Removing byte strings that also stand in an earlier document, by suffix arrays.

Which texts can share a string is found first.  Every 50-byte string has an
anchor: of the 16-byte pieces in it, the first one with the least hash.  Equal strings
have equal anchors, so only anchors seen in several documents matter, and only
their surroundings travel, each to the task that owns the anchor.

There a suffix array is built by two-stage sorting.  Only suffixes smaller
than their successor are sorted directly; a scan over the buckets of first
bytes puts all the others in place, as each follows from its successor's
place.  Neighbours with a common prefix of 50 bytes hold the same string, and
the smallest document among them keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from strata.llm.storage import stored
from strata.llm.texts import flat, groups, mix, or_null, whole_id

#: Bytes of a string that counts as repeated, of an anchor, and how many anchor positions such a string has.
LENGTH, PIECE = 50, 16
REACH = LENGTH - PIECE + 1
#: Bytes of text in a block, and text per bucket of anchors.
BLOCK_BYTES, BUCKET_BYTES = 2_000_000, 4_000_000
#: Anchors in more blocks than this are too common for one task: their strings are spread by their own hashes.
COMMON_BLOCKS = 2048
#: Bytes sorted at once.
SORTED_BYTES = 1_500_000
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, joined from powers of two."""
    total = max(0, len(data) - length + 1)
    part, size, out, done = _CODES[data], 1, np.zeros(total, np.uint64), 0
    while done < length:
        if length & size:
            out = out * np.uint64(pow(_BASE, size, 1 << 64)) + part[done:done + total]
            done += size
        if done < length:
            part = part[:len(part) - size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
            size *= 2
    return mix(out)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:len(values) - size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors in texts laid end to end: position, hash, and the first and last start of the strings they stand for."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = rolling_hashes(data, PIECE)
    low = np.uint64(0xFFFFFFFF)
    at = (_sliding((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), REACH, np.minimum) & low).astype(np.int64)
    borders = np.flatnonzero(np.diff(at)) + 1
    first, last = np.append(0, borders), np.append(borders, len(at)) - 1
    at = at[first]
    text = np.searchsorted(ends, at, "right")
    first, last = np.maximum(first, np.append(0, ends)[text]), np.minimum(last, ends[text] - LENGTH)
    whole = first <= last
    return at[whole], hashes[at[whole]], first[whole], last[whole]


def sort_suffixes(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """All suffixes of ``text`` in the order of their first ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # Stage 1: suffixes smaller than their successor; in a run of equal bytes the first change decides.
    rises = np.append(text[:-1] < text[1:], False)
    change = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    smaller = rises[change[np.searchsorted(change, np.arange(n))]]
    words = _words(text, depth)
    order = np.flatnonzero(smaller)
    order = order[np.argsort(words[order], kind="stable")]
    tied = np.concatenate(([False], words[order[1:]] == words[order[:-1]])) if len(order) else np.zeros(0, bool)
    for offset in range(8, depth, 8):
        if not tied.any():
            break
        open_ = tied | np.append(tied[1:], False)
        rank, rows = np.cumsum(~tied)[open_], order[open_]
        following = words[rows + offset]
        new = np.lexsort((following, rank))
        rows, following = rows[new], following[new]
        order[open_] = rows
        tied[np.flatnonzero(open_)[1:]] &= following[1:] == following[:-1]
    # Stage 2: scan the buckets; whatever precedes a suffix already in place comes next in its own bucket.
    borders = np.searchsorted(text[order], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    done = []
    for byte in range(256):
        bucket, now = [], np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(now):
            bucket.append(now)
            now = now[now > 0] - 1
            now = now[text[now] == byte]
        placed = np.concatenate([*bucket, order[borders[byte]:borders[byte + 1]]])
        done.append(placed)
        before = placed[placed > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        by_byte = np.argsort(first, kind="stable")
        before, first = before[by_byte], first[by_byte]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[text[part[0]]].append(part)
    return np.concatenate(done)


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros after the end."""
    words = np.concatenate((text, np.zeros(depth + 16, np.uint8))).astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words


def first_owners(text: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For the strings of LENGTH bytes from ``starts`` on: the smallest owner of an equal one."""
    place = np.full(len(text), -1)
    place[starts] = np.arange(len(starts))
    order = place[sort_suffixes(text)]
    order = order[order >= 0]
    at, words = starts[order], _words(text, LENGTH)
    same = np.ones(max(0, len(at) - 1), bool)
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        same &= words[at[1:] + offset] == words[at[:-1] + offset]
    heads = np.flatnonzero(np.concatenate(([True], ~same)))
    out = np.empty_like(owners)
    out[order] = np.repeat(np.minimum.reduceat(owners[order], heads), np.diff(np.append(heads, len(order))))
    return out


def _blocks(documents: DataFrame) -> DataFrame:
    """Documents side by side in blocks: their ids, ends and compressed bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in groups(batches, "text", BLOCK_BYTES):
            data, starts = flat(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([batch.column("id").to_numpy().tobytes()], pa.binary()),
                                              pa.array([starts[1:].tobytes()], pa.binary()), pa.array([_packed(data)], pa.binary()), pa.array([len(data)])],
                                             ["block", "ids", "ends", "data", "n_bytes"])
            number += 1

    return documents.mapInArrow(run, "block long, ids binary, ends binary, data binary, n_bytes long")


def _numbers(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_py() or b"", kind)


def _packed(data: np.ndarray) -> bytes:
    return zstandard.compress(data.tobytes(), 3)


def _unpacked(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value.as_py()), np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for k in range(len(batch)):
            yield {name: batch.column(name)[k] for name in batch.schema.names}


def _split(values: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with the indexes that have it."""
    order = np.argsort(keys, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(order) else []:
        yield int(keys[part[0]]), values[part]


def _anchor_lists(blocks: DataFrame, buckets: int) -> DataFrame:
    """Each block's different anchors, packed per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys = np.unique(anchors(_unpacked(row["data"]), _numbers(row["ends"], np.int64))[1])
            found = [(b, k.tobytes()) for b, k in _split((keys >> np.uint64(32)).astype(np.uint32), keys % np.uint64(buckets))]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.int64()), pa.array([row["block"].as_py()] * len(found), pa.int64()),
                                              pa.array([k for _, k in found], pa.binary())], ["bucket", "block", "keys"])

    return blocks.select("block", "ends", "data").mapInArrow(run, "bucket long, block long, keys binary")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict[str, pa.Scalar]]]:
    """Rows of equal bucket from a sorted partition."""
    held: list[dict[str, pa.Scalar]] = []
    for row in _rows(batches):
        if held and held[0]["bucket"] != row["bucket"]:
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def _shared_anchors(lists: DataFrame, buckets: int) -> DataFrame:
    """Per block the anchors that other blocks have too, and those too common for one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buckets(batches):
            lists = [_numbers(r["keys"], np.uint32) for r in rows]
            keys, times = np.unique(np.concatenate(lists), return_counts=True)
            full = lambda k: ((k.astype(np.uint64) << np.uint64(32)) | np.uint64(rows[0]["bucket"].as_py())).tobytes()
            shared, common = keys[times > 1], keys[times > COMMON_BLOCKS]
            out = [(r["block"].as_py(), full(k[np.isin(k, shared, assume_unique=True)]), full(k[np.isin(k, common, assume_unique=True)])) for r, k in zip(rows, lists)]
            out = [x for x in out if x[1]]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary()), pa.array([x[2] for x in out], pa.binary())],
                                             ["block", "shared", "common"])

    return lists.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "block long, shared binary, common binary")


def _surroundings(blocks: DataFrame, buckets: int) -> DataFrame:
    """What surrounds shared anchors, packed per bucket: bytes, string starts in the block, and documents.

    Of equal surroundings in a block only the smallest document's travel; the
    others' strings are repeats already, and pass on as ``removed``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, ends, ids = _unpacked(row["data"]), _numbers(row["ends"], np.int64), _numbers(row["ids"], np.int64)
            at, keys, first, last = anchors(data, ends)
            if not len(at):
                continue
            owner = np.searchsorted(ends, at, "right")
            packed = (keys >> np.uint64(32) << np.uint64(32)) | keys % np.uint64(buckets)
            lists = lambda name: np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in row[name].as_py() or []]])
            _, group = np.unique(packed, return_inverse=True)
            low, high = np.full(group.max() + 1, np.iinfo(np.int64).max), np.full(group.max() + 1, np.iinfo(np.int64).min)
            np.minimum.at(low, group, ids[owner])
            np.maximum.at(high, group, ids[owner])
            use = np.isin(packed, lists("shared")) | (low < high)[group]
            spread = use & np.isin(packed, lists("common"))
            # Common anchors: one string each, owned by its own hash.
            count = (last - first + 1)[spread]
            single = np.repeat(first[spread] - np.append(0, np.cumsum(count))[:-1], count) + np.arange(count.sum())
            single = np.unique(single)
            strings = rolling_hashes(data, LENGTH)[single] if len(single) else np.zeros(0, np.uint64)
            use &= ~spread
            first, last = np.concatenate((first[use], single)), np.concatenate((last[use], single))
            keys, owner = np.concatenate((keys[use], strings)), np.concatenate((ids[owner[use]], ids[np.searchsorted(ends, single, "right")]))
            anchor_at = np.concatenate((at[use], single))
            sums, inverse = _running(data)
            look = mix((sums[last + LENGTH] - sums[first]) * inverse[first]) ^ mix((anchor_at - first).astype(np.uint64) * np.uint64(997) + (last - first).astype(np.uint64)) ^ keys
            _, group = np.unique(look, return_inverse=True)
            low = np.full(group.max() + 1 if len(group) else 0, np.iinfo(np.int64).max)
            np.minimum.at(low, group, owner)
            repeat = owner > low[group]
            gone = _ranges(first[repeat], last[repeat] + 1)
            out = [(k % buckets, b"", b"", b"", _runs(gone)) for k in [row["block"].as_py()] if len(gone)]
            stay = np.flatnonzero(~repeat)
            for bucket, rows in _split(stay, keys[stay] % np.uint64(buckets)):
                rows = rows[np.argsort(keys[rows], kind="stable")]
                spans = np.column_stack((first[rows], last[rows] - first[rows] + 1)).astype(np.uint32)
                out.append((bucket, _packed(data[_ranges(first[rows], last[rows] + LENGTH)]), spans.tobytes(),
                            np.column_stack((keys[rows].view(np.int64), owner[rows])).tobytes(), b""))
            yield pa.RecordBatch.from_arrays([pa.array([row["block"].as_py()] * len(out), pa.int64()), pa.array([x[0] for x in out], pa.int64()),
                                              *[pa.array([x[k] for x in out], pa.binary()) for k in range(1, 5)]], ["block", "bucket", "data", "spans", "owners", "removed"])

    return blocks.mapInArrow(run, "block long, bucket long, data binary, spans binary, owners binary, removed binary")


def _running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums, and what divides a difference of them by the power at its start."""
    powers = lambda base: np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(data), base, np.uint64))), dtype=np.uint64)
    return np.concatenate(([np.uint64(0)], np.cumsum(_CODES[data] * powers(_BASE)[:-1], dtype=np.uint64))), powers(pow(_BASE, -1, 1 << 64))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    count = ends - starts
    return np.repeat(starts - np.append(0, np.cumsum(count))[:-1], count) + np.arange(count.sum())


def _runs(positions: np.ndarray) -> bytes:
    """Packs positions as the first and last of each run of successive ones."""
    positions = np.unique(positions)
    new = np.flatnonzero(np.diff(positions) != 1)
    return np.column_stack((positions[np.append(0, new + 1)], positions[np.append(new, len(positions) - 1)])).astype(np.uint32).tobytes()


def _repeated(surroundings: DataFrame) -> DataFrame:
    """Per block the starts of strings that a smaller document has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buckets(batches):
            gone = [(r["block"].as_py(), r["removed"].as_py()) for r in rows if r["removed"].as_py()]
            rows = [r for r in rows if r["data"].as_py()]
            if rows:
                spans = np.concatenate([_numbers(r["spans"], np.uint32).reshape(-1, 2) for r in rows]).astype(np.int64)
                owners = np.concatenate([_numbers(r["owners"], np.int64).reshape(-1, 2) for r in rows])
                data = np.concatenate([_unpacked(r["data"]) for r in rows])
                of_row = np.repeat(np.arange(len(rows)), [len(r["spans"].as_py()) // 8 for r in rows])
                sizes = spans[:, 1] + LENGTH - 1
                begins = np.append(0, np.cumsum(sizes))[:-1]
                # Equal surroundings are sorted once, for the smallest document that has them.
                sums, inverse = _running(data)
                look = mix((sums[begins + sizes] - sums[begins]) * inverse[begins]) ^ mix(sizes.astype(np.uint64)) ^ owners[:, 0].view(np.uint64)
                _, one, group = np.unique(look, return_index=True, return_inverse=True)
                least = np.full(len(one), np.iinfo(np.int64).max)
                np.minimum.at(least, group, owners[:, 1])
                order = np.argsort(owners[one, 0], kind="stable")
                # Whole anchors, about SORTED_BYTES at once.
                new = np.flatnonzero(np.diff(owners[one[order], 0])) + 1
                cuts = new[np.flatnonzero(np.diff(np.cumsum(sizes[one[order]])[new] // SORTED_BYTES)) + 1] if len(new) else new
                place = np.append(0, np.cumsum(spans[one, 1]))
                first = np.empty(place[-1], np.int64)
                for part in np.split(order, cuts):
                    chosen = one[part]
                    text = data[_ranges(begins[chosen], begins[chosen] + sizes[chosen])]
                    at = np.append(0, np.cumsum(sizes[chosen]))[:-1]
                    found = first_owners(text, _ranges(at, at + spans[chosen, 1]), np.repeat(least[part], spans[chosen, 1]))
                    first[_ranges(place[part], place[part] + spans[chosen, 1])] = found
                repeat = first[_ranges(place[group], place[group] + spans[:, 1])] < np.repeat(owners[:, 1], spans[:, 1])
                where, row = _ranges(spans[:, 0], spans[:, 0] + spans[:, 1])[repeat], np.repeat(of_row, spans[:, 1])[repeat]
                lost: list[np.ndarray | None] = [None] * len(rows)
                for k, positions in _split(where, row):
                    lost[k] = positions
                gone += [(r["block"].as_py(), _runs(x)) for r, x in zip(rows, lost) if x is not None]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in gone], pa.int64()), pa.array([x for _, x in gone], pa.binary())], ["block", "removed"])

    return surroundings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "block long, removed binary")


def _without(blocks: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, ends, ids = _unpacked(row["data"]), _numbers(row["ends"], np.int64), _numbers(row["ids"], np.int64)
            depth = np.zeros(len(data) + 1, np.int32)
            for runs in row["removed"].as_py() or []:
                runs = np.frombuffer(runs, np.uint32).reshape(-1, 2).astype(np.int64)
                np.add.at(depth, runs[:, 0], 1)
                np.add.at(depth, runs[:, 1] + LENGTH, -1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = np.append(0, ends)[:-1]
            out = []
            for name, a, b in zip(ids.tolist(), begins.tolist(), ends.tolist()):
                lost = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate(([False], lost, [False]))))
                out.append((name, b - a, int(lost.sum()), edges.tolist(), data[a:b][~lost].tobytes()))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.list_(pa.int64())), pa.array(columns[4], pa.binary())],
                                             ["id", "n_bytes", "n_removed", "edges", "kept_bytes"])

    return blocks.mapInArrow(run, "id long, n_bytes long, n_removed long, edges array<long>, kept_bytes binary")


def remove_repeated_strings(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, edges and kept_bytes.

    A byte goes if it lies in a 50-byte string that also starts in a document
    with a smaller id, as the texts were given.  ``edges`` lists where removed
    runs begin and end, ``kept_bytes`` is the rest.  A null text counts as empty;
    texts under 50 bytes stay whole.  Ids are integers; rows that repeat an id
    don't remove each other's strings, and rows without one come last.  An empty table gives an empty result;
    other columns are ignored.
    """
    blocks = stored(_blocks(documents.select(whole_id(id).alias("id"), F.col(text).alias("text"))))
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    shared = _shared_anchors(_anchor_lists(blocks, buckets), buckets).groupBy("block").agg(F.collect_list("shared").alias("shared"), F.collect_list("common").alias("common"))
    removed = stored(_repeated(_surroundings(blocks.join(shared, "block", "left"), buckets)))
    removed = removed.groupBy("block").agg(F.collect_list("removed").alias("removed"))
    return _without(blocks.join(removed, "block", "left")).withColumn("id", or_null("id")).withColumnRenamed("id", id)
