"""Near duplicates by an LSH forest, confirmed on full shingle sets.

Each document's set of word shingles gets a MinHash signature.  The forest
reads it in several orders, each a tree: documents that share the beginning of an
order form a region.

Within regions, documents whose signatures agree well enough are joined into
clusters, which only serve to bring similar documents together: each cluster's
shingle sets are then built again and compared exactly, all with all, as one
matrix product.  Regions and clusters too large for a task are spread over several,
each with the same sample of the group; documents that found no link to the
group's main part are afterwards compared with every other member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from strata.llm.components import connected_components, rank
from strata.llm.storage import stored
from strata.llm.texts import flat, groups, lower_case, mix, or_null, shingle_hashes, whole_id

#: Trees, and MinHash values in each tree's order.
TREES, VALUES = 16, 8
#: Values that documents of a region share at least.
DEPTH = 3
#: Signatures must agree in this share below the similarity sought: four standard deviations.
SLACK = 0.14
#: Documents whose signatures, or whose full sets, are compared all with all in one task.
MOST_IN_REGION, MOST_COMPARED = 1000, 512
_SEEDS = np.random.default_rng(9).integers(1, 1 << 63, TREES * VALUES, dtype=np.uint64) | np.uint64(1)


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingle hashes of each text in ascending order, and where each text's start (plus the end).

    A-Z are lower-cased first.
    """
    data, starts = flat(texts)
    hashes, begin = shingle_hashes(lower_case(data), starts, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)


def signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """16 bits of the least of each of 128 rehashed values, per non-empty set."""
    if not len(hashes):
        return np.zeros((0, len(_SEEDS)), ">u2")
    starts = begin[:-1][np.diff(begin) > 0]
    return np.column_stack([mix(np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, starts)) >> np.uint64(48) for seed in _SEEDS]).astype(">u2")


def _sketch(documents: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            hashes, begin = distinct_shingles(batch.column("text"), size)
            count = np.diff(begin)
            full = count > 0
            found: list[bytes | None] = [None] * len(batch)
            for k, signature in zip(np.flatnonzero(full), signatures(hashes, begin)):
                found[k] = signature.tobytes()
            sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), pa.array(count), pa.array((sums[begin[1:]] - sums[begin[:-1]]).view(np.int64)),
                                              pa.array(found, pa.binary())], ["id", "node", "n_shingles", "look", "signature"])

    return documents.mapInArrow(run, "id long, node long, n_shingles long, look long, signature binary")


def _by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole runs of equal ``key`` from a sorted partition, several at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("key")
        last = keys[len(batch) - 1]
        first = int(pc.index(keys, last).as_py())
        if first or (held and held[-1].column("key")[0] != last):
            if held and held[-1].column("key")[0] != keys[0] or first:
                yield pa.Table.from_batches([*held, batch.slice(0, first)])
                held = []
        held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)


class _Links:
    """Joins rows of a task into groups."""

    def __init__(self, count: int) -> None:
        self.parent = list(range(count))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, pairs: Iterable[tuple[int, int]]) -> None:
        for a, b in pairs:
            x, y = self.root(a), self.root(b)
            if x != y:
                self.parent[max(x, y)] = min(x, y)

    def to_first(self) -> list[tuple[int, int]]:
        """A link from each group's first row to each of its others; tasks that find the same group mostly agree in them."""
        return [(first, x) for x in range(len(self.parent)) if (first := self.root(x)) != x]


def _grouped_links(rows: DataFrame, find: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) between ids of rows with the same ``key``; ``find`` gets whole keys, each in order of rank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches):
            ids = table.column("id").to_numpy()
            pairs = np.array(find(table), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key", rank("id"), "id").mapInArrow(run, "a long, b long")


def _regions(sketches: DataFrame) -> DataFrame:
    """Rows (node, component): the documents of each tree's regions."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    beginning = F.expr(f"substring(signature, tree * {2 * VALUES} + 1, {2 * DEPTH})")
    return sketches.select("id", "signature", trees.alias("tree")).select(F.col("id").alias("node"), F.xxhash64("tree", beginning).alias("component"))


def _alike(least: float) -> Callable[[pa.Table], list[tuple[int, int]]]:
    """Links between documents of a region whose signatures agree in at least this share."""
    def find(table: pa.Table) -> list[tuple[int, int]]:
        keys = table.column("key").to_numpy()
        looks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(keys), -1)
        links = _Links(len(keys))
        rows, step = np.arange(len(keys)), 1
        group = np.arange(len(keys))
        while len(rows := rows[rows < len(keys) - step]) and len(rows := rows[keys[rows] == keys[rows + step]]):
            apart = rows[group[rows] != group[rows + step]]
            agree = np.concatenate([np.zeros(0, bool), *[(looks[x] == looks[x + step]).mean(1) >= least for x in np.array_split(apart, len(apart) // 50_000 + 1)]])
            if agree.any():
                links.join(zip(apart[agree].tolist(), (apart[agree] + step).tolist()))
                group = np.array([links.root(x) for x in range(len(keys))]) if step < 4 or step % 16 == 0 else group
            step += 1
        return links.to_first()

    return find


def _similar(size: int, percent: int) -> Callable[[pa.Table], list[tuple[int, int]]]:
    """Links between documents of a key whose shingle sets' intersection is at least ``percent`` of their union."""
    def find(table: pa.Table) -> list[tuple[int, int]]:
        keys = table.column("key").to_numpy()
        links = _Links(len(keys))
        borders = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        for start, end in zip(borders[:-1], borders[1:]):
            texts = table.column("text").slice(start, end - start).combine_chunks()
            hashes, begin = distinct_shingles(texts, size)
            count = np.diff(begin)
            _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
            rows, shared = np.repeat(np.arange(len(count)), count), times[place] > 1
            column = (np.cumsum(times > 1) - 1)[place[shared]]
            order = np.argsort(column, kind="stable")
            rows, column = rows[shared][order], column[order]
            common = np.zeros((len(count), len(count)), np.float32)
            width = max(1, 8_000_000 // max(1, len(count)))
            for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                a, b = np.searchsorted(column, [first, first + width])
                part = np.zeros((len(count), width if column[-1] >= first + width else int(column[-1]) - first + 1), np.float32)
                part[rows[a:b], column[a:b] - first] = 1
                common += part @ part.T
            both = common.astype(np.int64)
            near = np.triu(100 * both >= percent * (count[:, None] + count - both), 1) & (both > 0)
            links.join((start + np.argwhere(near)).tolist())
        return links.to_first()

    return find


def _links_within(grouped: DataFrame, rows: DataFrame, find: Callable[[pa.Table], list[tuple[int, int]]], most: int) -> DataFrame:
    """Links that connect whatever ``find`` links within groups (node, component) of any size.

    ``rows`` holds each node once, as its id, with what ``find`` compares.  A task gets
    about ``most`` members of a group at once.
    """
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    places = stored(grouped.join(sizes, "component"))
    half = most // 2
    parts = F.ceil(F.col("members") / half).cast("int")
    large = F.col("members") > most
    # The sample goes to every task of the group, other members to one.  It has the lowest ranks, so that tasks link to the same documents.
    sampled = (rank("node") / F.lit(2.0 ** 64) + 0.5) * F.col("members") < half
    spread = F.when(~large, F.array(F.lit(0))).when(sampled, F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node"), parts).cast("int")))
    compared = lambda keys: rows.join(keys, F.col("id") == F.col("node")).drop("node")
    keys = places.select("node", F.explode(spread).alias("part"), "component").select("node", F.xxhash64("component", "part").alias("key"))
    links = stored(_grouped_links(compared(keys), find))
    crowded = stored(places.where(large))
    if crowded.isEmpty():
        return links
    # Members outside their group's main part meet all the others.
    joined = stored(connected_components(links).withColumnsRenamed({"node": "n", "component": "linked"}))
    state = stored(crowded.join(joined, F.col("node") == F.col("n"), "left").select("node", "component", "members", F.coalesce("linked", "node").alias("linked")))
    main = state.groupBy("component", "linked").count().groupBy(F.col("component").alias("c")).agg(F.max_by("linked", F.struct("count", "linked")).alias("main"))
    loose = stored(state.join(main, F.col("component") == F.col("c")).where("linked <> main").select("node", "component", "members"))
    blocks = loose.groupBy(F.col("component").alias("c")).agg(F.ceil(F.count(F.lit(1)) / half).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int")
    guests = loose.join(blocks, F.col("component") == F.col("c")).select("node", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    hosts = state.join(blocks, F.col("component") == F.col("c")).select(
        "node", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
    keys = guests.union(hosts).distinct().select("node", F.xxhash64("component", "part", "block").alias("key"))
    # What is joined so far needs one link a document from here on.
    return joined.select(F.col("linked").alias("a"), F.col("n").alias("b")).union(stored(_grouped_links(compared(keys), find)))


def find_near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: id, n_shingles, component_id and kept.

    Documents are linked if the intersection of their sets of ``shingle_words``-word
    shingles is at least ``percent`` of the union; ``component_id`` is the
    smallest id reachable over links, and only that document is kept.  A text
    with fewer words has one shingle, all its words; a null or empty one has none
    and is linked with nothing.  Ids are integers; rows that repeat an id, or have
    none, are linked by their own texts, and all rows of a component that have the
    kept id are kept.  Rows without an id come last.  An empty table gives an empty
    result; other columns are ignored.
    """
    chosen = documents.select(whole_id(id).alias("id"), F.col(text).alias("text")).withColumn("node", F.xxhash64("id", "text"))
    sketches = stored(_sketch(chosen, shingle_words))
    # Equal sets count once from here on, as one of their rows.
    alike = stored(sketches.where("n_shingles > 0").groupBy("look", "n_shingles")
                   .agg(F.min("node").alias("node"), F.min("id").alias("first"), F.first("signature").alias("signature")))
    looks = alike.select(F.col("node").alias("id"), "signature")
    clusters = connected_components(_links_within(_regions(looks), looks, _alike(percent / 100 - SLACK), MOST_IN_REGION))
    # Rows that agree in id and text are the same node, whose text is compared once.
    texts = stored(chosen.join(clusters, "node", "left_semi").groupBy(F.col("node").alias("id")).agg(F.first("text").alias("text")))
    components = connected_components(_links_within(clusters, texts, _similar(shingle_words, percent), MOST_COMPARED))
    nodes = alike.join(components, "node", "left").select("look", "n_shingles", "first", F.coalesce("component", "node").alias("component"))
    final = stored(nodes.join(nodes.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("look", "n_shingles", "component_id"))
    joined = sketches.select("id", "look", "n_shingles").join(final, ["look", "n_shingles"], "left")
    component = F.coalesce("component_id", "id")
    return joined.select(or_null("id").alias(id), "n_shingles", or_null(component).alias("component_id"), (F.col("id") == component).alias("kept"))
