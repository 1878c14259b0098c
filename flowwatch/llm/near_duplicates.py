"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within `max_bits` of each other agree in at least two of `max_bits + 2` blocks of
bits. Distinct fingerprints therefore meet in one bucket per pair of blocks. Within a bucket, a
pivot table holds the Hamming distance of each fingerprint to many reference fingerprints: by the
triangle inequality, pairs whose distances to any of them differ by more than `max_bits` are
discarded, and the survivors are verified bit by bit. A bucket passes on only links that join
groups not joined yet, never all its pairs. Crowded buckets are divided by a further block of bits,
on at least one of which any two of their fingerprints within `max_bits` agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from flowwatch.llm.components import connected_components
from flowwatch.llm.texts import id_and_text, map_batches, saved, text_key
from flowwatch.session import ship_package

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2 ** 64, 16, dtype=np.uint64)
# Shingles whose bits are counted at once.
COUNTED = 1 << 16
# Neighbours in pivot order that are compared before a bucket turns to what is still unlinked.
NEAR_STEPS = 32
# Members of a bucket that are compared without dividing them, pairs that are compared at once, and
# pivots that sift all of these before the others see the rest.
COMPARED, BLOCK_PAIRS, FIRST_PIVOTS = 4096, 1 << 22, 4
# Fingerprints that share a bucket before it is divided, and bucket rows per task.
CROWDED, TASK_ROWS = 250_000, 2_000_000
# Crowded buckets up to this number are sent to all tasks.
SENT_BUCKETS = 1_000_000


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space and A-Z lower-cased. Fewer words than a shingle make
    one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*[words[i:] for i in range(shingle_words)]) if len(words) > shingle_words else [words]
    digests = np.frombuffer(b"".join(map(xxh64_digest, map(b" ".join, grams), repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(digests[i:i + COUNTED], axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(digests), COUNTED))
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, fingerprint) of every document; null texts count as empty."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)]
        return pa.record_batch({"doc_id": batch.column(0), "text_key": batch.column(2),
                                "fingerprint": pa.array(prints, pa.int64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(id_and_text(docs, id_col, text_col).withColumn("text_key", text_key()), each,
                       f"doc_id {kind}, text_key long, fingerprint long")


class _Groups:
    """Union-find over array positions."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def roots(self, at: np.ndarray) -> np.ndarray:
        root = self.root[at]
        while (self.root[root] != root).any():
            root = self.root[root]
        self.root[at] = root
        return root

    def join(self, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        """Joins pairs and returns links that were needed for it."""
        new = []
        while True:
            root = self.roots(left)
            apart = root != self.roots(right)
            if not apart.any():
                return new
            left, right = left[apart], right[apart]
            one = np.unique(root[apart], return_index=True)[1]  # a link per group and pass
            for i, j in zip(left[one].tolist(), right[one].tolist()):
                a, b = self.find(i), self.find(j)
                if a != b:
                    self.root[max(a, b)] = min(a, b)
                    new.append((i, j))


def _close(prints: np.ndarray, table: np.ndarray, left, right, max_bits: int) -> np.ndarray:
    """Which pairs are within the distance: first by the pivot table, then by their bits."""
    near = np.abs(table[left] - table[right]).max(axis=-1) <= max_bits
    near[near] = np.bitwise_count((prints[left] ^ prints[right])[near]) <= max_bits
    return near


def _blocks(bits: list[int], n: int) -> list[int]:
    """The given bits, divided evenly into n masks."""
    cuts = np.linspace(0, len(bits), n + 1).round().astype(int).tolist()
    return [sum(1 << b for b in bits[i:j]) for i, j in zip(cuts, cuts[1:])]


def _links_within(prints: np.ndarray, table: np.ndarray, groups: _Groups, members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that are still missing among members.

    Many members are divided by each of `max_bits + 1` blocks of the bits in which they differ, as close
    ones agree in a block. A part that holds over half of them is compared as it is.
    """
    if len(members) <= COMPARED:
        return _links_by_table(prints, table, groups, members, max_bits)
    links = []
    differing = int(np.bitwise_or.reduce(prints[members] ^ prints[members[0]]))
    for mask in _blocks([b for b in range(64) if differing >> b & 1], max_bits + 1):
        keys = prints[members] & np.uint64(mask)
        order = np.argsort(keys, kind="stable")
        for part in np.split(members[order], np.flatnonzero(np.diff(keys[order])) + 1):
            if len(part) > 1:
                deeper = _links_within if 2 * len(part) <= len(members) else _links_by_table
                links += deeper(prints, table, groups, part, max_bits)
    return links


def _links_by_table(prints: np.ndarray, table: np.ndarray, groups: _Groups, members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Compares whatever is outside the largest group with all members, a block of rows at a time."""
    names, group, sizes = np.unique(groups.roots(members), return_inverse=True, return_counts=True)
    outside = members[group != sizes.argmax()]
    links, rows = [], BLOCK_PAIRS // len(members) + 1
    for i in range(0, len(outside), rows):
        some = outside[i:i + rows]
        near = np.ones((len(some), len(members)), bool)
        for pivot in range(FIRST_PIVOTS):
            near &= np.abs(table[some, pivot][:, None] - table[members, pivot]) <= max_bits
        left, right = np.nonzero(near)
        left, right = some[left], members[right]
        near = _close(prints, table, left, right, max_bits)
        links += groups.join(left[near], right[near])
    return links


def bucket_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between positions that connect all fingerprints of a bucket within the distance."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    bucket, prints, table = bucket[order], prints[order], table[order]
    groups, links = _Groups(len(order)), []
    left = np.arange(len(order))
    for step in range(1, NEAR_STEPS + 1):
        left = left[left + step < len(order)]
        right = left + step
        # In pivot order, what is too far at one step is so at all later ones.
        on = (bucket[left] == bucket[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[on], right[on]
        if not len(left):
            break
        near = _close(prints, table, left, right, max_bits)
        links += groups.join(left[near], right[near])
    # Buckets with more to compare.
    edges = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1, append=bucket[-1:] + 1))
    for b in np.unique(np.searchsorted(edges, left, "right") - 1):
        links += _links_within(prints, table, groups, np.arange(edges[b], edges[b + 1]), max_bits)
    return [(int(order[i]), int(order[j])) for i, j in links]


def _masks(max_bits: int) -> list[tuple[int, list[int]]]:
    """For each pair of blocks the bits that both hold, and the same with each block of the other bits."""
    pairs = [x | y for x, y in combinations(_blocks(list(range(64)), max_bits + 2), 2)]
    return [(m, [m | x for x in _blocks([b for b in range(64) if not m >> b & 1], max_bits + 1)]) for m in pairs]


def _masked(mask: int) -> Column:
    return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, bucket) such that any two fingerprints within the distance share a bucket."""
    masks = _masks(max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), _masked(m).alias("bits")) for i, (m, _) in enumerate(masks)])
    keyed = (prints.select("fingerprint", F.explode(keys).alias("key"))
             .select("fingerprint", F.col("key.pair").alias("pair"), F.xxhash64("key").alias("bucket")))
    crowded = saved(keyed.groupBy("bucket").count().where(F.col("count") > CROWDED).select("bucket"))
    n = crowded.count()
    if not n:
        return keyed.select("fingerprint", "bucket")
    if n <= SENT_BUCKETS:
        crowded = F.broadcast(crowded)
    finer = F.array(*[F.array(*[F.xxhash64(F.lit(i), F.lit(j), _masked(m)) for j, m in enumerate(more)])
                      for i, (_, more) in enumerate(masks)])
    return (keyed.join(crowded, "bucket", "left_anti").select("fingerprint", "bucket")
            .unionByName(keyed.join(crowded, "bucket", "left_semi")
                         .select("fingerprint", F.explode(finer[F.col("pair")]).alias("bucket"))))


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most `max_bits` bits."""
    spark = prints.sparkSession
    ship_package(spark)
    bucketed = _buckets(prints, max_bits)
    tasks = bucketed.count() // TASK_ROWS + 1
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = bucketed.repartition(tasks, "bucket") if tasks > usual else bucketed.repartition("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:
            of, bucket = map(np.concatenate, zip(*parts))
            links = np.array(bucket_links(bucket, of.view(np.uint64), max_bits), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": pa.array(of[links[:, 0]]), "b": pa.array(of[links[:, 1]])})

    return bucketed.mapInArrow(run, "a long, b long")


def duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group of every document: (doc_id, text_key, fingerprint, component_id, keeper_key).

    Documents are linked if their fingerprints differ in at most `max_bits` bits, and grouped by
    links over any number of steps. `component_id` is the smallest id of the group; with
    `keeper_key` it names the group's first document, also where several rows share an id. Texts
    without words have fingerprint zero and are linked like any others. Rows without an id never
    name a group of documents that have ids.
    """
    rows = saved(fingerprints(docs, shingle_words, id_col, text_col))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key")))
    spare = F.min(F.struct("doc_id", "text_key"))
    distinct = saved(rows.groupBy("fingerprint").agg(F.coalesce(first, spare).alias("first")))
    roots = connected_components(similar_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = F.min(F.when(F.col("first.doc_id").isNotNull(), F.col("first")))
    groups = rooted.groupBy("root").agg(F.coalesce(named, F.min("first")).alias("keeper"))
    members = rooted.join(groups, "root").select("fingerprint", "keeper")
    return rows.join(members, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", F.col("keeper.doc_id").alias("component_id"),
        F.col("keeper.text_key").alias("keeper_key"))


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, all columns as they are.

    Rows that repeat both id and text are one document.
    """
    kept = (duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("keeper_key")))
            .select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"), "text_key").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id_key"),
                       text_key(text_col).alias("text_key"))
    return rows.join(kept, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"]).select("row.*")
