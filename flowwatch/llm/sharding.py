"""Weighted rendezvous sharding: every record goes to the shard that bids highest for its key.

A shard's bid depends on the record key and the shard number alone. Adding a shard therefore moves
only the records that the new shard wins, and nothing moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.operators.ordering import number_rows

# Sub-ranges of the key hash in which the rows of one shard are numbered in parallel.
SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key. A shard wins a share of the keys in proportion to its weight.

    A null key is a key like any other. Equal bids go to the higher shard number.
    """
    text = F.coalesce(key.cast("string"), F.lit(""))

    def bid(shard: int, weight: float) -> Column:
        # The top 52 bits of the hash as a number strictly between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((F.lit(-float(weight)) / F.log(unit)).alias("bid"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[bid(s, w) for s, w in enumerate(weights)]))["shard"]


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Shard and slot of every document: (doc_id, size, text_crc32, shard, slot, grown_shard).

    `size` is the text's UTF-8 length plus one, `slot` a gapless position from 0 within the shard,
    and `grown_shard` the shard the document would have with one shard more. A null text has size 1
    and the checksum of an empty text. Rows that repeat an id go to the same shard, each with a slot
    of its own. An empty table gives an empty result.
    """
    key, text = F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    placed = docs.select(
        key.alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
        F.xxhash64(F.coalesce(key.cast("string"), F.lit(""))).alias("key_hash"))
    numbered = number_rows(placed, "shard", ["key_hash", "doc_id", "text_crc32", "size"],
                           F.floor(F.col("key_hash") / F.lit(2.0 ** 64 / SLOT_BUCKETS)))
    return numbered.select("doc_id", "size", "text_crc32", "shard",
                           (F.col("seq") - 1).cast("long").alias("slot"), "grown_shard")
