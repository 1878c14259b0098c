"""Shared pieces of the text operators: words as bytes, Arrow batches, document keys, checkpoints.

Texts travel to Python as UTF-8 bytes, since splitting, folding and hashing bytes is several times
faster than the same work on Python strings. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.session import checkpoint_dir, ship_package

# Letters A-Z become lower case; every other ASCII character that is no letter or digit becomes a
# space. Bytes from 0x80 stay, so all characters beyond ASCII are parts of words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
              for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_FOLD).split()


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary column one by one, null as empty."""
    for value in column:
        yield value.as_py() or b""


def map_batches(df: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str | object) -> DataFrame:
    """Apply a function to each Arrow batch of a DataFrame inside its own partition."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = each(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as UTF-8 bytes; whatever else the table holds is left behind."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def text_key(text_col: str = "text") -> Column:
    """A hash that tells apart rows that share an id but not their text."""
    return F.xxhash64(F.col(text_col))


def saved(df: DataFrame) -> DataFrame:
    """Compute once into the session's shared checkpoint folder and cut the lineage there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def keep_documents(docs: DataFrame, keep: Callable[[list[bytes]], list[bool]],
                   text_col: str = "text") -> DataFrame:
    """The rows of a table, all columns as they are, whose texts a function wants to keep."""
    place = docs.columns.index(text_col)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or b"" for t in batch.column(place).cast(pa.binary()).to_pylist()]
        return batch.filter(pa.array(keep(texts), pa.bool_()))

    return map_batches(docs, each, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """(doc_id, label) of at most `most` labelled documents outside the held-out fold.

    A document's fold is the CRC-32 of its id as text, modulo `folds`. Rows without a label or an
    id are left out. The same rows are chosen on every run, by the order of a hash of the id.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (fold("doc_id", folds) != held_out))
    return (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def fold(id_col: str, folds: int) -> Column:
    """The fold a document belongs to, by its id alone."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % folds
