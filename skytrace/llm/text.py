"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def each_utf8(column: pa.Array, rows: int = 256) -> Iterator[bytes | None]:
    """The same one after another, of which Python holds ``rows`` at most at a time."""
    for start in range(0, len(column), rows):
        yield from utf8(column.slice(start, rows))


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of at most ``rows`` rows, to bound what Python holds at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def held_out(id_column: str, folds: int) -> Column:
    """Whether a row belongs to the held-out fold: crc32 of its id, as text, divisible by ``folds``.

    Rows without an id are held out.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0,
                      F.lit(True))
