"""What several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that the text operators broadcast: 2M rows of a few longs are
# some tens of MB. A larger side is joined by shuffling.
LOOKUP_MAX_ROWS = 2_000_000

# Text that a task works on at once, in bytes; a longer text is taken on its own.
PORTION_BYTES = 16 << 20


def col(name: str) -> Column:
    """The column of exactly this name, dots and blanks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def row_key(id_col: str, text_col: str) -> Column:
    """What a document is known by between steps: its id and a hash of its text. Rows with the
    same id and text share a key, and so whatever is decided about them; a null id is a value
    like any other, as it stands inside a struct."""
    return F.struct(
        col(id_col).alias("id"), F.xxhash64(col(text_col).cast("string")).alias("text")
    )


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row. Written out in a lambda, it would be
    computed again for every element."""
    return F.transform(F.array(value), use)[0]


def told_apart(df: DataFrame) -> DataFrame:
    """``df`` with columns that Spark can tell from those of another table made from the same rows,
    where both are grouped together."""
    return df.select([col(c).alias(c) for c in df.columns])


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if a count finds at most ``max_rows`` rows. Give it a
    materialised table, as the count reads it once."""
    return F.broadcast(df) if df.count() <= max_rows else df


def hash_share(id_col: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a split of rows that never changes."""
    return F.crc32(col(id_col).cast("string")) % parts


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is. ``lower`` does the same, faster,
    where all characters are ASCII."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def in_portions(
    batches: Iterator[pa.RecordBatch], column: str, most: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``most`` bytes in ``column``, however long its values are:
    text, or lists of 64-bit numbers."""
    for batch in batches:
        values = batch[column]
        listed = pa.types.is_list(values.type)
        sizes = pc.multiply(pc.list_value_length(values), 8) if listed else pc.binary_length(values)
        ends = pc.cumulative_sum(sizes.cast(pa.int64())).to_pylist()
        start, taken = 0, 0
        for i, end in enumerate(ends):
            if i > start and end - taken > most:
                yield batch.slice(start, i - start)
                start, taken = i, ends[i - 1]
        if start < len(ends):
            yield batch.slice(start)
