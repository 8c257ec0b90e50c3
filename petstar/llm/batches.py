"""Adding computed columns to a DataFrame of texts, a small piece of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from petstar.llm.words import slices

#: Bytes of text given to a computation at once. Its arrays take some forty times as much.
PIECE_BYTES = 1 << 18


def release_memory() -> None:
    """Give back what Arrow holds on to, as a Python worker stays for later tasks, which may need none of it."""
    pa.default_memory_pool().release_unused()


def add_columns(docs: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
                text: str = "text") -> DataFrame:
    """All columns of ``docs`` and, for each row, the new ones of ``schema``.

    ``compute`` gets record batches that hold at most PIECE_BYTES of text, or one long text, and
    returns one array for each new column. A column of ``docs`` named as a new one is replaced.
    """
    new = StructType.fromDDL(schema)
    taken = {name.lower() for name in new.names}
    keep = [f for f in docs.schema.fields if f.name.lower() not in taken]
    names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, PIECE_BYTES):
                found = compute(part)
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *found], [*names, *new.names])
        release_memory()

    return docs.mapInArrow(run, StructType([*keep, *new.fields]))
