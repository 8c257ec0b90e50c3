"""A tokenised corpus as flat binary files that training jobs map into memory.

Each file of the corpus is three flat arrays, little-endian and without headers:
``<name>.ids`` holds the token ids of its documents one after another (16 bits each if
the vocabulary allows, else 32), ``<name>.offsets`` the 64-bit place of each document's
first id and of the end, ``<name>.docs`` the 64-bit document ids. The table ``manifest``
lists the files in corpus order with the number of ids before each, so that any document
has a place in the whole corpus although the files were written independently.

The folder must be one that all executors share. Files are mapped into memory where it is
mounted, and read through Arrow's file systems otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petstar.llm.tokens import word_encoder
from petstar.llm.words import slices

#: Stands for a null document id in the .docs files.
NO_ID = np.iinfo(np.int64).min
#: Ids that a reader hands on at once.
READ_IDS = 2_000_000


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return pafs.LocalFileSystem(use_mmap=True), "/" + folder.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the files in ascending doc_id order.

    ``end_id`` closes each document. A null or empty text is that id alone; a null doc_id comes
    first; repeated ids stay, ordered by text. Other columns are not read. An empty table gives
    an empty manifest. A task that runs again writes files of its own, and the manifest names
    those of the attempt that Spark accepted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        kind = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        fs, path = _open(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        n_ids, n_docs, files = 0, 0, []
        for batch in batches:
            if not files:
                fs.create_dir(f"{path}/data")
                files = [fs.open_output_stream(f"{path}/data/{name}.{x}") for x in ("ids", "offsets", "docs")]
            for piece in slices(batch):
                ids, bounds = encoder.encode(piece.column("text"))
                files[0].write(np.insert(ids, bounds[1:], end_id).astype(kind).tobytes())
                starts = n_ids + bounds[:-1] + np.arange(piece.num_rows)
                files[1].write(starts.astype("<i8").tobytes())
                files[2].write(piece.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                n_ids += len(ids) + piece.num_rows
                n_docs += piece.num_rows
        if files:
            files[1].write(np.array([n_ids], "<i8").tobytes())
            for f in files:
                f.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "id_bytes": [kind.itemsize],
                                              "n_docs": [n_docs], "n_tokens": [n_ids]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = rows.mapInArrow(write, "part long, file string, id_bytes long, n_docs long, n_tokens long")
    found.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the files below ``folder``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one in the corpus; ``ids`` are its
    token ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            ids, offsets, docs = (fs.open_input_file(f"{path}/data/{row['file']}.{x}") for x in ("ids", "offsets", "docs"))
            offsets = np.frombuffer(offsets.read_buffer(), "<i8")
            docs = np.frombuffer(docs.read_buffer(), "<i8")
            width, at = row["id_bytes"], 0
            while at < len(docs):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, side="right")) - 1)
                data = np.frombuffer(ids.read_buffer(int(offsets[to] - offsets[at]) * width), f"<u{width}").astype("<u4")
                starts = offsets[at:to + 1] - offsets[at]
                values = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), to - at, [None, pa.py_buffer((starts * 4).astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[at:to], mask=docs[at:to] == NO_ID), pa.array(row["base"] + offsets[at:to]),
                    pa.array(np.diff(starts)), values.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                at = to

    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row for each file, so one window over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    files = manifest.repartition("file")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
