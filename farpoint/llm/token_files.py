"""Token ids in Parquet files that serve selective reads.

Documents are written in ascending order of their id, one row each. The id
lists are dictionary-encoded, so they take about as many bits as the
vocabulary needs; the numbers beside them are delta-encoded. Row groups and
pages have fixed sizes, and Parquet's page indexes let a reader skip to some
documents, or read lengths and positions without touching the tokens.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.llm.core import map_arrow, ship_package, steps, store, table, tokenizer_path
from farpoint.llm.library_tokens import ENCODED_BYTES, library_encoder

#: The id appended to each document.
END_ID = 1

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
#: Bytes of token ids that a worker keeps for words it has seen.
CACHED_BYTES = 128 << 20

_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write one row per document to new files at ``path``.

    Columns: doc_id, part (number of the file part), part_start (ids before
    the document in its part), n_tokens, tokens. A null text counts as empty
    and holds only the end id. Rows with a null id come first; repeated rows
    are all kept. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))

    def encode(batches):
        from pyspark import TaskContext

        encoder, part, written = library_encoder(tokenizer_file, CACHED_BYTES), TaskContext.get().partitionId(), 0
        for batch in (piece for whole in batches for piece in steps(whole, ENCODED_BYTES)):
            ids, at = encoder(batch["text"])
            ends = at[1:]
            at = at + np.arange(len(at))  # room for the end ids
            tokens = pa.ListArray.from_arrays(pa.array(at, pa.int32()),
                                              pa.array(np.insert(ids, ends, end_id).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(batch), part, np.int32)), pa.array(at[:-1] + written),
                 pa.array(np.diff(at)), tokens], ["doc_id", "part", "part_start", "n_tokens", "tokens"])
            written += int(at[-1])

    (ordered.mapInArrow(encode, "doc_id long, part int, part_start long, n_tokens long, tokens array<int>")
     .write.options(**_LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents at ``path`` with ``start``, the number of ids of all documents before each.

    Only the columns that the caller goes on to use are read from the files.
    """
    rows = spark.read.parquet(path)
    ends = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    # One row per file part, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return rows.join(starts, "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def crc32_of_lists(df: DataFrame, list_col: str, to: str = "ids_crc32") -> DataFrame:
    """Replace a list of ids by the crc32 of its little-endian 32-bit values."""
    kept = [f for f in df.schema.fields if f.name != list_col]

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch[list_col]
        data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
        at = lists.offsets.to_numpy().astype(np.int64) * 4
        sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])]
        return pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(sums, pa.int64())],
                                          [*(f.name for f in kept), to])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return map_arrow(df, digest, f"{schema}, {to} long")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files, read them back and check them in.

    Returns doc_id, start, n_tokens and ids_crc32, all taken from the files.
    """
    path = store(spark, "token_files").table_path("tokens")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return crc32_of_lists(read_token_files(spark, path), "tokens")
