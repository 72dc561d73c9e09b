"""Helpers for reading corpus tables, applying vectorised text functions and removing documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardpulse.llm.words import run_start_mask
from wardpulse.operators.joins import broadcast_if_small
from wardpulse.sources import folders
from wardpulse.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Approximate bytes of text per vectorised call, so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024
_SMALL_BYTES_PER_CORE = 4 * 1024 * 1024

Columns = Mapping[str, object]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, with enough partitions to use every core."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table only if it is too small for Spark to split."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < cores:
        return df
    total_bytes = sum(folders.file_size(spark, file) for file in files)
    return df.repartition(cores) if total_bytes < cores * _SMALL_BYTES_PER_CORE else df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return F.xxhash64(text_or_empty())


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, a non-null ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about ``size`` bytes in a string or binary column."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its columns by name, as arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed by ``func`` per chunk of texts."""
    passthrough_df = df.drop("text")
    passthrough_columns = passthrough_df.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in slices(batches):
            yield {name: chunk[name] for name in passthrough_columns} | dict(
                func(chunk["text"])
            )

    passthrough_ddl = [f"`{name}` {dtype}" for name, dtype in passthrough_df.dtypes]
    return map_batches(df, process_batches, ", ".join([*passthrough_ddl, schema]))


def join_on_document_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to per-document results on ``doc_id`` (null-safe) and ``text_hash``.

    ``results`` is broadcast if its measured size is small enough, which avoids shuffling the texts.
    The two sides are aliased as ``docs`` and ``verdicts``.
    """
    text = F.coalesce(F.col("docs.text").cast("string"), F.lit(""))
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("verdicts.doc_id"))
    same_text = F.xxhash64(text) == F.col("verdicts.text_hash")
    results = broadcast_if_small(results).alias("verdicts")
    return docs.alias("docs").join(results, same_id & same_text, how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove the documents listed in ``rejected`` with an anti join, keeping all columns."""
    return join_on_document_key(docs, rejected.select("doc_id", "text_hash"), "anti")
