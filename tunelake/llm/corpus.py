"""Document tables and the conventions shared by all document operators.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

* It returns every input row once, with all input columns plus its result columns. A result column overwrites an
  input column of the same name; all other columns are preserved, whatever their names. Empty input gives empty output.
* Null text is treated as empty, and text is never truncated.
* A document is identified by its (id, text) pair. Rows with the same id, including null, but different text are
  distinct documents. Rows with the same id and text are duplicates of one document, and each receives its result.
* Documents are ordered by id to break ties. Those with a null or duplicate id sort last, in a deterministic order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tunelake.session import overridden
from tunelake.sources.export import table_path
from tunelake.storage.scratch import create_scoped_folder, materialize, temporary_copies

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Text rows are large: keep Arrow batches small, and delete shuffle files as soon as the result is written.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Bytes of input text per output file of a step.
FILE_TEXT_BYTES = 256 << 20

_Arguments = ParamSpec("_Arguments")
_Step = Callable[Concatenate[DataFrame, _Arguments], DataFrame]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in `TABLE_SCHEMAS` from ``<data_dir>/<table_name>.parquet``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def output_file_count(docs: DataFrame) -> int:
    """Return the number of output files, based on total text size rather than the session's partition count."""
    return total_text_bytes(docs) // FILE_TEXT_BYTES + 1


def unused_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{purpose}_{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Apply `STEP_SETTINGS` within the context and delete its scratch copies on exit."""
    with overridden(spark, STEP_SETTINGS), temporary_copies():
        yield


def stored(step: _Step[_Arguments]) -> _Step[_Arguments]:
    """Decorate a step to materialize its result in the shared scratch folder and delete its intermediate data.

    Executor loss never forces a completed step to be recomputed, and only one step's intermediates are on disk at once.
    """

    @wraps(step)
    def wrapper(
        df: DataFrame, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> DataFrame:
        output_dir = create_scoped_folder(df.sparkSession)
        with workspace(df.sparkSession):
            return materialize(step(df, *args, **kwargs), output_dir)

    return wrapper


class Corpus:
    """Documents with unique, non-null keys: the id if it is unique and non-null, otherwise a surrogate key.

    ``texts`` has one row per document: ``key``, ``doc_id``, a non-null ``text`` and ``rows``, its input row count.
    """

    def __init__(self, docs: DataFrame) -> None:
        self._key = unused_name("key")
        doc_id = col("doc_id").cast("bigint")
        text = text_or_empty()
        columns = (
            col(self._key).alias("key"),
            doc_id.alias("doc_id"),
            text.alias("text"),
        )
        invalid_ids = _find_invalid_ids(docs)
        if invalid_ids.isEmpty():
            self._docs = self._single_rows = docs.withColumn(self._key, doc_id)
            self.texts = self._docs.select(*columns, lit(1).alias("rows"))
            return

        marker_col = unused_name("unsound")
        has_valid_id = isnull(marker_col)
        surrogate_key = shiftrightunsigned(xxhash64(doc_id, text), 2) + (1 << 62)
        keyed_docs = docs.join(
            invalid_ids.select(struct("doc_id").alias(marker_col)),
            doc_id.eqNullSafe(col(marker_col)["doc_id"]),
            "left",
        ).withColumn(self._key, when(has_valid_id, doc_id).otherwise(surrogate_key))
        valid_docs = keyed_docs.filter(has_valid_id).drop(marker_col)
        invalid_docs = keyed_docs.filter(~has_valid_id).drop(marker_col)
        self._docs, self._single_rows = keyed_docs.drop(marker_col), valid_docs.union(
            invalid_docs.dropDuplicates([self._key])
        )
        self.texts = valid_docs.select(*columns, lit(1).alias("rows")).union(
            invalid_docs.groupBy(*columns).count()
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join the non-key columns of ``results``, which must be unique on ``key``, onto the input rows."""
        result_cols = [name for name in results.columns if name != "key"]
        return self._joined(self._docs.drop(*result_cols), results, "left")

    def without(self, keys: DataFrame, once: bool = False) -> DataFrame:
        """Return the unchanged input rows whose ``key`` is not in ``keys``, deduplicated by document if ``once``."""
        return self._joined(
            self._single_rows if once else self._docs, keys.select("key"), "left_anti"
        )

    def _joined(self, docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
        """Always use a shuffle hash join: results grow with the corpus, and a sort-merge join would sort all text."""
        results = results.withColumnRenamed("key", self._key).hint("shuffle_hash")
        return docs.join(results, self._key, how).drop(self._key)


@stored
def _find_invalid_ids(docs: DataFrame) -> DataFrame:
    return docs.groupBy("doc_id").count().filter((col("count") > 1) | isnull("doc_id"))
