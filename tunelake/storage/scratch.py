"""Store intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tunelake.storage.paths import OwnedFolder

# Row group size under `gathered_copies`: a writer buffers only one group, and several tasks can read the same file.
ROW_GROUP_BYTES = 8 << 20

_temp_folders: ContextVar[list[OwnedFolder]] = ContextVar("copies")
_files: ContextVar[int] = ContextVar("files")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunelake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = OwnedFolder(
        spark, f"{_get_scratch_root(spark)}/tunelake-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    return folder


def create_scoped_folder(spark: SparkSession) -> OwnedFolder:
    """Create a scratch folder that is deleted when the innermost `temporary_copies` block, if any, exits."""
    folder = create_scratch_folder(spark)
    _temp_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, folder: OwnedFolder | None = None) -> DataFrame:
    """Write rows as Parquet and read them back. Uses `create_scoped_folder` if no folder is given.

    This truncates the lineage and gives the planner the actual size, so it only broadcasts small results.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scoped_folder(spark)}/rows"
    if num_files := _files.get(None):
        rows.repartition(num_files).write.option(
            "parquet.block.size", ROW_GROUP_BYTES
        ).parquet(path)
    else:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def gathered_copies(files: int) -> Iterator[None]:
    """Make `materialize` repartition its output evenly into the given number of files within this block.

    Otherwise every task writes a file, even for a few rows. On a mounted file system, Hadoop without its native
    library forks several processes per file, and each briefly appears to use as much memory as the executor.
    """
    token = _files.set(files)
    try:
        yield
    finally:
        _files.reset(token)


@contextmanager
def temporary_copies() -> Iterator[None]:
    """On exit, delete the scoped folders created in this block. Data materialized there must not be read afterwards."""
    folders: list[OwnedFolder] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
