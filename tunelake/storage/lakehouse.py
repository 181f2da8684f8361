"""A lakehouse deployment: its tables, streaming checkpoints and Spark catalog entries."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tunelake.schemas import to_ddl
from tunelake.session import run_concurrently
from tunelake.storage.paths import SharedPath
from tunelake.storage.scratch import create_scratch_folder
from tunelake.storage.table import NULL_PARTITION, Table, TableSpec

LAYERS = ("raw", "bronze", "silver", "gold")
USER_BUCKETS_SETTING = "spark.tunelake.userBuckets"
USER_BUCKETS = 16

_SNAPSHOTS = "snapshots"
_USER_BUCKETS_MARKER_PREFIX = "_user_buckets-"


@dataclass(frozen=True)
class Lakehouse:
    """A set of tables stored under ``<root>/<layer>/<table>`` and published as ``<name>_<layer>.<table>``.

    Streaming checkpoints are stored under ``checkpoints``, which defaults to ``<root>/checkpoints``.
    """

    spark: SparkSession
    root: str
    name: str = "tunelake"
    checkpoints: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"a lakehouse name takes lower-case letters, digits and '_', not {self.name!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty, temporary lakehouse that lasts until the application exits."""
        return cls(
            spark,
            str(create_scratch_folder(spark)),
            f"tunelake_{uuid.uuid4().hex[:12]}",
        )

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{spec.layer}/{spec.name}"
        return Table(
            self.spark, path, spec.partition_by, spec.sort_by, spec.append_only
        )

    def user_bucket(self) -> Column:
        """Return the hash bucket expression for tables partitioned by user.

        Updating a user rewrites their whole bucket, so `USER_BUCKETS_SETTING` should scale with the number of users.
        The setting is read once, when the first such table is written, and then persisted with the lakehouse.
        """
        root = SharedPath(self.spark, self.root)
        if not root.children(_USER_BUCKETS_MARKER_PREFIX):
            configured_buckets = int(
                self.spark.conf.get(USER_BUCKETS_SETTING, str(USER_BUCKETS))
            )
            (root / f"{_USER_BUCKETS_MARKER_PREFIX}{configured_buckets}").make_folder()
        num_buckets = int(
            root.children(_USER_BUCKETS_MARKER_PREFIX)[0].removeprefix(
                _USER_BUCKETS_MARKER_PREFIX
            )
        )
        return pmod(xxhash64("user_id"), lit(num_buckets)).cast("int")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()

    @property
    def progress_folder(self) -> str:
        return self.checkpoints or f"{self.root}/checkpoints"

    def checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.progress_folder}/{spec.layer}/{spec.name}"

    def sql_name(self, spec: TableSpec) -> str:
        return f"{self.name}_{spec.layer}.{spec.name}"

    def create_layers(self) -> None:
        """Create a catalog database for each layer if it does not exist."""
        root = SharedPath(self.spark, self.root)
        for layer in (*LAYERS, _SNAPSHOTS):
            location = _quote_sql_string(f"{root}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name}_{layer} LOCATION {location}"
            )

    def publish(self, *specs: TableSpec) -> None:
        """Register the current snapshot of each table in the catalog for SQL access.

        Each table is published as a view of an external table over exactly the current folders, so readers switch
        snapshots atomically. The previous external table is retained for in-flight queries. An append-only table
        is published as an external table over all its loads, so it works with ``spark.readStream.table``.
        """
        self.create_layers()
        tasks = (
            partial(
                self._publish_loads if spec.append_only else self._publish_view, spec
            )
            for spec in specs
        )
        run_concurrently(self.spark, *tasks)

    def _publish_loads(self, spec: TableSpec) -> None:
        table = self.table(spec)
        name = self.sql_name(spec)
        catalog = self.spark.catalog
        columns = table.snapshot().columns
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "VIEW":
            self.spark.sql(f"DROP VIEW {name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_sql_string(str(table.path))}"
        )
        catalog_columns = self.spark.table(name).columns
        new_columns = {
            column: dtype
            for column, dtype in columns.items()
            if column not in catalog_columns
        }
        if new_columns:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_columns)})")
        catalog.refreshTable(name)

    def _publish_view(self, spec: TableSpec) -> None:
        table = self.table(spec)
        snapshot = table.snapshot()
        database = f"{self.name}_{_SNAPSHOTS}"
        prefix = f"{spec.layer}_{spec.name}__"
        ext_table = f"{database}.{prefix}{snapshot.load:09d}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ext_table} ({to_ddl({**snapshot.columns, 'load': 'int'})}) USING parquet "
            f"PARTITIONED BY ({', '.join(filter(None, ['load', spec.partition_by]))}) "
            f"LOCATION {_quote_sql_string(str(table.path))}"
        )
        if snapshot.folders:
            self.spark.sql(
                f"ALTER TABLE {ext_table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, snapshot.folders))}"
            )
        columns = ", ".join(f"`{name}`" for name in snapshot.columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(spec)} AS SELECT {columns} FROM {ext_table}"
        )
        entries = self.spark.sql(
            f"SHOW TABLES IN {database} LIKE '{prefix}*'"
        ).collect()
        for expired_table in sorted(entry.tableName for entry in entries)[:-2]:
            self.spark.sql(f"DROP TABLE {database}.{expired_table}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    values = (
        f"{name} = {'NULL' if value == NULL_PARTITION else _quote_sql_string(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(values)})"
