"""Back up the scheduled pipeline's checkpoints and recover all layers after checkpoint loss.

Restoring checkpoints alone is not enough: facts have no row id, so rows written since the backup would be duplicated.
A backup therefore also records each table's snapshot. It copies no data, so the referenced folders must still exist.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tunelake.layers.tables import BRONZE, DIM_USERS, PROGRESS, QUARANTINE, RAW
from tunelake.layers.users import USER_OBSERVATIONS, USER_CHANGE_POINTS
from tunelake.operators.joins import union_all
from tunelake.plans.medallion import PUBLISHED_TABLES, RunSettings, run_medallion
from tunelake.schemas import POSITION_COLUMNS
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.paths import SharedPath
from tunelake.storage.table import Snapshot

_TABLES = {
    f"{spec.layer}.{spec.name}": spec
    for spec in (
        *PUBLISHED_TABLES,
        *QUARANTINE.values(),
        *PROGRESS.values(),
        USER_OBSERVATIONS,
        USER_CHANGE_POINTS,
    )
}


def back_up(lake: Lakehouse, backup_dir: str) -> None:
    """Copy all stream checkpoints to a new directory. Only call this between runs.

    The manifest of table snapshots is written last and marks the backup as complete.
    """
    backup_path = SharedPath(lake.spark, backup_dir)
    SharedPath(lake.spark, lake.progress_folder).copy(backup_path / "progress")
    snapshots = {
        name: asdict(lake.table(spec).snapshot()) for name, spec in _TABLES.items()
    }
    (backup_path / "tables.json").write_text(json.dumps(snapshots))


def restore(lake: Lakehouse, backup_dir: str) -> None:
    """Roll back tables and checkpoints to a backup. The lakehouse's checkpoint directory must not exist.

    Raw and bronze keep their newer rows, which the broker may no longer retain and other jobs may have consumed.
    Only their batch ids are rolled back; replayed rows are deduplicated by Kafka position.
    """
    backup_path = SharedPath(lake.spark, backup_dir)
    checkpoint_path = SharedPath(lake.spark, lake.progress_folder)
    if checkpoint_path.exists():
        raise FileExistsError(
            f"{checkpoint_path} is not lost; name a new folder for the restored progress"
        )
    for name, snapshot_fields in json.loads(
        (backup_path / "tables.json").read_text()
    ).items():
        table = lake.table(_TABLES[name])
        backup_snapshot = Snapshot(**snapshot_fields)
        current_snapshot = table.snapshot()
        if current_snapshot != backup_snapshot:
            folders = (
                current_snapshot.folders
                if _TABLES[name].append_only
                else backup_snapshot.folders
            )
            table.reset(
                replace(
                    current_snapshot, folders=folders, batches=backup_snapshot.batches
                )
            )
    (backup_path / "progress").copy(checkpoint_path)


def validate_layers(lake: Lakehouse) -> None:
    """Raise unless Kafka positions are unique in raw and bronze and each user has exactly one current version."""
    key_counts = {
        spec: lake.read(spec).groupBy(*POSITION_COLUMNS).count()
        for spec in (*RAW.values(), *BRONZE.values())
    }
    key_counts[DIM_USERS] = (
        lake.read(DIM_USERS).groupBy("user_id").agg(F.sum("current_row").alias("count"))
    )
    violations = union_all(
        counts.filter(col("count") != 1).select(lit(lake.sql_name(spec)).alias("table"))
        for spec, counts in key_counts.items()
    )
    violations_by_table = dict(violations.groupBy("table").count().collect())
    if violations_by_table:
        raise ValueError(f"keys that do not occur exactly once: {violations_by_table}")


def recover(lake: Lakehouse, backup_dir: str, settings: RunSettings) -> None:
    """Restore a backup, reprocess the data that arrived after it and validate the result."""
    restore(lake, backup_dir)
    run_medallion(lake, settings)
    validate_layers(lake)
