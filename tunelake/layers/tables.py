"""Definitions of the tables maintained by scheduled runs."""

from __future__ import annotations

from tunelake.schemas import TOPICS
from tunelake.storage.table import TableSpec

RAW = {topic: TableSpec("raw", topic, append_only=True) for topic in TOPICS}
QUARANTINE = {topic: TableSpec("raw", f"{topic}_quarantine") for topic in TOPICS}
PROGRESS = {topic: TableSpec("raw", f"{topic}_progress") for topic in TOPICS}
INGEST_STATUS = TableSpec("raw", "ingest_status")

BRONZE = {topic: TableSpec("bronze", topic, append_only=True) for topic in TOPICS}

DIM_USERS = TableSpec(
    "silver",
    "dim_users",
    partition_by="user_bucket",
    sort_by=("user_id", "row_activation_date"),
)
DIM_LOCATION = TableSpec("silver", "dim_location")
DIM_SONGS = TableSpec("silver", "dim_songs")
DIM_ARTISTS = TableSpec("silver", "dim_artists")
DIM_DATETIME = TableSpec("silver", "dim_datetime")
DIMENSIONS = (DIM_USERS, DIM_LOCATION, DIM_SONGS, DIM_ARTISTS, DIM_DATETIME)

FACT = TableSpec("gold", "fact_stream", partition_by="date_part")
WIDE_FACT = TableSpec("gold", "wide_fact")
