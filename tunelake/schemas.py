"""Input schemas for the four event topics, the broker envelope and the flat files."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

PAGE_VIEWS = "page_view_events"
LISTENS = "listen_events"
AUTHS = "auth_events"
STATUS_CHANGES = "status_change_events"
TOPICS = (PAGE_VIEWS, LISTENS, AUTHS, STATUS_CHANGES)

# A message's position in its topic, and the sort key that defines a total order over the topic's events.
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
EVENT_ORDER = ("ts", *POSITION_COLUMNS)

# Fields common to all events, followed by topic-specific fields. Message payloads use camelCase names.
COMMON_FIELDS = {
    "ts": "bigint",
    "session_id": "string",
    "user_id": "string",
    "auth": "string",
    "level": "string",
    "item_in_session": "bigint",
    "city": "string",
    "zip": "string",
    "state": "string",
    "user_agent": "string",
    "lon": "double",
    "lat": "double",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "registration": "bigint",
}
_REQUEST_FIELDS = {"method": "string", "status": "bigint"}
EVENT_FIELDS = {
    PAGE_VIEWS: {**COMMON_FIELDS, "page": "string", **_REQUEST_FIELDS},
    LISTENS: {
        **COMMON_FIELDS,
        "artist": "string",
        "song": "string",
        "duration": "bigint",
    },
    AUTHS: {**COMMON_FIELDS, "success": "boolean", **_REQUEST_FIELDS},
    STATUS_CHANGES: {
        **COMMON_FIELDS,
        "prev_level": "string",
        **_REQUEST_FIELDS,
        "status_change_type": "string",
    },
}

ENVELOPE_FIELDS = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
}

MESSAGE_FIELDS = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

# The header names of the three CSV files.
CATALOG_HEADER = (
    "song_id",
    "title",
    "artist_name",
    "duration",
    "key",
    "key_confidence",
    "loudness",
    "song_hotttnesss",
    "tempo",
    "year",
    "artist_id",
    "artist_latitude",
    "artist_longitude",
    "artist_location",
)
STATE_CODES_HEADER = ("state_code", "state_name")
USER_AGENTS_HEADER = ("percent", "weight", "useragent", "browser", "os")

# The fields of the two tab-separated files, in file order.
ANALYSIS_FIELDS = {
    "sample_rate": "int",
    "song_id": "string",
    "start_of_fade_out": "double",
    "duration": "double",
    "loudness": "double",
    "end_of_fade_in": "double",
    **{f"key_{pitch}": "double" for pitch in range(12)},
    "mode_0": "double",
    "mode_1": "double",
    "time_signature_0": "double",
    "time_signature_1": "double",
    "loudness_max": "double",
    "loudness_max_time": "double",
    "loudness_start": "double",
    "tempo": "double",
    "time_signature_confidence": "double",
    "time_signature": "int",
    "mode_confidence": "double",
    "track_id": "string",
}
PITCH_FIELDS = tuple(name for name in ANALYSIS_FIELDS if name.startswith("key_"))
LISTEN_COUNT_FIELDS = {
    "track_id": "string",
    "artist_name": "string",
    "title": "string",
    "duration": "double",
    "listen_count": "bigint",
}

_LINE_FIELDS = {"line_id": "bigint", "line": "string"}

# The schema of each table in an export directory.
EXPORT_TABLES: Mapping[str, Columns] = {
    **{
        topic: {
            **ENVELOPE_FIELDS,
            **EVENT_FIELDS[topic],
            "ingestion_timestamp": "timestamp",
        }
        for topic in TOPICS
    },
    "topic_messages": MESSAGE_FIELDS,
    "song_catalog": dict.fromkeys(CATALOG_HEADER, "string"),
    "state_codes": dict.fromkeys(STATE_CODES_HEADER, "string"),
    "user_agents": dict.fromkeys(USER_AGENTS_HEADER, "string"),
    "analysis_lines": _LINE_FIELDS,
    "listen_count_lines": _LINE_FIELDS,
}


def to_ddl(columns: Columns) -> str:
    """Render columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def json_name(column: str) -> str:
    """Convert a column name to its camelCase JSON field name, e.g. ``item_in_session`` to ``itemInSession``."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)
