"""Builders for small test export directories. All names, IDs and malformed messages are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tunelake.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from tunelake.schemas import (
    AUTHS,
    EVENT_FIELDS,
    EXPORT_TABLES,
    LISTENS,
    PAGE_VIEWS,
    STATUS_CHANGES,
    TOPICS,
    json_name,
)

Record = dict[str, Any]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
NEW_YEAR_MS = midnight_ms(date(2025, 1, 1))


def instant(epoch_ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def make_arrow_table(records: Iterable[Record], columns: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as ``name="type"`` keyword arguments."""
    return spark.createDataFrame(
        make_arrow_table((dict(zip(columns, row)) for row in rows), columns)
    )


def events(
    topic: str, records: Iterable[Record], first_offset: int = 0
) -> list[Record]:
    """Build raw event rows with consecutive Kafka offsets. Omitted event fields are treated as null."""
    envelope = {"kafka_topic": topic, "kafka_partition": 0}
    timestamps = dict.fromkeys(
        ("kafka_timestamp", "ingestion_timestamp"), instant(NEW_YEAR_MS)
    )
    return [
        {**envelope, **timestamps, "kafka_offset": offset, **row}
        for offset, row in enumerate(records, first_offset)
    ]


def make_table_df(
    spark: SparkSession, table: str, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, EXPORT_TABLES[table]))


def make_event_df(
    spark: SparkSession, topic: str, records: Iterable[Record], first_offset: int = 0
) -> DataFrame:
    return make_table_df(spark, topic, events(topic, records, first_offset))


def write_export(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all export tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, columns in EXPORT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns), folder / f"{name}.parquet"
        )
    return str(folder)


ARTISTS = [
    "Ona",
    "ona",
    'The "Bel"',
    "The Bel",
    "A\\B",
    "A\\\\B",
    'A\\"\\B',
    "AB",
    '"',
    "",
]
ARTISTS += ["Zoë, 語", "Zoë", "😀", "ﬁ"]
TITLES = [
    "Rain",
    "rain",
    "Rain ",
    "Raim",
    "Sun, Moon",
    'Say "Hi"',
    "two\nlines",
    "",
    "x" * 3000,
    "Ünder",
]
NUMBERS = ["7", " 3 ", "7.9", "-.5", "1.2e+02", "1994", "2003.0", "0", "40.5", "-75"]
NUMBERS += ["nan", "inf", "n/a", "1,5", "1d", "1e999", "3e9", ""]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    999,
    1_735_700_000,
    NEW_YEAR_MS * 1000,
    253_370_764_799_999,
    253_370_764_800_000,
    -(2**63),
]
LOCATIONS = [
    ("Ash", "01001", "AA", 40.5, -75.25),
    ("Ash", "01002", "AA", 40.5, -75.25),
    ("Ash", None, "AA", 40.6, -75.25),
    ("Ash", "Unknown", "AA", 40.7, -75.25),
    ("ash", "01001", "aa", 40.5, -75.25),
    ("Bay", "2", "BB", 0.0, -0.0),
    ("Bay", "2", "BB", -0.0, 0.0),
    ("Cove", "3", "CC", -40.5, 104.75),
    ("Dale", "4", "DD", float("nan"), 10.0),
    ("Edge", "5", "ZZ", 90.0, 180.0),
    ("Far", "6", "", 999.0, None),
    ("", "", "AA", None, None),
    (None, None, "AA", 1.0, float("inf")),
    ("Ash", "01001", None, 40.5, -75.25),
]
AGENTS = ["Lamp/1 (a, b)", 'Lamp/2 "x"', "Lamp/3 ", "", None]
LEVELS = ["free"] * 6 + ["paid"] * 6 + ["PAID", "Unknown", None]
CHANGE_TYPES = ["subscription_change"] * 4 + ["profile_update", "settings_change", None]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"{}",
    b"42",
    b"[{}]",
    b"null",
    b'{"ts": 1',
    b'{"ts": 1} x',
    b"\xff\xfe",
    b"timed out",
]


class _EdgeCaseGenerator(random.Random):
    """Generate rows from small value pools so that ties, duplicates, nulls and boundary values are common."""

    def time(self) -> int | None:
        if self.random() < 0.06:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        day_offset = self.choice([0, 1, 2, 9, 44, 45, 46, 59, 67, 68, 76, 89, 90])
        step_ms = self.choice(
            [1, 500, MINUTE_MS, 10 * MINUTE_MS, 30 * MINUTE_MS, 5 * HOUR_MS]
        )
        return (
            NEW_YEAR_MS
            + day_offset * DAY_MS
            + step_ms * self.randint(-2, 3)
            + self.choice([0, 0, 0, 1, -1])
        )

    def event(self, topic: str) -> Record:
        user_id = self.choice(
            ["7"] * 9 + [None, "", " ", "7 ", *map(str, range(10, 24))]
        )
        has_stable_profile = user_id not in ("7", "10") and self.random() < 0.9
        values = {
            "ts": self.time(),
            "session_id": self.choice(["1", "1", "1", "2", "", None]),
            "user_id": user_id,
            "auth": self.choice(["Logged In"] * 4 + ["Logged Out", None]),
            "level": (
                ["free", "paid"][str(user_id) < "15"]
                if has_stable_profile
                else self.choice(LEVELS)
            ),
            "item_in_session": self.choice(
                [0, 0, 1, 1, 2, 3, 62, 63, 64, 127, 129, -1, -64, 2**63 - 1, None]
            ),
            **dict(zip(("city", "zip", "state", "lat", "lon"), self.choice(LOCATIONS))),
            "user_agent": self.choice([*AGENTS, "unlisted"]),
            "first_name": (
                "Ida"
                if has_stable_profile
                else self.choice(["Ida", "Ida", "Unknown", None])
            ),
            "last_name": (
                "Voss"
                if has_stable_profile
                else self.choice(["Voss", "Voss", "Wren", ""])
            ),
            "gender": "F" if has_stable_profile else self.choice(["F", "F", "M", None]),
            "registration": (
                self.choice([NEW_YEAR_MS - 1500, NEW_YEAR_MS + 20 * DAY_MS])
                if has_stable_profile
                else self.time()
            ),
            "page": self.choice(
                ["NextSong"] * 5
                + ["Home", "Login", "Logout", "Error", "Settings", "home", None]
            ),
            "method": self.choice(["GET", "PUT", "PUT", "put", None]),
            "status": self.choice([200, 200, 307, 400, 401, 404, None]),
            "artist": self.choice([*ARTISTS, "Ona", "Ona", "Ona", None]),
            "song": self.choice([*TITLES, "Rain", "Rain", None]),
            "duration": self.choice(
                [
                    1,
                    1000,
                    120_000,
                    120_001,
                    HOUR_MS,
                    DAY_MS,
                    DAY_MS + 1,
                    0,
                    -1,
                    2**63 - 1,
                    None,
                ]
            ),
            "success": self.choice([True, True, False, False, False, None]),
            "prev_level": self.choice(LEVELS),
            "status_change_type": self.choice(CHANGE_TYPES),
        }
        return {name: values[name] for name in EVENT_FIELDS[topic]}

    def raw_table(self, topic: str, count: int) -> list[Record]:
        rows, offsets = [], [2**33] * 3
        for index in range(count):
            partition = self.choice([0, 0, 1, 2])
            offsets[partition] += self.choice([1] * 20 + [2, 9])
            arrival_ms = (
                NEW_YEAR_MS
                + index * 80 * DAY_MS // count
                + self.uniform(-HOUR_MS, HOUR_MS)
            )
            envelope = {
                "kafka_topic": topic,
                "kafka_partition": partition,
                "kafka_offset": offsets[partition],
                "kafka_timestamp": instant(arrival_ms),
                "ingestion_timestamp": instant(
                    arrival_ms + self.uniform(0, 6 * HOUR_MS)
                ),
            }
            rows.append(
                {
                    **(
                        self.choice(rows)
                        if rows and self.random() < 0.1
                        else self.event(topic)
                    ),
                    **envelope,
                }
            )
        return rows

    def message(self, index: int) -> Record:
        topic = self.choice([*TOPICS, LISTENS, LISTENS])
        payload = {
            json_name(name): value
            for name, value in self.event(topic).items()
            if str(value) not in ("nan", "inf")
        }
        if self.random() < 0.3:
            field = self.choice(
                [
                    "ts",
                    "lat",
                    "userId",
                    "status",
                    "success",
                    "duration",
                    "deviceType",
                    "UserId",
                    "a.b",
                ]
            )
            payload[field] = self.choice(
                ["12", 12, 1.5, True, None, [1, 2], {"k": "v"}, 2**63]
            )
        payload_json = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.1:
            payload_json = payload_json[:-1] + self.choice(
                [', "ts": "again"}', ', "level": null}', ', "itemInSession": 5}']
            )
        return {
            "topic": "test_events" if self.random() < 0.03 else topic,
            "msg_partition": self.randrange(3),
            # The lowest offsets overlap with those already in the raw tables.
            "msg_offset": 2**33 + 100 + 2 * index,
            "msg_timestamp": instant(
                NEW_YEAR_MS + 82 * DAY_MS + index * 40 * MINUTE_MS
            ),
            "msg_value": (
                self.choice(MALFORMED_MESSAGES)
                if self.random() < 0.15
                else payload_json.encode()
            ),
        }

    def catalog_row(self) -> Record:
        return {
            **{
                name: self.choice([*NUMBERS, None])
                for name in EXPORT_TABLES["song_catalog"]
            },
            "song_id": self.choice([None, "", *(f"S{i}" for i in range(50))]),
            "title": self.choice([*TITLES, None]),
            "artist_name": self.choice([*ARTISTS, None]),
            "artist_id": self.choice([None, "", *(f"A{i}" for i in range(45))]),
            "artist_latitude": self.choice(
                ["40.5", "-40.5", " 4e1", "nan", "", None] * 4 + ["91"]
            ),
            "artist_longitude": self.choice(["-75.25", "-75.5", "-180", "1,5", None]),
            "artist_location": self.choice(["Ash, AA", " Bay ", "", None]),
        }

    def line(self, line_id: int, fields: list[str]) -> Record:
        fields = self.choice([fields] * 8 + [fields[1:], [*fields, ""], [""]])
        return {"line_id": line_id, "line": "\t".join(fields)}

    def track_id(self) -> str:
        return self.choice(["", '"T1', *(f"T{i}" for i in range(25))])

    def analysis_line(self, line_id: int) -> Record:
        strengths = self.choice(
            [["0", "0.5", "1", "-0"]] * 4 + [["0.5"], ["?", ""], NUMBERS]
        )
        fields = [
            *self.choices(NUMBERS, k=6),
            *self.choices(strengths, k=12),
            *self.choices(NUMBERS, k=11),
        ]
        return self.line(line_id, [*fields, self.track_id()])

    def count_line(self, line_id: int) -> Record:
        return self.line(
            line_id,
            [self.track_id(), self.choice(ARTISTS), self.choice(ARTISTS), "1.5", "7"],
        )

    def user_agent(self) -> Record:
        names = ["Lamp 1 ", "Lamp 1", "Wick", " ", "", None]
        return {
            "percent": self.choice([f"{number}%" for number in NUMBERS]),
            "weight": self.choice(NUMBERS),
            "useragent": self.choice(AGENTS),
            "browser": self.choice(names),
            "os": self.choice(names),
        }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate edge-case rows for every export table. The data is skewed: one user has a third of the events."""
    generator = _EdgeCaseGenerator(seed)
    row_counts = {PAGE_VIEWS: 700, LISTENS: 700, AUTHS: 700, STATUS_CHANGES: 300}
    states = [
        ("AA", "Alda"),
        ("BB", "Brel"),
        ("BB", "Brell"),
        ("CC", ""),
        ("DD", None),
        ("", "None"),
        (None, "Void"),
    ]
    return {
        **{
            topic: generator.raw_table(topic, count)
            for topic, count in row_counts.items()
        },
        "topic_messages": [generator.message(index) for index in range(300)],
        "song_catalog": [generator.catalog_row() for _ in range(70)],
        "state_codes": [
            {"state_code": code, "state_name": name} for code, name in states
        ],
        "user_agents": [generator.user_agent() for _ in range(12)],
        "analysis_lines": [generator.analysis_line(line_id) for line_id in range(80)],
        "listen_count_lines": [generator.count_line(line_id) for line_id in range(40)],
    }
