"""User agent lookup table with browser, operating system and traffic share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace, trim

from tunelake.functions.numbers import parse_number
from tunelake.sources.delimited import read_user_agents
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import TableSpec

USER_AGENTS = TableSpec("silver", "user_agents")


def typed_user_agents(user_agents: DataFrame) -> DataFrame:
    """Trim browser and OS names and parse numeric columns, converting percentages to fractions ('13.25%' to 0.1325)."""
    return user_agents.select(
        "useragent",
        trim("browser").alias("browser"),
        trim("os").alias("os"),
        (parse_number(replace("percent", lit("%"))) / 100).alias("share"),
        parse_number("weight", "int").alias("weight"),
    )


def load_user_agents(lake: Lakehouse, path: str) -> DataFrame:
    """Overwrite the user agents table with data from a CSV file."""
    return lake.store(
        USER_AGENTS, typed_user_agents(read_user_agents(lake.spark, path))
    )
