"""Readers for CSV files with a header and for headerless tab-separated files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace, split

from tunelake.functions.numbers import parse_number
from tunelake.functions.text import null_if_empty
from tunelake.operators.partitions import ensure_parallelism
from tunelake.schemas import (
    CATALOG_HEADER,
    STATE_CODES_HEADER,
    USER_AGENTS_HEADER,
    Columns,
    to_ddl,
)


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _has_unclosed_quote(spark: SparkSession, path: str) -> bool:
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def read_text_table(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    multi_line: bool | None = None,
) -> DataFrame:
    """Read the ``header`` columns from a CSV file or directory as strings, converting empty fields to null.

    Column matching ignores case and underscores, so ``stateCode`` matches ``state_code``. Quoting follows RFC 4180:
    quotes are escaped by doubling, backslashes are literal and fields may span lines. Multiline fields make files
    non-splittable (one task per file), so the input is scanned for them unless ``multi_line`` is specified. A byte
    order mark is skipped. A path ending in ``.parquet`` is read as a Parquet copy of the CSV data.
    """
    if path.endswith(".parquet"):
        df = spark.read.schema(to_ddl(dict.fromkeys(header, "string"))).parquet(path)
    else:
        multi_line = (
            _has_unclosed_quote(spark, path) if multi_line is None else multi_line
        )
        df = spark.read.csv(path, header=True, escape='"', multiLine=multi_line)
        df = ensure_parallelism(df) if multi_line else df
    source_columns = {_normalize_column_name(name): name for name in df.columns}
    missing = [
        name for name in header if _normalize_column_name(name) not in source_columns
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(
        *(
            null_if_empty(source_columns[_normalize_column_name(name)]).alias(name)
            for name in header
        )
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_text_table(spark, path, CATALOG_HEADER)


def read_state_codes(spark: SparkSession, path: str) -> DataFrame:
    return read_text_table(spark, path, STATE_CODES_HEADER)


def read_user_agents(spark: SparkSession, path: str) -> DataFrame:
    return read_text_table(spark, path, USER_AGENTS_HEADER)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped text files into a single ``line`` column."""
    return ensure_parallelism(spark.read.text(path, lineSep="\n").toDF("line"))


def field_count() -> Column:
    """Return the number of tab-separated fields in ``line``."""
    return octet_length("line") - octet_length(replace("line", lit("\t"))) + 1


def parse_tab_separated(lines: DataFrame, fields: Columns) -> DataFrame:
    """Replace ``line`` with the typed columns in ``fields``, dropping rows with the wrong field count.

    Quotes are treated as literal characters. Empty fields and unparseable numbers become null.
    """

    def parse_field(text: Column, data_type: str) -> Column:
        return (
            null_if_empty(text)
            if data_type == "string"
            else parse_number(text, data_type)
        )

    split_lines = lines.filter(field_count() == len(fields)).withColumn(
        "line", split("line", "\t")
    )
    columns = {
        name: parse_field(col("line")[index], field_type)
        for index, (name, field_type) in enumerate(fields.items())
    }
    return split_lines.withColumns(columns).drop("line")
