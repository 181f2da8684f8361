"""Allow or block web pages using rules and a URL blocklist, with built-in Spark functions only.

The blocklist is loaded into a blocked Bloom filter (Putze et al., 2007) that uses two bytes per URL. Pages probe it
during the scan, and only candidate matches are shuffled into the exact join that removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from tunelake.llm.corpus import unused_name
from tunelake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# A block is one cache line, and a URL sets one bit in each of its words. The false positive rate is about 0.1%.
WORDS_PER_BLOCK = 8
URLS_PER_BLOCK = 32

# Filters of up to 128 MB (67 million URLs) are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_BLOCKS = 1 << 21

# Query parameters that only track the referral source.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if missing."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dot or slash, index file, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/(index\.html?)?\z", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return when(
        _extract_url_part(url, 1) != "",
        concat(host, path, lit("?"), array_join(sort_array(query_params), "&")),
    )


def classify_urls(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, ``is_listed`` and ``verdict`` to rows with a ``url``.

    The matching rule sets the verdict, with ties going to the first rule given. If no rule matches, a page is
    blocked if and only if its `canonical_url` equals that of a ``url`` in ``blocklist``. A null URL, or one without
    ``://``, has an empty host and path and never matches, either as a page or as a blocklist entry. Each input row
    is returned once, including duplicates and null ids, even if the blocklist has duplicates. An empty blocklist
    blocks nothing. Existing columns with the same names are overwritten.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    conditions = [
        ((host == rule.host) | host.endswith(f".{rule.host}"))
        & path.startswith(rule.path)
        for rule in rules
    ]
    sorted_rules = sorted(zip(rules, conditions), key=lambda pair: -len(pair[0].name))
    rule_name = coalesce(
        *(when(condition, rule.name) for rule, condition in sorted_rules),
        lit(None).cast("string"),
    )
    blocklist_verdict = when(col("is_listed"), BLOCK).otherwise(ALLOW)
    verdict = coalesce(
        *(when(condition, rule.verdict) for rule, condition in sorted_rules),
        blocklist_verdict,
    )
    parsed = flag_listed_pages(pages, blocklist).withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def flag_listed_pages(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add ``is_listed``. Pages ruled out by the Bloom filter skip the exact join, so they are not shuffled."""
    canonical_col = unused_name("canonical")
    found_col = unused_name("found")
    blocked_urls = materialize(
        blocklist.select(canonical_url(col("url")).alias(canonical_col))
        .dropna()
        .distinct()
    )
    probed = bloom_probe(
        pages.withColumn(canonical_col, canonical_url(col("url"))),
        blocked_urls,
        canonical_col,
        "is_listed",
    )
    lookup = blocked_urls.withColumn(found_col, lit(True)).hint("shuffle_hash")
    verified = (
        probed.filter("is_listed")
        .join(lookup, canonical_col, "left")
        .withColumn("is_listed", isnotnull(found_col))
    )
    return (
        probed.filter(~col("is_listed"))
        .unionByName(verified.drop(found_col))
        .drop(canonical_col)
    )


def bloom_probe(
    rows: DataFrame, members: DataFrame, value: str, output_col: str
) -> DataFrame:
    """Test the ``value`` column against a Bloom filter built from ``members``, which should be distinct.

    Adds ``output_col``, which is true for every actual match and a small number of false positives.
    """
    hash_col, block_col, words_col = map(unused_name, ("digest", "block", "words"))
    num_blocks = members.count() // URLS_PER_BLOCK + 1

    def assign_block(df: DataFrame) -> DataFrame:
        hashed = df.withColumn(hash_col, xxhash64(value))
        return hashed.withColumn(block_col, pmod(xxhash64(hash_col), lit(num_blocks)))

    bit_masks = [
        expr(f"shiftleft(1L, int(shiftright({hash_col}, {6 * word}) & 63))")
        for word in range(WORDS_PER_BLOCK)
    ]
    bloom = materialize(
        assign_block(members)
        .groupBy(block_col)
        .agg(array(*map(bit_or, bit_masks)).alias(words_col))
    )
    all_bits_set = reduce(
        and_,
        (
            col(words_col)[word].bitwiseAND(mask) != 0
            for word, mask in enumerate(bit_masks)
        ),
    )
    probed = assign_block(rows).join(
        broadcast(bloom) if num_blocks <= MAX_BROADCAST_BLOCKS else bloom,
        block_col,
        "left",
    )
    return probed.withColumn(output_col, coalesce(all_bits_set, lit(False))).drop(
        hash_col, block_col, words_col
    )
