"""URL parsing and allow/block rule matching."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def extract_host(url: str | Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.

    Returns an empty string if the URL is NULL or has no ``://``.
    """
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _part(url, 2)


def extract_query(url: str | Column) -> Column:
    """Extract the query string, between the ``?`` after the path and the next ``#``."""
    return _part(url, 3)


def match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or NULL. Ties go to the longer host.

    A rule such as ``example.com/en/`` matches that host and all its subdomains when the path starts with ``/en/``.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule says {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )
    rule_parts = {rule: rule.partition("/") for rule in rules}
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule:string,verdict:string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule_parts[rule][0])), reverse=True
    ):
        domain, slash, path_prefix = rule_parts[rule]
        is_match = concat(lit("."), host).endswith(
            f".{domain.lower()}"
        ) & path.startswith(slash + path_prefix)
        matched_rule = matched_rule.when(
            is_match, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        )
    return matched_rule


def _part(url: str | Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group_index), lit(""))
