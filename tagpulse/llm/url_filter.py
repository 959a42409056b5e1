"""URL filtering in which a block also reaches every alias of the blocked page. Built-in functions only."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    inline,
    lit,
    substring_index,
)

from tagpulse.llm.components import connected_components
from tagpulse.llm.steps import find_hot_keys
from tagpulse.llm.urls import (
    normalise_url,
    extract_declared_aliases,
    extract_host,
    path_of,
)
from tagpulse.scratch import materialize

BROADCAST_RULE_BYTES = 32 << 20


class UrlRule(NamedTuple):
    """A verdict on the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its ``rule_verdict``; ``allow`` wins a tie.

    Rules are looked up by the last labels of the host, in one join for each number of labels that
    occurs among them. Lists of up to ``BROADCAST_RULE_BYTES`` are broadcast.
    """
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(unknown)}.")
    listed = json.dumps(
        [rule._replace(host=rule.host.lower())._asdict() for rule in rules]
    )
    parsed = from_json(
        lit(listed), "array<struct<verdict string, host string, path string>>"
    )
    entry = "struct(length(host || path) AS length, verdict = 'allow' AS allows, host || path AS name, verdict, path)"
    by_host = (
        urls.sparkSession.range(0, 1, 1, 1)
        .select(inline(parsed))
        .groupBy(col("host").alias("suffix"))
    )
    by_host = by_host.agg(expr(f"collect_list({entry}) AS of_suffix"))
    if len(listed) <= BROADCAST_RULE_BYTES:
        by_host = broadcast(by_host)

    url = col("url")
    no_rules = array().cast(by_host.schema["of_suffix"].dataType)
    judged = urls.withColumns(
        {"host": extract_host(url), "path": path_of(url), "of_host": no_rules}
    )
    for labels in sorted({rule.host.count(".") + 1 for rule in rules}):
        judged = judged.withColumn(
            "suffix", substring_index("host", ".", -labels)
        ).join(by_host, "suffix", "left")
        judged = judged.withColumn(
            "of_host", concat("of_host", coalesce("of_suffix", no_rules))
        ).drop("of_suffix")
    longest = array_max(
        F.filter("of_host", lambda rule: col("path").startswith(rule["path"]))
    )
    return judged.select(
        *urls.columns,
        "host",
        "path",
        longest["name"].alias("rule"),
        longest["verdict"].alias("rule_verdict"),
    )


def classify_pages(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, url, alias_class, blocked_alias)`` for each row of ``pages``.

    URLs are aliases when they share an address (see ``address_of``), or when a chain of canonical
    links, meta refreshes or the crawler's ``redirects (url, target)`` joins them, in either direction
    and also through URLs that were never fetched. A URL that a rule fits gets that rule's verdict,
    so an explicit allow beats any inherited block. Any other URL is blocked if a rule blocks one of
    its aliases, the least of which is ``blocked_alias``, and is allowed otherwise.

    A null URL, or one without a host, has no aliases and is allowed. Null or empty HTML declares no
    alias; HTML of any length is searched whole. Repeated rows and null ids are judged like any other
    row, further columns are ignored, and no pages give no rows.
    """
    url = col("url")
    located = pages.select(
        "page_id",
        "url",
        normalise_url(url).alias("address"),
        extract_declared_aliases(url, col("html")).alias("targets"),
    )
    judged = materialize(apply_rules(located, rules))

    hops = judged.select("url", explode("targets").alias("target"))
    if redirects is not None:
        hops = hops.union(redirects.select("url", "target"))
    links = hops.select(
        normalise_url(url).alias("a"), normalise_url(col("target")).alias("b")
    ).filter("a != '' AND b != ''")
    classes = connected_components(links).toDF("address", "component")
    alias_class = expr("coalesce(component, address) AS alias_class")

    passed = apply_rules(
        hops.select(explode(array("url", "target")).alias("url")), rules
    )
    blocked = (
        judged.select("address", "url", "rule_verdict")
        .union(passed.select(normalise_url(url), "url", "rule_verdict"))
        .filter("rule_verdict = 'block' AND address != ''")
        .groupBy("address")
        .agg(F.min("url").alias("url"))
        .join(classes, "address", "left")
        .groupBy(alias_class)
        .agg(F.min("url").alias("blocked_alias"))
    )
    classed = (
        find_hot_keys(judged, "address")
        .join(judged, classes, "address", "page_id", "left")
        .select("*", alias_class)
    )
    return (
        find_hot_keys(classed, "alias_class")
        .join(classed, blocked, "alias_class", "page_id", "left")
        .selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            "coalesce(rule_verdict, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict",
            "url",
            "nullif(alias_class, '') AS alias_class",
            "blocked_alias",
        )
    )
