"""Rule-based URL filtering with block propagation to aliases, using only DataFrame functions.

URLs connected by redirects or canonical links are aliases of the same page. Each connected component of the
link graph is one alias group. Blocking one member blocks the whole group, except for members that a rule
explicitly allows.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.llm.rows import unwrap_row, wrap_row
from cliptally.operators.graphs import connected_components
from cliptally.operators.joins import lookup_join
from cliptally.storage import Steps

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HIDDEN_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_OR_META_PATTERN = r"(?i)<(?:link|meta)\s[^<>]*+>"
_CANONICAL_LINK_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?\s*canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,\s]url\s*=\s*["']?([^"'\s>]*)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few (verdict, host, path) rules. Read large blocklists from files instead."""
    entries = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    entries = entries.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, plus its matching `rule`, `verdict` and `blocked_through`.

    `rules` has `verdict`, `host` and `path`. A rule matches URLs on its host or any subdomain by path prefix.
    The longest rule takes precedence, and allow wins ties. `links` has `url` and `target`: the output of
    `extract_alias_links`, a crawler's redirects, or both. A URL with no matching rule is allowed unless a rule
    blocks one of its aliases, which is then recorded in `blocked_through`. Aliases need not appear in `pages`,
    and scheme and fragment are ignored when comparing URLs.

    A null URL, or one without ://, has an empty host and path, no rule and no aliases, so it is allowed.
    Duplicate rows get the same verdict. Rules with a missing host or an unknown verdict are ignored.
    """
    parsed_df = wrap_row(pages, address=_parse_url("url"))
    with Steps(pages.sparkSession) as steps:
        edges = links.select(
            _parse_url("url").alias("one"), _parse_url("target").alias("other")
        )
        edges = steps.keep(
            edges.filter((F.col("one.host") != "") & (F.col("other.host") != ""))
        )
        components = _find_alias_components(edges)
        addresses = parsed_df.select("address").union(components.select("address"))
        rule_matches = steps.keep(_match_best_rules(addresses, rules, steps))
        # Force a sort-merge join: addresses compress so well that Spark could underestimate and broadcast the table.
        propagated_blocks = _propagate_block_verdicts(
            components, rule_matches.hint("merge")
        )
        verdicts = steps.result(
            rule_matches.unionByName(propagated_blocks, allowMissingColumns=True)
        )
    result_df = lookup_join(parsed_df, verdicts.hint("merge"), ["address"]).select(
        "*", "address.host", "address.path"
    )
    result_df = result_df.withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))
    return unwrap_row(result_df, "host", "path", "rule", "verdict", "blocked_through")


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return a row of `url` and absolute `target` for each canonical link and meta refresh in a page's `html`.

    Tags inside comments and scripts are ignored. Null or empty pages produce no links.
    """
    tags = F.regexp_extract_all(
        F.regexp_replace("html", _HIDDEN_MARKUP_PATTERN, ""),
        F.lit(_LINK_OR_META_PATTERN),
        0,
    )
    tag = F.col("tag")
    href = F.when(
        tag.rlike(_CANONICAL_LINK_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
    ).when(
        tag.rlike(_META_REFRESH_PATTERN),
        F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
    )
    return (
        pages.select("url", F.explode(tags).alias("tag"))
        .select("url", F.replace(href, F.lit("&amp;"), F.lit("&")).alias("href"))
        .filter(F.col("href") != "")
        .select("url", _resolve(F.col("url"), F.col("href")).alias("target"))
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_url(url_col: str) -> Column:
    host, path, query = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return F.struct(
        _ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def _resolve(base_url: Column, href: Column) -> Column:
    """Resolve `href` against `base_url` to an absolute URL."""
    origin, base_path = F.regexp_extract(
        base_url, r"^.*?://[^/?#]*", 0
    ), F.regexp_extract(base_url, _URL_PARTS_PATTERN, 2)
    path, query_and_fragment = (
        F.regexp_extract(href, r"^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.when(base_path == "", "/").otherwise(
        F.regexp_extract(base_path, r"(?s)^.*/", 0)
    )
    absolute_path = (
        F.when(path == "", base_path)
        .when(path.startswith("/"), path)
        .otherwise(F.concat(base_dir, path))
    )
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(
            href.startswith("//"),
            F.concat(F.regexp_extract(base_url, r"^[^:]*:", 0), href),
        )
        .when(href.startswith("#"), base_url)
        .otherwise(
            F.concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _find_alias_components(edges: DataFrame) -> DataFrame:
    """Return each linked `address` with its connected `component`."""
    members = connected_components(edges, "one", "other").select(
        F.col("node").alias("address"), "component"
    )
    return members.union(
        members.select("component").distinct().select("component", "component")
    )


def _match_best_rules(
    addresses: DataFrame, rules: DataFrame, steps: Steps
) -> DataFrame:
    """Return the highest-precedence rule for each matched address, using an equi-join on host suffixes."""
    rules = steps.keep(
        rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
        ).select(
            "verdict",
            _ascii_lower("host").alias("domain"),
            F.coalesce("path", F.lit("")).alias("path_start"),
        )
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array(
        *(
            F.substring_index("address.host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    domains = addresses.withColumn("domain", F.explode(F.array_distinct(suffixes)))
    matches = lookup_join(
        domains,
        rules,
        ["domain"],
        "inner",
        condition=F.startswith("address.path", "path_start"),
    )
    rule = F.concat("domain", "path_start")
    best_rule = F.max(
        F.struct(
            F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
        )
    )
    return (
        matches.groupBy("address")
        .agg(best_rule.alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _propagate_block_verdicts(
    components: DataFrame, rule_matches: DataFrame
) -> DataFrame:
    """Return block verdicts for addresses that match no rule but share a component with a blocked address."""
    members = components.join(rule_matches, "address", "left")
    url = F.concat("address.host", "address.path", "address.query")
    blocked_components = (
        members.filter(F.col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min(url).alias("blocked_through"))
    )
    blocked_aliases = lookup_join(
        members.filter(F.col("verdict").isNull()),
        blocked_components,
        ["component"],
        "inner",
    )
    return blocked_aliases.select(
        "address", F.lit(BLOCK).alias("verdict"), "blocked_through"
    )
