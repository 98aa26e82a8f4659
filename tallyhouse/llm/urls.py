"""Filter crawled pages by URL rules and propagate block verdicts to their aliases.

Redirects and canonical links indicate that two URLs serve the same content. Treating them as undirected
edges, each connected component forms an alias group. Only built-in Spark operators are used.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, evaluate_once
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import aggregate_for_skew_join, text_or_empty
from tallyhouse.llm.steps import Materializer, interim_steps, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip any tags inside them.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """Build a rule table from short lists of rules, each a host and path prefix such as `example.org/es/`."""
    rules = F.lit(
        [[rule, ALLOW] for rule in allow] + [[rule, BLOCK] for rule in block]
    ).cast("array<array<string>>")
    df = spark.range(1, numPartitions=1).select(F.explode(rules).alias("rule"))
    rule = F.col("rule")
    parts = {
        "host": F.substring_index(rule[0], "/", 1),
        "path": F.regexp_extract(rule[0], "(?s)/.*", 0),
    }
    return df.select(*alias_columns(parts), rule[1].alias("action"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `alias_group` per row of `pages` (page_id, url, html).

    `rules` (host, path, action) may be any size. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest match applies, with ties going to `allow`. A page with no
    matching rule is blocked if any URL in its alias group is blocked, crawled or not, and is allowed
    otherwise. A page's own `allow` rule therefore takes precedence over blocked aliases.

    Aliases come from the pages' canonical links and meta refresh tags, and from `redirects` (url, target).
    `alias_group` is the group's smallest normalized URL, or null for a page without aliases.

    A URL that is null or lacks `://` has an empty host and path, no rule and no aliases. Null HTML has no
    links, and rules with a null field are ignored. Duplicate rows are preserved. Other columns are ignored.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    with interim_steps(pages.sparkSession, "url-filter") as materialize:
        links = materialize(
            links.select(
                "url", resolve_url(F.col("url"), F.col("target")).alias("target")
            )
        )
        alias_groups = connected_components(
            links.select(normalize_url("url"), normalize_url("target")), materialize
        )

        crawled_urls = pages.select("page_id", "url", F.lit(True).alias("is_page"))
        linked_urls = links.select(
            F.explode(F.array("url", "target")).alias("url")
        ).distinct()
        urls = crawled_urls.unionByName(linked_urls, allowMissingColumns=True).select(
            "page_id",
            "is_page",
            *alias_columns(
                {
                    "host": extract_host("url"),
                    "path": extract_path("url"),
                    "node": normalize_url("url"),
                }
            ),
        )
        urls_with_rules = materialize(
            _with_matching_rule(materialize(urls), rules, materialize).join(
                alias_groups, "node", "left"
            )
        )

        blocked_counts = aggregate_for_skew_join(
            urls_with_rules.filter(F.col("action") == BLOCK),
            ["component"],
            F.count("*").alias("blocks"),
        )
        verdict = F.coalesce("action", F.when(F.col("blocks") > 0, BLOCK), F.lit(ALLOW))
        page_verdicts = (
            urls_with_rules.filter("is_page")
            .join(blocked_counts, "component", "left")
            .withColumn("verdict", verdict)
        )
        result = page_verdicts.select(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            F.col("component").alias("alias_group"),
        )
        return materialize_to_parquet(result, "url-verdicts")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the page `url` and unresolved `target` of every canonical link and meta refresh tag."""
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_HEAD_TAG_PATTERN), 1), "")
    is_canonical = F.col("tag").ilike("link%") & _extract_attribute("rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = F.col("tag").ilike("meta%") & _extract_attribute("http-equiv").ilike(
        "refresh"
    )
    target = F.when(is_canonical, _extract_attribute("href")).when(
        is_refresh,
        F.regexp_extract(_extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1),
    )
    targets = pages.select("url", F.explode(tags).alias("tag")).withColumn(
        "target", evaluate_once(F.trim(target))
    )
    return targets.filter("target != ''").select(
        "url", F.replace("target", F.lit("&amp;"), F.lit("&")).alias("target")
    )


def extract_host(url_col: str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?`, `#` or the end, and lowercase its ASCII letters."""
    return _ascii_lower(F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, 1))


def extract_path(url_col: str) -> Column:
    """Extract the path, from after the host up to `?`, `#` or the end."""
    return F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, 2)


def normalize_url(url_col: str) -> Column:
    """Normalize a URL to host, path and query, dropping the scheme and fragment. Return null if it has no host."""
    path = F.when(extract_path(url_col) == "", "/").otherwise(extract_path(url_col))
    return F.when(
        extract_host(url_col) != "",
        F.concat(
            extract_host(url_col), path, F.regexp_extract(url_col, _URL_PATTERN, 3)
        ),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a possibly relative `reference` against the `base` URL."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_segments = F.split(
        F.regexp_extract(F.regexp_extract(base, _URL_PATTERN, 2), r"(?s)^(.*)/", 1), "/"
    )
    ref_segments = F.split(
        F.regexp_replace(
            F.regexp_extract(reference, r"^[^?#]*", 0), r"(^|/)\.\.?\z", "$0/"
        ),
        "/",
    )
    resolved_path = F.array_join(
        F.aggregate(ref_segments, base_segments, apply_segment), "/"
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(base, "://", 1), F.lit(":"), reference),
        )
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(
            reference.startswith("?"),
            F.concat(F.regexp_extract(base, r"^[^?#]*", 0), reference),
        )
        .when(reference.startswith("#") | (reference == ""), base)
        .otherwise(
            F.concat(
                origin, resolved_path, F.regexp_extract(reference, r"(?s)[?#].*", 0)
            )
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_attribute(name: str) -> Column:
    """Extract a double-quoted, single-quoted or unquoted attribute value from the `tag` column."""
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
    return F.concat(*(F.regexp_extract("tag", pattern, group) for group in (1, 2, 3)))


def _with_matching_rule(
    urls: DataFrame, rules: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add the highest-priority matching `rule` and its `action`.

    To avoid joining a URL to every rule for its host, look up the distinct lengths of the rules' paths
    and equi-join on the URL's path prefixes of those lengths.
    """
    valid_rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK)
        & (F.col("host") != "")
        & F.col("path").isNotNull()
    )
    rules = valid_rules.select(_ascii_lower(F.col("host")), "path", "action").toDF(
        "domain", "prefix", "action"
    )
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    )
    (max_labels,) = prefix_lengths.agg(F.max(F.size(F.split("domain", r"\.")))).first()

    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels or 1))
    )
    domains = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    prefixes = F.transform("lengths", lambda length: F.left("path", length))
    matches = (
        urls.select("host", "path", F.explode(domains).alias("domain"))
        .join(prefix_lengths, "domain")
        .withColumn("prefix", F.explode(F.array_distinct(prefixes)))
        .join(rules, ["domain", "prefix"])
        .withColumn("rule", F.concat("domain", "prefix"))
    )
    priority = F.struct(F.length("rule"), F.col("action") == ALLOW, "rule", "action")
    best_matches = aggregate_for_skew_join(
        matches, ["host", "path"], F.max(priority).alias("best")
    )
    return urls.join(
        best_matches.select("host", "path", "best.rule", "best.action"),
        ["host", "path"],
        "left",
    )
