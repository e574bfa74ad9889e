"""Rule-based URL filtering that propagates blocks to the aliases of a blocked URL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import with_pushdown_barrier
from tallyloom.llm.rows import pack_row, text_or_empty, unpack_row
from tallyloom.llm.web import (
    ascii_lower,
    extract_attribute,
    find_first_tag,
    extract_host,
    strip_boilerplate,
    extract_path,
)
from tallyloom.operators.graph import component_labels
from tallyloom.operators.joins import (
    skew_aware_join,
    checkpoint_and_join,
    estimate_size,
    size_in_bytes,
)
from tallyloom.sources.workspace import checkpoint_df, checkpoint_with_metrics, staging

# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAMS = r"utm_\w+|gclid|fbclid"


def normalize_url(url: Column) -> Column:
    """Strip the fragment and tracking parameters from a URL, since neither affects page content."""
    stripped = F.regexp_replace(
        F.substring_index(url, "#", 1), f"(?<=[?&])(?:{_TRACKING_PARAMS})=[^&]*&?", ""
    )
    return F.regexp_replace(stripped, r"[?&]\z", "")


def _resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve a link against ``base_url`` to get an absolute URL."""
    origin = F.regexp_extract(base_url, "^[^/?#]*//[^/?#]*", 0)
    base_dir = F.concat(
        F.regexp_extract(extract_path(base_url), "(?s)^(.*)/", 1), F.lit("/")
    )
    path = F.regexp_replace(
        F.when(link.startswith("/"), link).otherwise(F.concat(base_dir, link)),
        r"/\.(?=/)",
        "",
    )
    parent_refs = F.array_repeat(F.lit(0), F.regexp_count(path, F.lit(r"/\.\.(?=/)")))
    path = F.aggregate(
        parent_refs,
        path,
        lambda acc, _: F.regexp_replace(acc, r"^(.*?)(?:/[^/]*)??/\.\.(?=/)", "$1"),
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), F.concat(F.substring_index(base_url, "//", 1), link)
        )
        .when(link.rlike("^[?#]"), F.concat(origin, extract_path(base_url), link))
        .otherwise(F.concat(origin, path))
    )


def extract_alias_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return (``src``, ``dst``) edges from each page's URL to other URLs for the same page.

    The targets are the canonical link, the meta refresh redirect and the page's own URL after ``normalize_url``.
    Callers should add any HTTP redirects recorded by the crawler. Pages without a URL produce no edges.
    """
    markup = with_pushdown_barrier(strip_boilerplate(text_or_empty(html_col))).alias(
        "html"
    )
    pages = pages.filter(text_or_empty(url_col) != "").select(
        text_or_empty(url_col).alias("src"), markup
    )
    canonical = extract_attribute(
        find_first_tag(F.col("html"), "link", ("rel", "canonical")), "href"
    )
    refresh = extract_attribute(
        find_first_tag(F.col("html"), "meta", ("http-equiv", "refresh")), "content"
    )
    redirect = F.regexp_extract(refresh, r"""(?i)url\s*=\s*["']?([^"']*)""", 1)
    links = pages.select(
        "src", F.explode(F.array("src", canonical, redirect)).alias("link")
    ).filter("link != ''")
    target = F.when(F.col("link") == F.col("src"), F.col("src")).otherwise(
        _resolve_link(F.col("src"), F.col("link"))
    )
    return links.select(
        "src", with_pushdown_barrier(normalize_url(target)).alias("dst")
    ).filter("src != dst")


def _match_longest_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``allows`` flag for each ``node`` that matches any rule."""
    allows = F.when(F.col("action").isin("allow", "block"), F.col("action") == "allow")
    rules = rules.filter("host != '' AND action IS NOT NULL").select(
        ascii_lower(F.col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
        allows.otherwise(
            F.raise_error(F.concat(F.lit("unknown action: "), "action"))
        ).alias("allows"),
    )
    max_labels_expr = F.coalesce(F.max(F.size(F.split("domain", r"\."))), F.lit(1))
    rules, (size, max_labels) = checkpoint_with_metrics(
        rules.distinct(), size_in_bytes(rules), max_labels_expr
    )
    url = F.col("url")
    url_parts = nodes.select(
        "node",
        extract_path(url).alias("path"),
        with_pushdown_barrier(extract_host(url)).alias("host"),
    )
    domains = F.expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    url_parts = url_parts.select("node", "path", F.explode(domains).alias("domain"))
    candidates = skew_aware_join(url_parts, rules, ["domain"], table_bytes=size)
    rule = F.concat("domain", "prefix")
    best_rule = F.max(
        F.struct(F.length(rule), "allows", F.length("domain"), rule.alias("rule"))
    ).alias("best")
    matches = (
        candidates.filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("node")
        .agg(best_rule)
    )
    return matches.select("node", "best.rule", "best.allows")


def _evaluate_urls(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    with staging(urls.sparkSession) as stage:
        links = stage(links.select("src", "dst").filter("src != '' AND dst != ''"))
        nodes = urls.union(links.select(F.explode(F.array("src", "dst")))).distinct()
        nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))
        size = estimate_size(nodes)
        for key in ("src", "dst"):
            links = stage(
                skew_aware_join(
                    links, nodes.toDF(key, f"{key}_node"), [key], table_bytes=size
                ).drop(key)
            )
        labels = component_labels(
            links.selectExpr("src_node AS src", "dst_node AS dst")
        )
        annotated = nodes.join(labels, "node", "left").join(
            _match_longest_rules(nodes, rules), "node", "left"
        )
        annotated = stage(annotated.withColumn("label", F.coalesce("label", "node")))
        blocked_alias = F.min(F.when(~F.col("allows"), F.col("url"))).alias(
            "blocked_alias"
        )
        components = (
            annotated.groupBy("label")
            .agg(blocked_alias, (F.count("*") - 1).alias("n_aliases"))
            .filter("n_aliases > 0")
        )
        is_allowed = F.coalesce("allows", F.col("blocked_alias").isNull())
        verdicts = checkpoint_and_join(annotated, components, ["label"], "left").select(
            "url",
            "rule",
            F.when(is_allowed, "allow").otherwise("block").alias("verdict"),
            F.when(F.col("rule").isNull(), F.col("blocked_alias")).alias(
                "blocked_alias"
            ),
            F.coalesce("n_aliases", F.lit(0)).alias("n_aliases"),
        )
        return checkpoint_df(verdicts)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Allow or block each URL using a rules table of any size with columns ``action``, ``host`` and ``path``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest match wins,
    and allow takes precedence in a tie. URLs in the same connected component of ``links`` (``src``, ``dst``, treated
    as undirected) are aliases. A URL with no matching rule is blocked if any alias is blocked, whether or not that
    alias was crawled, and allowed otherwise. An explicitly allowed URL stays allowed, but allows do not propagate.

    Adds ``host``, ``path``, ``rule`` (host and path, or NULL), ``verdict`` (allow or block), ``blocked_alias`` (the
    URL a block was inherited from) and ``n_aliases``. A URL that is NULL or lacks ``://`` has an empty host and path
    and matches no rule. Rules without a host or action, and links with a missing endpoint, are ignored. Duplicate
    rows get the same verdict.
    """
    verdicts = _evaluate_urls(
        pages.select(text_or_empty(url_col).alias("url")), rules, links
    )
    joined = skew_aware_join(
        pack_row(pages, text_or_empty(url_col).alias("url")), verdicts, ["url"], "left"
    )
    host = extract_host(F.col("url")).alias("host")
    path = extract_path(F.col("url")).alias("path")
    return unpack_row(
        joined, host, path, "rule", "verdict", "blocked_alias", "n_aliases"
    )
