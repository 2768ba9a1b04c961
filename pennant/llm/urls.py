"""URL allow and block verdicts that hold for every address of the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.graph import components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def plain_form(url: Column) -> Column:
    """The address that a site's usual redirects lead to: https, without `www.` or `m.`, fragment,
    tracking parameters and a closing slash."""
    bare = F.regexp_replace(url, r"(?s)#.*$", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])utm_[^&]*(&|$)", "")
    query = F.regexp_replace(F.regexp_extract(bare, r"(?s)(\?.*)$", 1), r"[?&]+$", "")
    return F.concat(F.lit("https://"), F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), "/+$", ""), query)


def resolve(target: Column, url: Column) -> Column:
    """The address that a link on the page `url` leads to; NULL if it has none."""
    scheme, given = F.regexp_extract(url, r"(?s)^(.*?)://", 1), F.trim(target)
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(url), r"(?s)^/(.*/)", 1))
    below = F.when(given.startswith("/"), given).when(given.startswith("?"), F.concat(path(url), given)).otherwise(F.concat(folder, given))
    route, rest = F.regexp_extract(below, r"(?s)^[^?#]*", 0), F.regexp_extract(below, r"(?s)[?#].*$", 0)

    def walk(steps: Column, step: Column) -> Column:
        return F.when(step == "..", F.slice(steps, 1, F.greatest(F.size(steps) - 1, F.lit(1)))).when(step == ".", steps).otherwise(F.concat(steps, F.array(step)))

    steps = F.aggregate(F.split(route, "/"), F.array().cast("array<string>"), walk)
    walked = F.concat(F.array_join(steps, "/"), F.when(route.rlike(r"/\.\.?$"), "/").otherwise(""))
    return (
        F.when(given == "", None)
        .when(given.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), given)
        .when(given.startswith("//"), F.concat(scheme, F.lit(":"), given))
        .otherwise(F.concat(origin, walked, rest))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(url, target) pairs of addresses of one page: where a page's canonical link or refresh
    redirect leads, and each address's plain form. Relative targets are resolved; missing ones give no
    pair."""
    url, html = F.col(url_col), F.col(html_col)
    canonical = F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(
        resolve(F.regexp_extract(canonical, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1), url),
        resolve(F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1), url),
        plain_form(url),
    )
    return pages.select(url.alias("url"), F.explode(targets).alias("target")).where(F.col("url").contains("://") & F.col("target").contains("://")).distinct()


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of the longest rule that fits each distinct url, if any.

    `rules` has `verdict` (allow or block), `host` and `path`. A rule fits its host and all
    subdomains if the url's path starts with the rule's; of equally long rules, allow wins.
    """
    labels = F.split("url_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    spread = urls.select("url", host(F.col("url")).alias("url_host"), path(F.col("url")).alias("url_path")).select("url", "url_path", F.explode(suffixes).alias("host"))
    fitting = spread.join(rules.select("host", F.col("path").alias("rule_path"), "verdict"), "host").where(F.col("url_path").startswith(F.col("rule_path")))
    rule = F.concat("host", "rule_path")
    best = fitting.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allowed"), rule.alias("rule"))).alias("best"))
    return best.select("url", "best.rule", F.when(F.col("best.allowed"), "allow").otherwise("block").alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every page's url.

    The url's own rule decides. Without one, the addresses tied to it by `links` (url, target),
    directly or through others, decide: if any of them is explicitly allowed it is allowed, else if
    any is blocked it is blocked. Urls without any such address are allowed.

    Returns one row per input row: `page_id`, `url`, `host`, `path`, `rule` and `verdict`. NULL urls
    and those without `://` have an empty host and path and are allowed.
    """
    url, target = links.columns
    known = pages.select(F.col(url_col).alias("url")).union(links.select(url)).union(links.select(target)).where(F.col("url").isNotNull()).distinct()
    ruled = match_rules(known, rules)
    groups = components(links)
    spread = groups.join(ruled, groups["node"] == ruled["url"]).groupBy("root").agg(F.max((F.col("verdict") == "allow").cast("int")).alias("allowed"))
    shared = groups.join(spread, "root").select(F.col("node").alias("url"), "allowed")
    decided = shared.join(ruled, "url", "full").select("url", "rule", F.coalesce("verdict", F.when(F.col("allowed") == 1, "allow").otherwise("block")).alias("verdict"))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    return rows.join(decided, "url", "left").select(
        "page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )
