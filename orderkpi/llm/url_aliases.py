"""Allow and block rules for web addresses and their aliases.

A rule names a host with all its subdomains and the start of a path; the
longest rule that fits decides. Pages without a rule follow their aliases:
pages are joined through the links that name another address for the same
content (``rel=canonical``, ``http-equiv=refresh`` and a given table of
redirects) and through the forms under which sites serve one page, such as
``http`` and ``https`` or a trailing slash. Blocks spread over each connected
group; a page or alias with an explicit allow rule is never blocked that way.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkpi.llm.components import connected_components
from orderkpi.session import checkpoint_dir


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Rules of the page table.
PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Address of a canonical link or of a refresh in the head of a page.
CANONICAL = r"""(?is)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null and for other texts."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits
    (host and path, or null), ``verdict`` and whether it is ``inherited``.

    ``redirects`` may add pairs of addresses ``from_url`` and ``to_url``. Rows
    that repeat an id or an address are judged one by one. A page with neither
    a rule nor a blocked alias is allowed, also one without an address.
    """
    checkpoint_dir(pages.sparkSession)
    known = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "url", "html")
    fitting = _longest(F.col("host"), F.col("path"), rules)
    judged = (known.select("page_id", "host", "path", fitting.alias("fit"), _address("url").alias("address"),
                           *[F.regexp_extract("html", pattern, 1).alias(name)
                             for name, pattern in (("canonical", CANONICAL), ("refresh", REFRESH))])
              .select("page_id", "host", "path", "fit.rule", "fit.verdict", "address", "canonical", "refresh").checkpoint())
    targets = F.array(*[_resolved(F.col(name), F.col("address")) for name in ("canonical", "refresh")])
    links = judged.select(F.col("address").alias("a"), F.explode(targets).alias("b"))
    if redirects is not None:
        links = links.unionAll(redirects.select(_address("from_url"), "to_url"))
    links = links.select("a", _address("b").alias("b")).where("a <> '' AND b <> ''")
    forms = judged.where("address <> ''").select("address").unionAll(links.select("b")).distinct()
    groups = connected_components(links.unionAll(forms.select(F.col("address").alias("a"), _usual_form("address").alias("b"))))
    ruled = _longest(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    decided = groups.groupBy("component").agg(F.min(ruled).alias("alias_verdict"))
    grouped = judged.join(groups.withColumnRenamed("node", "address"), "address", "left")
    return (grouped.join(decided, "component", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
                    (F.col("verdict").isNull() & F.col("alias_verdict").isNotNull()).alias("inherited")))


def _longest(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits an address; of equally long ones, an allow."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict))
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(ranked):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def _address(url: str) -> Column:
    """An address without its fragment; empty where there is no host."""
    url = F.coalesce(F.col(url), F.lit(""))
    return F.when(host_of(url) != "", F.regexp_replace(url, r"(?s)#.*$", "")).otherwise("")


def _resolved(link: Column, page: Column) -> Column:
    """The full address that a link on a page leads to; empty for links to the
    page itself or to something that isn't a page."""
    site, folder = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(path_of(page), r"(?s)^.*/", 0)
    steps = F.split(F.concat(F.when(folder == "", "/").otherwise(folder), link), "/")
    path = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done)
        .otherwise(F.concat(done, F.array(step)))))
    return (F.when(link.contains("://"), link).when((site == "") | link.rlike(r"^($|#|[a-zA-Z][a-zA-Z0-9+.-]*:)"), "")
            .when(link.startswith("//"), F.concat(F.regexp_extract(site, r"^(.*?:)//", 1), link))
            .when(link.startswith("/"), F.concat(site, link)).when(link.startswith("?"), F.concat(site, path_of(page), link))
            .otherwise(F.concat(site, F.array_join(path, "/"))))


def _usual_form(address: str) -> Column:
    """The form that sites redirect to: no scheme, port or tracking parameters
    and no ``/`` or ``.html`` at the end of the path."""
    address = F.col(address)
    query = F.regexp_extract(address, r"(?s)\?(.*)$", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda part: ~part.rlike("^(utm_|ref=)") & (part != ""))), "&")
    return F.concat(F.lit("//"), F.regexp_replace(host_of(address), r":(80|443)$", ""),
                    F.regexp_replace(path_of(address), r"(/|/?(index)?\.html?)$", ""), F.lit("?"), kept)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES)
