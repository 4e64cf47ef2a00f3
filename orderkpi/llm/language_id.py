"""The language of web pages from several kinds of evidence.

The text's likelihood comes from byte triples, learned from a bounded sample
of documents whose language is known. The language that the markup declares,
the suffix of the address and the host's other pages count as further
evidence. How much each of them tells is measured over all pages by grouped
counts; a host with few pages leans on its domain, and that on all pages.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderkpi.llm.texts import byte_values
from orderkpi.llm.url_aliases import host_of
from orderkpi.session import checkpoint_dir

#: Documents of each language that byte triples are learned from, at most.
SAMPLE_ROWS = 1000
#: Slots that byte triples are hashed to.
SLOTS = 1 << 16
#: Triples that a long text counts as, since neighbours aren't independent.
TRIPLES = 50
#: Pages that the next wider group counts as in a host's or domain's share.
PRIOR_PAGES = 5.0
#: Language declared in the markup, without region.
DECLARED = r"""(?is)<html\b[^<>]*\blang\s*=\s*["']?([a-z]{2,3})"""

#: Where a comment, script or style begins, and how each of them ends.
_HIDDEN = re.compile(rb"(?i)<(?:!--|(script|style)\b)")
_ENDS = {b"": re.compile(rb"-->"), b"script": re.compile(rb"(?i)</script\s*>"), b"style": re.compile(rb"(?i)</style\s*>")}
_ENTITY = re.compile(rb"&[#\w]+;")


def visible_text(html: bytes) -> bytes:
    """A page's text without scripts, styles, comments, tags and entities.
    What isn't closed stays text. The page is read once, whatever it holds."""
    kept, at, unclosed = [], 0, set()
    while (start := html.find(b"<", at)) >= 0:
        end, hidden = None, _HIDDEN.match(html, start)
        if hidden and (kind := (hidden[1] or b"").lower()) not in unclosed:
            end = _ENDS[kind].search(html, hidden.end())
            if not end:
                unclosed.add(kind)
        stop = end.end() if end else html.find(b">", start) + 1
        if not stop:
            break
        kept.append(html[at:start])
        at = stop
    return b" ".join(_ENTITY.sub(b" ", b" ".join([*kept, html[at:]])).split())


def _slots(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text.lower(), np.uint8).astype(np.int64)
    return (codes[:-2] * 40503 + codes[1:-1] * 2531 + codes[2:] * 89) % SLOTS


def learn(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each slot in each of them."""
    known = documents.where("doc_id IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang").distinct()
    # A draw by hash leaves about twice the rows wanted of a language; the window then takes exactly those.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    drawn = (known.join(known.groupBy("lang").count(), "lang").withColumn("draw", draw)
             .where(F.col("draw") * F.col("count").cast("double") < 2.0 * SAMPLE_ROWS * 2.0**63))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    chosen = drawn.withColumn("place", place).where(F.col("place") <= SAMPLE_ROWS).select("doc_id", "lang")
    sample = (documents.select("doc_id", "lang", F.col("text").cast("binary")).join(F.broadcast(chosen), ["doc_id", "lang"])
              .select("text", "lang"))

    @F.arrow_udf("array<int>")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(_slots(t)).astype(np.int32) for t in byte_values(texts)], pa.list_(pa.int32()))

    slots = (sample.select("lang", F.explode(counted("text")).alias("slot")).groupBy("lang", "slot").count().toArrow())
    names, counts = np.array(slots["lang"].to_pylist(), object), slots["count"].to_numpy()
    languages = sorted(set(names))
    table = np.full((len(languages), SLOTS), 0.5)
    for i, name in enumerate(languages):
        own = names == name
        table[i, slots["slot"].to_numpy()[own]] += counts[own]
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``lang`` with its ``probability``, and the
    evidence ``text_lang``, ``declared_lang`` and ``host``.

    Missing text, markup or address adds no evidence; a page without any gets
    the most frequent language. Without documents to learn from ``lang`` is null.
    """
    checkpoint_dir(pages.sparkSession)
    languages, table = learn(documents)
    if not languages:
        return pages.select("page_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared_lang", "string"), ("host", "string"))])
    shared = pages.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("array<double>")
    def likelihoods(htmls: pa.Array) -> pa.Array:
        rows = []
        for html in byte_values(htmls):
            slots, counts = np.unique(_slots(visible_text(html)), return_counts=True)
            weight = min(1.0, TRIPLES / max(1, counts.sum()))
            rows.append(shared.value[:, slots] @ counts * weight)
        return pa.array(rows, pa.list_(pa.float64()))

    host = host_of(F.col("url"))
    known = (pages.select("page_id", host.alias("host"), F.nullif(F.lower(F.regexp_extract("html", DECLARED, 1)), F.lit("")).alias("declared_lang"),
                          likelihoods(F.col("html").cast("binary")).alias("text"))
             .withColumn("best", _largest(F.col("text"))).checkpoint())
    priors = _host_priors(known, len(languages))
    declared = _declared(known, languages)
    told = F.coalesce(*[F.when(F.col("declared_lang") == name, F.array(*map(F.lit, row))) for name, row in declared.items()],
                      F.array_repeat(F.lit(0.0), len(languages)))
    score = F.zip_with(F.zip_with("text", "prior", lambda a, b: a + b), told, lambda a, b: a + b)
    names = F.array(*map(F.lit, languages))
    weights = F.transform("score", lambda s: F.exp(s - F.array_max("score")))
    return (known.join(priors, "host").withColumn("score", score)
            .select("page_id", names[_largest(F.col("score"))].alias("lang"),
                    (1 / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)).alias("probability"),
                    names[F.col("best")].alias("text_lang"), "declared_lang", "host"))


def _largest(values: Column) -> Column:
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _shares(pages: DataFrame, key: list[str], size: int) -> DataFrame:
    """How many pages of each group look like each language by their text."""
    counts = F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(size)])
    return pages.groupBy(*key).agg(counts.alias("counts"))


def _host_priors(known: DataFrame, size: int) -> DataFrame:
    """``host`` and ``prior``: the log-share of each language among its pages,
    smoothed by its domain and that by all pages, and what its suffix tells."""
    smooth = lambda counts, wider: F.zip_with(counts, wider, lambda n, p: (n + PRIOR_PAGES * p) / (_sum(counts) + PRIOR_PAGES))
    hosts = _shares(known, ["host"], size).withColumns({
        "domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})
    add_up = lambda key: hosts.groupBy(key).agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(size)]).alias(f"{key}_counts"))
    whole = [n + 1.0 for n in _shares(known, [], size).first()[0]]
    overall = F.array(*[F.lit(n / sum(whole)) for n in whole])
    return (hosts.join(add_up("domain"), "domain").join(add_up("suffix"), "suffix")
            .withColumn("own", smooth(F.col("counts"), smooth(F.col("domain_counts"), overall)))
            .withColumn("told", F.zip_with(smooth(F.col("suffix_counts"), overall), overall, lambda p, q: p / q))
            .select("host", F.zip_with("own", "told", lambda p, q: F.log(p) + F.log(q)).alias("prior")))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _declared(known: DataFrame, languages: list[str]) -> dict[str, list[float]]:
    """For each declared language, how likely pages of each language are to
    declare it; declarations of other languages tell nothing."""
    pages = known.where(F.col("declared_lang").isin(languages))
    rows = {row["declared_lang"]: row["counts"] for row in _shares(pages, ["declared_lang"], len(languages)).collect()}
    sums = [sum(row[i] for row in rows.values()) + len(languages) for i in range(len(languages))]
    return {name: [float(np.log((row[i] + 1) / sums[i])) for i in range(len(languages))] for name, row in rows.items()}


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all pages, learned from the documents' texts."""
    return identify(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("pages", "documents")))
