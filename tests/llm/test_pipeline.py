"""The corpus pipeline as a whole, and odd input that once cost rows or time.
All texts and pages are made up for the tests."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

import corpus_pipeline
from orderkpi.llm import language_id, licence_scan, mixing, simhash, url_aliases


def test_each_component_keeps_exactly_one_row(spark):
    rng = random.Random(1)
    text = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(60))
    same, other, first, second = text(), text(), text(), text()
    rows = [(2, same, 1), (5, same, 1), (5, other, 1), (None, first, 1), (None, second, 1), (None, second, 1), (8, first + " more", 1),
            (9, None, 1), (9, None, 1), (7, "", 1), (3, other, 1), (3, other, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, values long")
    kept = sorted(((r.doc_id, r.text, r["values"]) for r in simhash.keep_one_of_each(docs).collect()), key=str)
    assert len(kept) == 5 and {(i, t) for i, t, _ in kept} == {(2, same), (3, other), (8, first + " more"), (None, second), (7, "")}
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_pipeline_gives_back_the_texts_of_kept_documents(spark, tmp_path):
    rng = random.Random(3)
    words = ["the", "house", "is", "red.", "we", "go", "home", "and", "then", "sleep.", "It", "was"]
    good = [" ".join(rng.choice(words) + rng.choice(["", "", str(rng.randrange(9))]) for _ in range(60)) for _ in range(120)]
    texts = [text if i % 3 else "BUY!! $$$ " * 40 for i, text in enumerate(good)] + good[1:40:3] + [good[1].upper()]
    docs = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 3 > 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    known = {i: text for i, text, *_ in docs}
    assert out and all(r.text == known[r.doc_id] and len(r.tokens) == len(r.offsets) for r in out)
    assert not any("BUY" in r.text for r in out)
    assert len({r.text.lower() for r in out}) == len({r.doc_id for r in out}) >= 60


def test_mix_leaves_columns_with_its_own_names_alone(spark):
    rows = [(i, "w " * (i % 7 + 1), "ab"[i % 2], i, i, i) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, order long, passes long, shard long")
    mixed = mixing.mix(docs)
    assert all(r.order == r.passes == r.shard == r.doc_id for r in mixed.collect())
    written = mixing.write_order(mixed, docs.columns).collect()
    assert len(written) == sum(map(len, (r.shards for r in mixed.collect()))) and all(r.order == r.doc_id for r in written)


def test_unclosed_markup_and_repeated_notices_take_linear_time():
    assert language_id.visible_text(b"a<b x=1>b<script>x<y</script >c<!-- > -->d&amp;e < f <i>g<style>h") == b"a b c d e g h"
    start = time.process_time()
    for page in (b"<" * 1_000_000, b"<!-- " * 200_000, b"<script> " * 100_000, b"<a " * 300_000):
        language_id.visible_text(page)
    scanner = licence_scan.Scanner(licence_scan.TEMPLATES)
    assert set(scanner.scan("Released under the MIT License. " * 8_000)) == {"MIT"}
    assert time.process_time() - start < 30


def test_any_number_of_languages_is_told_apart(spark):
    rng = random.Random(9)
    letters = [chr(0x4E00 + i) for i in range(4000)]
    lines = [" ".join("".join(rng.choices(letters[40 * n:40 * n + 40], k=4)) for _ in range(30)) for n in range(90)]
    docs = spark.createDataFrame([(i, line, f"l{i}") for i, line in enumerate(lines)], "doc_id long, text string, lang string")
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"))
    assert {r.page_id: r.lang for r in language_id.identify(pages, docs).collect()} == {i: f"l{i}" for i in range(90)}


def test_links_are_followed_from_their_page(spark):
    base = "http://a.net/shop/en/page?x=1"
    links = {"/fr/1": "http://a.net/fr/1", "../fr/1": "http://a.net/shop/fr/1", "./b": "http://a.net/shop/en/b", "//b.net/fr/": "http://b.net/fr/",
             "../../../../c": "http://a.net/c", "?y=2": "http://a.net/shop/en/page?y=2", "#top": "", "": "", "mailto:x@y": "", "https://c.org/z": "https://c.org/z"}
    table = spark.createDataFrame([(link, base) for link in links] + [("/fr/1", "")], "link string, page string")
    found = table.select("link", "page", url_aliases._resolved(F.col("link"), F.col("page")).alias("to")).collect()
    assert {r.link: r.to for r in found if r.page} == links and [r.to for r in found if not r.page] == [""]
    pages = spark.createDataFrame([(1, "http://www.a.net/1", "<meta http-equiv=refresh content='0; url=\"/fr/1\"'>"),
                                   (2, "http://www.a.net/2", "<link rel=canonical href='/ok'>")], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_aliases.judge(pages, url_aliases.PAGE_RULES).collect()} == {1: "block", 2: "allow"}
