"""Corpus operators against plain restatements on small tables.

All texts, addresses and labels are made up for the tests; the odd rows hold
nulls, repeated rows, no text and columns whose names operators use inside.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from orderkpi.llm import (
    backoff_lm, byte_bpe, exact_dedup, language_id, licence_scan, mixing, quality_trees, simhash, url_aliases, version_sketch,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, content string, component_id long"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, 7, "x", 9) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long_text = " ".join(f"word{i % 977}" for i in range(20_000))
    return documents(spark, [(1, "One two three four", "a"), (2, "one TWO three four", "a"), (3, None, None), (3, None, None),
                             (None, "", "b"), (4, "É one", "b"), (5, "é one", "b"), (6, long_text, "b")])


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_exact_duplicates_keep_one_row_of_each_text(odd, empty):
    rows = exact_dedup.find_duplicates(odd, keep="largest").collect()
    assert len(rows) == 8 and sum(r.kept for r in rows) == 5
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {
        (1, 2, 2), (2, 2, 2), (3, 3, 3), (None, 3, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)}
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(odd).collect()) == [1, 3, 4, 5, 6]
    assert exact_dedup.find_duplicates(empty).count() == 0


def test_texts_with_one_hash_stay_apart(spark):
    texts = documents(spark, [(i, f"text {i // 2}", "a") for i in range(600)])
    rows = exact_dedup.find_duplicates(texts, hash_bytes=1).collect()
    assert sum(r.kept for r in rows) == 300 and {r.group_size for r in rows} == {2}


def test_near_duplicates_are_the_connected_fingerprints(spark, odd, empty):
    rng = random.Random(3)
    base = [f"w{rng.randrange(999)}" for _ in range(300)]
    rows = [(i, " ".join([*base[:i * 5], f"new{i}", *base[i * 5 + 1:]]), "a") for i in range(40)]
    rows += [(100 + i, " ".join(f"x{rng.randrange(99999)}" for _ in range(50)), "a") for i in range(40)]
    found = {r.doc_id: r for r in simhash.find_near_duplicates(documents(spark, rows)).collect()}
    bits = {i: simhash.fingerprint(text.encode()) for i, text, _ in rows}
    label = {i: i for i in bits}
    for _ in bits:
        label = {i: min(label[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    assert {i: r.component_id for i, r in found.items()} == label
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{b:016x}" for i, b in bits.items()}
    assert simhash.find_near_duplicates(odd).count() == 8 and simhash.find_near_duplicates(empty).count() == 0


def test_encoding_equals_a_reference_encoder_and_round_trips(odd, empty):
    ranks = byte_bpe.multilingual_ranks(os.environ["TOKENIZER_DIR"])
    reference = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, merges = random.Random(1), byte_bpe.Merges(ranks)
    parts = [*"ab'stmdrevl  \n\t\r.!1२é中\x1c\x85Ω’🙂", "'s", "'ll", " '"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)] + ["", "a" * 3000, " " * 999 + "x"]
    for text, pieces in zip(texts, byte_bpe.split(texts)):
        assert [i for piece in pieces for i in merges[piece]] == reference.encode_ordinary(text)
    encoded = byte_bpe.encode_documents(odd, ranks)
    decoded = {(r.doc_id, bytes(r.text).decode()) for r in byte_bpe.decode_documents(encoded, ranks).select("doc_id", "text").collect()}
    assert decoded == {(r.doc_id, r.text or "") for r in odd.collect()}
    assert byte_bpe.round_trip(empty, ranks).count() == 0


def test_decoding_sends_only_ids_to_python(odd):
    ranks = {bytes([value]): value for value in range(256)}
    encoded = byte_bpe.encode_documents(odd, ranks).withColumn("kept", F.expr("make_interval(doc_id)"))   # no type that Python can take
    rows = byte_bpe.decode_documents(encoded, ranks).select("doc_id", "text", F.col("kept").cast("string")).collect()
    assert {(r.doc_id, bytes(r.text).decode()) for r in rows} == {(r.doc_id, r.text or "") for r in odd.collect()}


def test_mix_meets_targets_and_repeats_itself(spark, odd, empty):
    texts = documents(spark, [(i, "w " * (1 + i % 9), "abcd"[min(3, i % 11)]) for i in range(900)] + [(9999, None, None)])
    rows = mixing.mix(texts).collect()
    assert len(rows) == 901 and all(r.taken <= 3 * r["size"] and r.taken == r["size"] * len(r.shards) for r in rows)
    for source in "abcd":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(texts.repartition(5)).collect()))
    assert mixing.mix(odd).count() == 8 and mixing.mix(empty).count() == 0


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    pages = spark.createDataFrame([
        (1, "http://a.org/x", None), (2, "https://B.net/fr/1", "<link rel='canonical' href='http://a.org/x/'>"), (3, None, None),
        (4, "https://a.org/x?utm_source=f#t", None), (5, "http://www.example.com/en/1", "<link href='http://a.org/x' rel=canonical>"),
        (6, "no address", None)], "page_id long, url string, html string")
    rules = [r for r in url_aliases.PAGE_RULES if r.host != "www.example.com"]
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_aliases.judge(pages.where("page_id < 5 OR page_id = 6"), rules).collect()}
    assert found == {1: ("a.org", None, "block"), 2: ("b.net", "net/fr/", "block"), 3: ("", None, "allow"),
                     4: ("a.org", None, "block"), 6: ("", None, "allow")}
    found = {r.page_id: r.verdict for r in url_aliases.judge(pages, url_aliases.PAGE_RULES).collect()}
    assert found == {1: "allow", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_sketches_give_back_the_exact_difference(spark):
    rng = random.Random(5)
    rows = [(i, rng.sample(range(200), k := rng.randrange(60)), rng.sample(range(200), k)) for i in range(40)] + [(99, [], [])]
    table = spark.createDataFrame(rows, "id long, a array<long>, b array<long>")
    for row in table.withColumn("apart", version_sketch.difference(F.col("a"), F.col("b"))).collect():
        assert {e.key for e in row.apart if e.n == 1} == set(row.a) - set(row.b)
        assert {e.key for e in row.apart if e.n == -1} == set(row.b) - set(row.a)


def test_texts_that_share_half_a_line_are_alike(spark):
    words, signs = [f"word{i}" for i in range(80)], [chr(0x4E00 + i) for i in range(800)]
    rows = [(" ".join(words[:40]), " ".join(words[:20] + words[40:60])), ("".join(signs[:400]), "".join(signs[:200] + signs[400:600])),
            (" ".join(words[:40]), " ".join(words[40:]))]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id long, a string, b string")
    alike = version_sketch.likeness(version_sketch.digests(F.col("a")), version_sketch.digests(F.col("b")))
    found = {r.id: r.alike for r in table.select("id", alike.alias("alike")).collect()}
    assert found[0] > 0.2 and found[1] > 0.2 and found[2] == 0


def test_model_scores_held_out_texts_above_plain_counts(spark, odd, empty):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(words[(s + i) % 50] for i in range(20)) for s in (rng.randrange(50) for _ in range(200))]
    rows = backoff_lm.score_documents(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).where("held_out").collect()
    assert rows and all(r.score > r.base_score and r.n_tokens == 21 for r in rows)
    assert backoff_lm.score_documents(odd).count() == 8 and backoff_lm.score_documents(empty).count() == 0


def test_rare_pairs_count_as_much_as_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr(backoff_lm, "SHARE", 0.02)
    rng = random.Random(6)
    texts = {i: [f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(30))] for i in range(300)}
    rows = backoff_lm.score_documents(documents(spark, [(i, " ".join(t), "a") for i, t in texts.items()])).collect()
    held = {r.doc_id for r in rows if r.held_out}
    paths = {i: ["", *t, ""] for i, t in texts.items()}
    pairs = Counter(pair for i, path in paths.items() if i not in held for pair in zip(path, path[1:]))
    words, followers = Counter(), defaultdict(set)
    for (first, second), count in pairs.items():
        words[second] += count
        followers[first].add(second)
    once, twice, tokens = *(list(words.values()).count(n) for n in (1, 2)), words.total()
    discount = min(0.95, max(0.05, once / (once + 2 * twice)))
    root = lambda word: (words[word] - discount if words[word] else discount * len(words)) / tokens

    def chance(first, second):
        if pairs[first, second]:
            return (pairs[first, second] - discount) / words[first]
        if not words[first]:
            return root(second)
        return discount * len(followers[first]) / words[first] / (1 - sum(map(root, followers[first]))) * root(second)

    assert held and len(rows) == 300
    for row in rows:
        path = paths[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(chance(*pair)) for pair in zip(path, path[1:])))
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 0.5) / (tokens + 0.5 * (len(words) + 1))) for w in path[1:]))
        assert (row.n_tokens, row.n_known) == (len(path) - 1, sum(words[w] > 0 for w in path[1:]))


def test_quality_is_learned_and_holds_for_held_out_texts(spark, odd):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["the", "house", "is", "red.", "we", "go"]) for _ in range(40))
    rows = [(i, good() if i % 3 else "BUY!! " * 40, "a") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    scored = quality_trees.score_documents(documents(spark, rows), labels).where("held_out").collect()
    assert scored and all(r.predicted == int(r.doc_id % 3 > 0) for r in scored)
    assert quality_trees.score_documents(odd, labels.limit(0)).where("score = 0.5").count() == 8


def test_licences_are_found_inside_sentences_and_over_paragraphs(spark):
    mit = """Copyright (c) 2020 A. Writer\n\nPermission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal\nin the Software without restriction, including
        without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software,
        and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright
        notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."""
    bsd = """Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following
        conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, this\n  list of conditions and
        the following disclaimer.\n\n* Redistributions in binary form must reproduce the above copyright notice,\n  this list of conditions
        and the following disclaimer in the documentation\n  and/or other materials provided with the distribution."""
    gpl = """# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as
        # published by the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n#
        # This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of
        # MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU General Public License for more details."""
    sentence = "The code in this post is released under the MIT License."
    names = """\n\n* Neither the name of the Writers nor the names of any contributors may be used to endorse or promote products\n  derived
        from this software without specific prior written permission."""
    texts = [mit, bsd, gpl, sentence, f"{gpl}\nimport os\n{sentence}", "Permission is granted to copy the software.", "İ " + sentence,
             bsd + names]
    found = {r.doc_id: {n.licence: n.sentence for n in r.notices} for r in
             licence_scan.find_licences(documents(spark, [(i, text, "a") for i, text in enumerate(texts)])).collect()}
    assert [set(found[i]) for i in range(8)] == [
        {"MIT"}, {"BSD-2-Clause"}, {"GPL-2.0"}, {"MIT"}, {"GPL-2.0", "MIT"}, set(), {"MIT"}, {"BSD-3-Clause"}]
    assert found[3]["MIT"] == found[6]["MIT"] == "released under the MIT License"


def test_licences_and_languages(spark, odd, empty):
    texts = documents(spark, [(1, "Some text.\nLicensed under the apache licence, version 2.0", "a"), (2, "Released under the MIT License.", "a"),
                              (3, None, "a"), (4, "A licence to read", "a")])
    found = {r.doc_id: r.licence for r in licence_scan.find_licences(texts).collect()}
    assert found == {1: None, 2: "MIT", 3: None, 4: None}
    english, german = "the house and the garden of that man", "das Haus und der Garten von dem Mann"
    known = documents(spark, [(i, english if i % 2 else german, "a") for i in range(40)]).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    pages = spark.createDataFrame([(1, "http://a.de/", f"<html><p>{german}</p></html>"), (2, None, f"<html lang=en>{english}"),
                                   (3, None, None)], "page_id long, url string, html string")
    langs = {r.page_id: r.lang for r in language_id.identify(pages, known).collect()}
    assert langs[1] == "de" and langs[2] == "en" and langs[3] in ("de", "en")
    assert {r.lang for r in language_id.identify(pages, empty).collect()} == {None}


def test_close_fingerprints_are_linked_without_gathering_lists(spark):
    edges = simhash._within_two_bits(spark.createDataFrame([(0,), (3,), (-1,)], "bits long"))
    assert {tuple(r) for r in edges.collect()} == {(0, 3)}
    assert "collect_list" not in edges._jdf.queryExecution().toString()
