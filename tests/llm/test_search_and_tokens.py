"""Token files, lexical search and repeated passages against plain restatements.

All texts are made up for the tests; the odd rows hold nulls, repeated rows, no
text, a very long text and columns whose names operators use inside.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderkpi.llm import lexical_search, token_files, word_runs

SCHEMA = "doc_id long, text string, start long, score long, runs string, file string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, 7, 7, "x", "y") for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(4)
    long_text = " ".join(rng.choice(["the", "of", "Ähre", "x1", f"w{i}"]) for i in range(60_000))
    return documents(spark, [(5, "One two,\n\n  three  <|endoftext|>"), (2, "one TWO three three"), (2, "one TWO three three"), (2, "other"),
                             (3, None), (None, "one"), (4, ""), (1, long_text), (9, " \t\x1c. "), (8, "É one é")])


def test_token_files_give_back_the_tokenizer_s_ids_in_order(spark, odd, tmp_path):
    definition = token_files.english_tokenizer(os.environ["TOKENIZER_DIR"])
    reference = Tokenizer.from_str(definition)
    reference.encode_special_tokens = True
    token_files.write_token_files(odd, str(tmp_path / "ids"), definition)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids"), token_files.id_bits(definition)).collect(), key=lambda r: r.start)
    given = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd.collect())
    assert [r.doc_id or 0 for r in rows] == [i for _, i, _ in given]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    assert [r.start for r in rows] == [sum(map(len, ids[:n])) for n in range(len(ids))]
    assert sorted(ids) == sorted(reference.encode(text, add_special_tokens=False).ids + [0] for _, _, text in given)
    token_files.write_token_files(documents(spark, []), str(tmp_path / "none"), definition)
    assert token_files.read_token_files(spark, str(tmp_path / "none"), 16).count() == 0


def test_pieces_are_encoded_as_in_their_text():
    encoder = token_files.Encoder(token_files.english_tokenizer(os.environ["TOKENIZER_DIR"]))
    rng, signs = random.Random(1), [*"ab'st  \n\t\r.!1२é中\x1c\x85Ω🙂\xa0　", "'s", "'ll", " '", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(5000)] + ["", "a" * 3000, " " * 99 + "x"]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_are_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype(np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == math.ceil(1000 * bits / 8)
    at = 333 * bits
    assert token_files.unpack(data[at // 8:], at % 8, 500, bits).tolist() == ids[333:833].tolist()


def ranked_plainly(rows, queries, best):
    """Every document scored for every query."""
    to_lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(to_lower))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    found, wanted = [], {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    for item, own in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in own}
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own & c.keys())
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        found += [(item, rank, None if missing else doc_id, -score)
                  for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


def test_search_ranks_like_scoring_everything(spark, odd, monkeypatch):
    rng = random.Random(7)
    texts = [(i, " ".join(rng.choice("abcdefgh") + str(int(rng.expovariate(0.2))) for _ in range(rng.randrange(80)))) for i in range(400)]
    queries = [(i, " ".join(rng.sample(texts, 1)[0][1].split()[:9])) for i in range(20)] + [(3, "a1 A1 zzz"), (None, "b2"), (77, None), (78, "?")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)   # several blocks of queries
    found = lexical_search.search(documents(spark, texts), asked, 5)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_plainly(texts, queries, 5)
    given = [(r.doc_id, r.text) for r in odd.collect()]
    asked = spark.createDataFrame([(1, "one three"), (2, "é the")], "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(odd, asked).collect()), key=str) == ranked_plainly(given, [(1, "one three"), (2, "é the")], 10)
    assert lexical_search.search(documents(spark, []), asked).count() == 0
    assert lexical_search.search(odd, asked.limit(0)).count() == 0


def runs_plainly(words, shortest, rounds):
    """All maximal stretches, period by period; of equal ones the shortest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(shortest, rounds * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_are_all_repeated_passages():
    rng = random.Random(2)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(50))]
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 6)
        words[at:at] = (words[at:at + period] or [0]) * rng.randrange(8)
        for shortest, rounds in ((6, 4), (2, 2)):
            found = word_runs.find_runs(np.array(words, np.int64), shortest, rounds)
            assert [tuple(run) for run in found.tolist()] == runs_plainly(words, shortest, rounds)


def test_repeats_are_collapsed_to_one_round(spark, odd):
    rows = [(1, "go go go go go go stop"), (2, "so a b c a b\nc a b c a  b c a end end end end end end end"), (3, "Go go Go go go"), (4, None)]
    found = {r.doc_id: r for r in word_runs.repeated_passages(documents(spark, rows)).collect()}
    assert {i: [tuple(run) for run in r.runs] for i, r in found.items()} == {1: [(0, 6, 1)], 2: [(1, 13, 3), (14, 7, 1)], 3: [], 4: []}
    assert {i: bytes(r.collapsed).decode() for i, r in found.items()} == {1: "go stop", 2: "so a b c end", 3: "Go go Go go go", 4: ""}
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in word_runs.run_summary(documents(spark, rows)).collect()}
    assert best == {1: (1, 0, 6, 1, 6000), 2: (2, 14, 7, 1, 7000), 3: (0, None, None, None, None), 4: (0, None, None, None, None)}
    assert word_runs.run_summary(odd).count() == 10 and word_runs.run_summary(documents(spark, [])).count() == 0


def test_a_text_of_one_word_takes_no_longer_than_its_length():
    found = word_runs.find_runs(np.zeros(300_000, np.int64), 6, 4)
    assert found.tolist() == [[0, 300_000, 1]] and zlib.crc32(found.tobytes())
