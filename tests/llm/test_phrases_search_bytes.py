"""Phrase mining, lexical search and byte-pair encoding against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from attrition.llm import byte_pairs, lexical_search, phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string"


def made_up_texts() -> list[tuple]:
    """Made-up word sequences for the test, with repeated phrases, marks and odd spaces."""
    rng = random.Random(5)
    words = ["red", "Fox", "ran", "far", "É", "äb c", "x-y", "99", "new york city", "new york", "NEW\tyork", "of  the"]
    marks = [" "] * 12 + [", ", ".", "\n", "!? ", "  ", "\t", "\x0b"]
    rows = []
    for i in range(60):
        text = "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice([3, 40, 200])))
        rows.append((i, text, rng.choice(["en", "fr", None, "und"])))
    rows += [rows[3], rows[4], (100, None, "en"), (101, "", None), (102, " \n.. ", "en"), (103, "word " * 30_000, "long")]
    return rows + [(None, "red fox without a number", "en")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).withColumns({"n": F.lit("clash"), "phrase": F.lit(1), "rank": F.lit(2)})


def counted_phrases(rows: list[tuple], least: int, top: int) -> set:
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top]):
            out.add((lang, i + 1, p.decode(), -a, left, right, words_of[lang], -score))
    return out


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_match_plain_counts(docs, top):
    got = phrases.mine_phrases(docs, top=top).collect()
    assert {tuple(r) for r in got} == counted_phrases(made_up_texts(), 10, top)
    assert len(got) > 20


def test_chunks_hold_every_phrase_once(docs):
    dictionary = phrases.parse(docs).collect()
    pairs = Counter()
    for r in dictionary:
        words = r.chunk.split(" ")
        for i in range(len(words) - 2 * r.shared):
            if i + 1 < len(words):
                pairs[" ".join(words[i : i + 2])] += r.n
    plain = Counter()
    for _, text, _ in made_up_texts():
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            plain.update(map(" ".join, zip(words, words[1:], strict=False)))
    assert pairs == plain
    assert sum(r.n for r in dictionary) > len(dictionary)


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000_001
    counts = [
        spark.createDataFrame([("en", "a", big), ("en", "b", big + 5)], "lang string, phrase string, f long"),
        spark.createDataFrame([("en", "a b", big - 7)], "lang string, phrase string, f long"),
        spark.createDataFrame([], "lang string, phrase string, f long"),
    ]
    row = phrases.score_phrases(counts).first()
    assert row.score == 1_000_000 * (big - 7) ** 2 // (big * (big + 5))


def scored_documents(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text, _ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = []
    for item_id, text in items:
        query, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for i, c in terms:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t, n in query.items()
                if t in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item_id, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("item_bytes, scores_at_once", [(8 << 20, 1 << 21), (60, 16)])
def test_search_matches_scoring_every_document(spark, docs, monkeypatch, item_bytes, scores_at_once):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES_PER_BLOCK", item_bytes)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", scores_at_once)
    items = [(1, "The new York? 99 99 É"), (2, "äb"), (3, None), (4, ""), (5, "unseen"), (6, "x y x"), (7, "fox"), (8, "word word")]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    got = sorted((tuple(r) for r in lexical_search.search(docs, table, 5).collect()), key=str)
    assert got == scored_documents(made_up_texts(), items, 5)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert phrases.mine_phrases(none).count() == 0
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
    assert byte_pairs.encode_texts(none, ranks_path()).count() == 0


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_byte_pairs_match_the_public_library(docs):
    codec = byte_pairs.BytePairCodec.from_file(ranks_path())
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks_path()), ranks_path()).collect()
    expected = [(i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text, _ in made_up_texts()]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in rows), key=str) == sorted(expected, key=str)
    rng = random.Random(3)
    for letters in ("ab", "aaab ", "don't 12\n\r", "日本語한국어กขค", "  \x1c\x85 a", "<|endoftext|>"):
        for n in (1, 7, 300, 5000):
            text = "".join(rng.choices(letters, k=n))
            assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_one_long_pre_token():
    codec = byte_pairs.BytePairCodec.from_file(ranks_path())
    text = "".join(random.Random(1).choices("abcdefgh", k=300_000))
    assert codec.decode(codec.encode(text)) == text.encode()
    assert text not in codec.known


def test_rank_queue_yields_lowest_rank_then_leftmost():
    rng = random.Random(2)
    queue, entries = byte_pairs.RankQueue(70_000), [(rng.choice([3, 255, 256, 69_999]), rng.randrange(50)) for _ in range(300)]
    for rank, place in entries:
        queue.push(rank, place)
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert not queue.upper
