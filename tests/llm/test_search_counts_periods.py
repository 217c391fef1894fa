"""Ranked search, token counts and periodic runs against brute force over small made-up tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickmart.llm import periods, search, token_counts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id bigint, text string, item_id string, n int, runs int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, ties, nulls, empty texts, other scripts and columns with clashing names."""
    rng = random.Random(3)
    texts = [None, "", " . ", "One", "ONE one", "Ünïcode ünïcode", "日本 a-b_c d"]
    texts += [" ".join(f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(80))) for _ in range(60)]
    texts += [texts[20]] * 15 + ["w1 " * 30_000]
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def brute_ranks(docs, items, top):
    held = {k: Counter(TERM.findall(lowered(t))) for k, t in docs}
    sizes = {k: sum(c.values()) for k, c in held.items()}
    n_docs, length = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    df = Counter(t for c in held.values() for t in c)
    found = []
    for item, text in items:
        scores = Counter()
        for term in TERM.findall(lowered(text)):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
            for k, c in held.items():
                if c[term]:
                    m = 25 + 75 * sizes[k] * n_docs // length
                    scores[k] += w * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:top]
        found += [(item, i, k, -s) for i, (s, k) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_terms", [5, 50_000])
def test_ranks_match_brute_force(spark, docs, block_terms):
    rng = random.Random(4)
    items = [(i, " ".join(f"W{rng.randrange(30)}" for _ in range(12)) + " w1 w2 w3 w1") for i in range(12)]
    items += [(20, None), (21, ""), (22, "nothing-here"), (23, "ünïcode"), (24, "w7")]
    table = spark.createDataFrame(items + items[:1], "item_id int, text string")
    got = search.ranked_documents(docs, table, block_terms=block_terms, top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = brute_ranks([(r.doc_id, r.text) for r in docs.collect()], items, 7)
    assert sorted(map(tuple, got.collect())) == want


def test_ranks_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert search.ranked_documents(docs, none).collect() == []
    some = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert search.ranked_documents(docs.limit(0), some).collect() == []


def test_shared_sets_are_summed_once():
    texts = [[b"a", b"b", b"c", b"x"], [b"a", b"b", b"c", b"y"], [b"a", b"b", b"a", b"b"]]
    plan = search.share([1, 2, 3], texts)
    parts = [[t] for t in plan.vocabulary]
    for a, b in plan.sums:
        parts.append(parts[a] + parts[b])
    assert [sorted(t for node in item for t in parts[node]) for item in plan.items] == [sorted(t) for t in texts]
    assert plan.items[0][0] == plan.items[1][0] >= len(plan.vocabulary)


PIECES = ["'re", "'ll", "'s", "'", " ", "  ", "\n", "\n\n", "\t", "　", "\xa0", "the", " the", "ing", "é", "é"]
PIECES += ["😀", "日本語", "123", "<|endoftext|>", "<|endof", "|>", "!!", "----", "aaaa", "՘", "\x1c", "\x85", "ß"]


def test_every_prefix_has_its_exact_count():
    path = token_counts.default_vocabulary()
    counter, library, rng = token_counts.load_counter(path), Tokenizer.from_file(path), random.Random(5)
    for _ in range(400):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(12)))
        want = [len(library.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert counter.counts(text).tolist() == want, text


def test_counts_answer_cuts_and_budgets(spark, docs):
    library = Tokenizer.from_file(token_counts.default_vocabulary())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}

    def size(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    counted = token_counts.prefix_counts(docs).cache()
    for r in counted.collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_chars, r.n_tokens) == (len(text.encode()), len(text), size(text))
    assert all(r.tokens == size(texts[r.doc_id][:9]) for r in token_counts.tokens_within(counted, 9).collect())
    for r in token_counts.cuts_within(counted, 5).collect():
        text = texts[r.doc_id][:200]
        assert r.cut == max(i for i in range(len(text) + 1) if size(text[:i]) <= 5)


def test_long_texts_are_counted_in_parts(monkeypatch):
    counter, text = token_counts.load_counter(token_counts.default_vocabulary()), "It's a  test,\n\n that 12 parts don't change. " * 9
    whole = counter.counts(text).tolist()
    monkeypatch.setattr(token_counts, "LONG", 10)
    assert counter.counts(text).tolist() == whole


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period) and i > start:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((a, b, p) for (a, b), p in found.items())


def test_runs_match_all_periods():
    rng = random.Random(6)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words, kinds = [], rng.choice([1, 2, 3, 8])
            for _ in range(rng.randint(0, 6)):
                words += [rng.randrange(kinds) for _ in range(rng.randint(0, 9))] * rng.randint(1, 7)
            texts.append(words * rng.choice([1, 1, 1, 5]))
        begins = np.cumsum([0, *map(len, texts)])
        want = [(a + s, b + s, p) for s, t in zip(begins.tolist(), texts) for a, b, p in brute_runs(t)]
        text = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        assert find(np.array([w for t in texts for w in t], np.int64), text) == want


def find(words, text):
    return list(map(tuple, periods.find_runs(words, text).tolist()))


def test_runs_of_documents(spark):
    rows = [(1, None), (2, ""), (3, "x a b a b\ta b A b a b a b c"), (4, "no no no no no"), (5, "no " * 6 + "yes"), (5, "no " * 6 + "yes")]
    rows += [(6, "a b c d " * 50_000 + "e")]
    table = spark.createDataFrame([(*r, "runs") for r in rows], "doc_id int, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.kept_text) for r in periods.periodic_runs(table).collect()]
    assert sorted(got) == [
        (1, [], ""),
        (2, [], ""),
        (3, [], "x a b a b a b A b a b a b c"),
        (4, [], "no no no no no"),
        (5, [(0, 6, 1)], "no yes"),
        (5, [(0, 6, 1)], "no yes"),
        (6, [(0, 200_000, 4)], "a b c d e"),
    ]
    assert periods.periodic_runs(table.limit(0)).collect() == []
