"""Corpus operators against brute force, on small rows that include odd ones.  All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tickvault.llm import lm_scoring
from tickvault.llm.decontamination import find_contamination
from tickvault.llm.exact_dedup import build_directory, find_copies
from tickvault.llm.jaccard_join import group_near_duplicates
from tickvault.llm.lm_scoring import score_texts
from tickvault.llm.substring_dedup import COVER, PERIOD, find_repeats, keep_words

SCHEMA = "doc_id long, text string, lang string, id long, key string, slot int"
WORD = re.compile("[^\x20\x09-\x0D]+")
ALNUM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def corpus(seed=3, n=60):
    """Random texts with copies, near copies, shared passages, nulls, empty and one-word texts, and one very long text."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 11))) for _ in range(400)]
    text = lambda k: " ".join(rng.choices(vocabulary, k=k))
    passage = text(70)
    texts = [None, "", " \n ", "One", "one", "Two words", None, text(30_000)]
    for _ in range(n):
        words = text(rng.randint(5, 160)).split()
        texts.append(" ".join(words))
        if rng.random() < 0.4:
            texts.append(texts[-1])
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words).upper() if rng.random() < 0.3 else " ".join(words))
        if rng.random() < 0.3:
            texts.append(text(20) + " " + passage[rng.randrange(60) :] + " " + text(9))
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def texts():
    return dict(corpus())


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The columns beside id and text have names that operators use inside."""
    return spark.createDataFrame([(k, t, None, 7, "x", None) for k, t in texts.items()], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(spark, docs, texts, nothing):
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[t or ""].append(k)
    got = {r.id: r for r in find_copies(spark, docs, capacity=10).collect()}
    assert len(got) == len(texts)
    for t, ids in groups.items():
        for k in ids:
            r = got[k]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), k == max(ids))
            assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert find_copies(spark, nothing).count() == 0


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id) AS key")
    directory, depth = build_directory(keys, capacity=100)
    slots = keys.selectExpr(f"shiftrightunsigned(key, {64 - depth}) AS slot").join(directory, "slot")
    sizes = [r["count"] for r in slots.groupBy("bucket").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 100 and len(sizes) < 2**depth


def test_near_duplicates(spark, docs, texts, nothing):
    for size, percent in ((3, 90), (5, 80), (2, 40)):
        sets = {}
        for k, t in texts.items():
            w = WORD.findall(lower(t))
            sets[k] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        parent = {k: k for k in sets}

        def root(k):
            while parent[k] != k:
                k = parent[k]
            return k

        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b]) if a < b else 0
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((root(a), root(b)))
                    parent[y] = x
        got = group_near_duplicates(spark, docs, shingle_words=size, percent=percent).collect()
        assert {r.id: (r.n_shingles, r.component) for r in got} == {k: (len(s), root(k)) for k, s in sets.items()}
    assert group_near_duplicates(spark, nothing).count() == 0


def test_difference_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(spark, docs, texts, nothing):
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    first = {}
    for k, w in words.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), k)
    expected = {}
    for k, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < k for j in range(i, i + 50)}
        if gone:
            expected[k] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.id: (r.n_words, r.n_removed, r.kept_text) for r in keep_words(find_repeats(spark, docs)).collect()}
    assert {k: v for k, v in got.items() if v[1]} == expected and len(expected) > 5
    assert find_repeats(spark, nothing).count() == 0


def test_contamination(spark, docs, texts, nothing):
    long_text = WORD.findall(next(t for t in texts.values() if t and len(t) > 10_000))
    some = [t for t in texts.values() if t and len(ALNUM.findall(lower(t))) > 40][:6]
    items = [(1, some[0]), (2, " ".join(WORD.findall(some[1])[5:30])), (3, "Two, words!"), (4, None), (5, "..."),
             (6, "-".join(long_text[100:120]).upper()), (7, some[0]), (8, "never seen anywhere")]
    windows = defaultdict(set)
    for k, t in items:
        w = ALNUM.findall(lower(t))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(k)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 300):
        got = {r.id: r for r in find_contamination(spark, docs, benchmark, block_bytes=block_bytes).collect()}
        for k, t in texts.items():
            w, hit, found = ALNUM.findall(lower(t)), set(), set()
            for size in {len(x) for x in windows}:
                for i in range(len(w) - size + 1):
                    if owners := windows.get(tuple(w[i : i + size])):
                        found |= owners
                        hit.update(range(i, i + size))
            assert (got[k].n_words, got[k].n_hit, {m.item_id for m in got[k].matches}) == (len(w), len(hit), found)
    whole = next(k for k, t in texts.items() if t == some[0])
    assert max(m.n_words for m in got[whole].matches) == len(ALNUM.findall(some[0]))
    assert find_contamination(spark, nothing, benchmark).count() == 0
    assert find_contamination(spark, docs, nothing, item_col="doc_id").where("n_hit > 0").count() == 0


def test_language_model(spark, docs, texts, nothing):
    tokens = {k: [*WORD.findall(lower(t)), None] for k, t in texts.items()}
    training = docs.where("doc_id % 3 > 0")
    counts = Counter(w for k, ws in tokens.items() if k % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    got = {r.id: r for r in score_texts(spark, docs, training).collect()}
    for k, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[k].base_score == pytest.approx(base) and math.isfinite(got[k].score) and got[k].score < 0
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    assert score_texts(spark, nothing, nothing).count() == 0
    assert score_texts(spark, docs, nothing).where("n_known > 0").count() == 0


def test_language_model_holds_every_pair(spark, docs, texts, monkeypatch):
    tokens = {k: [*WORD.findall(lower(t)), None] for k, t in texts.items()}
    n = Counter(w for ws in tokens.values() for w in ws)
    pairs = Counter(p for ws in tokens.values() for p in zip(ws, ws[1:]))
    held = {p: 1.3 ** math.floor(math.log(c) / math.log(1.3) + 1e-9) for p, c in pairs.items()}
    after = Counter()
    for (a, _), c in held.items():
        after[a] += c
    p = {w: (c + 0.1) / (sum(n.values()) + 0.1 * (len(n) + 1)) for w, c in n.items()}
    expected = {
        k: math.log10(p[ws[0]]) + sum(math.log10((held[a, b] + 100 * p[b]) / (after[a] + 100)) for a, b in zip(ws, ws[1:]))
        for k, ws in tokens.items()
    }
    whole = {r.id: r.score for r in score_texts(spark, docs, docs).collect()}
    assert whole == pytest.approx(expected, rel=0.005)
    monkeypatch.setattr(lm_scoring, "BYTES_PER_GROUP", 60_000)
    monkeypatch.setattr(lm_scoring, "WORD_SHARE", 0.002)  # most words are scored by the join
    parts = {r.id: r.score for r in score_texts(spark, docs, docs, block_bytes=1).collect()}
    assert parts == pytest.approx(expected, rel=0.005)


def test_rare_pairs_count_in_a_large_corpus(spark):
    rows = [(k, "so it goes " * 20_000) for k in range(20)] + [(20, "old ferry")]
    asked = spark.createDataFrame([(1, "old ferry"), (2, "ferry old")], "doc_id long, text string")
    got = {r.id: r for r in score_texts(spark, asked, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].score > got[2].score + 1
