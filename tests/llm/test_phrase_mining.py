"""Phrase mining against plain counting, on small rows that include odd ones.  All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tickvault.llm.phrase_mining import add_up, count_words, mine_phrases, pack, permute, unpack


def plain_phrases(rows, least, top):
    """rows: (lang, text)."""
    counts = {}
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            f.update(tuple(found[k : k + w]) for w in range(1, 6) for k in range(len(found) - w + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for w in range(2, len(p)):
                for k in range(len(p) - w + 1):
                    inside[p[k : k + w]] = max(inside[p[k : k + w]], a)
        scored = []
        for p, a in candidates.items():
            if inside[p] < a:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdeé", k=rng.choice([1, 2, 9, 17]))) for _ in range(40)]
    fixed = [" ".join(rng.choices(names, k=k)) for k in (3, 4, 5, 7)]
    text = lambda: "".join(rng.choice([*names, *fixed, "The"]) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "?", "\r\n"]) for _ in range(rng.randint(1, 300)))
    rows = [(rng.choice(["en", "de", None, "und"]), text()) for _ in range(120)]
    return rows + [("en", None), (None, ""), ("fr", " .!\n"), ("en", "x"), ("en", "x " * 3000)] + [rows[3]] * 20


@pytest.mark.parametrize("least, top, bits", [(7, 25, 27), (3, 5000, 4)])
def test_phrases_equal_plain_counting(spark, rows, least, top, bits):
    """A bitmap of 16 bits lets nearly everything through and changes nothing."""
    docs = spark.createDataFrame([(t, lang, 1, 2) for lang, t in rows], "text string, lang string, n int, id int").repartition(5)
    got = [tuple(r) for r in mine_phrases(spark, docs, least=least, top=top, bits=bits).collect()]
    want = plain_phrases(rows, least, top)
    assert len(want) > 50 and sorted(got) == sorted(want)


def test_no_texts_give_no_phrases(spark, rows):
    docs = spark.createDataFrame(rows[:1], "lang string, text string")
    assert mine_phrases(spark, docs.limit(0)).count() == 0
    assert mine_phrases(spark, docs, least=10**6).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_filters_lose_nothing(width):
    rng = np.random.default_rng(1)
    phrases = rng.integers(0, 1 << 64, (500, width), np.uint64)[rng.integers(0, 500, 4000)]
    assert (permute(permute(phrases)) == phrases).all()
    keys, n = add_up(permute(phrases), np.ones(4000, np.int64))
    parts = [unpack(*run, width, 11) for run in pack(keys, n, 11)]
    back = permute(np.concatenate([k for k, _ in parts]))
    assert Counter(map(tuple, phrases.tolist())) == dict(zip(map(tuple, back.tolist()), np.concatenate([n for _, n in parts]).tolist()))


def test_phrases_that_share_a_hash_stay_apart():
    keys = np.array([[7, 1], [7, 2], [7, 1], [3, 9]], np.uint64)
    found, n = add_up(keys, np.ones(4, np.int64))
    assert dict(zip(map(tuple, found.tolist()), n.tolist())) == {(3, 9): 1, (7, 1): 2, (7, 2): 1}


def test_word_counts(spark, rows):
    docs = spark.createDataFrame([(lang or "und", t or "") for lang, t in rows], "lang string, text string")
    counted, _ = count_words(spark, docs, 1)
    want = Counter((lang or "und", w) for lang, t in rows for w in re.findall("[^\x20\x09.,;:!?\x0A-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert {(r.lang, r.word): r.n for r in counted.collect()} == want
