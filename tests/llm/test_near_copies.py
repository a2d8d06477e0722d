"""Edited copies of a text that is not there itself.  All texts are made up."""

import random

import pytest

from tickvault.llm import jaccard_join


def edited_copies(n=240, seed=5):
    """Copies of one text with edits of their own; every tenth is followed by a copy with one edit more."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=9))
    source, texts = [word() for _ in range(150)], []
    for k in range(n):
        words = list(source)
        for place in rng.sample(range(150), rng.choice((1, 3, 4, 4, 4, 5))):
            words[place] = word()
        texts.append(words)
        if k % 10 == 0:
            texts.append([*words[:70], word(), *words[71:]])
    return texts


def test_edited_copies_are_linked_without_comparing_all_of_them(spark, monkeypatch):
    texts = edited_copies()
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in texts]
    component = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 5 < len(set(component)) < len(texts)

    compared, verified = [], jaccard_join._verified

    def counting(pairs, sets, percent):
        compared.append(pairs.count())
        return verified(pairs, sets, percent)

    monkeypatch.setattr(jaccard_join, "_verified", counting)
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = jaccard_join.group_near_duplicates(spark, docs, shingle_words=3, percent=90).collect()
    assert [r["component"] for r in sorted(found)] == component
    assert compared[-1] < 2 * len(texts)


def test_the_driver_lets_go_of_the_bitmap(spark, monkeypatch):
    made, bitmap_of = [], jaccard_join.bitmap_of
    monkeypatch.setattr(jaccard_join, "bitmap_of", lambda *args: made.append(bitmap_of(*args)) or made[-1])
    docs = spark.createDataFrame([(k, "one two three four five six") for k in range(3)] + [(3, "seven eight nine")], "doc_id long, text string")
    found = jaccard_join.group_near_duplicates(spark, docs).collect()
    assert {r["id"]: r["component"] for r in found} == {0: 0, 1: 0, 2: 0, 3: 3}
    with pytest.raises(Exception, match="destroyed"):
        made[0]._jbroadcast.value()


def test_classes_of_a_large_group_are_told_apart_by_their_differences(spark, monkeypatch):
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(edited_copies())], "doc_id long, text string")
    find = lambda: sorted(jaccard_join.group_near_duplicates(spark, docs, shingle_words=3, percent=90).collect())
    by_sketch = find()
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 1)
    assert find() == by_sketch


def test_small_groups_are_not_described_by_their_differences(spark, monkeypatch):
    described, by_difference = [], jaccard_join._pairs_by_difference

    def counting(spark, entries, sets, percent):
        described.append(entries.count())
        return by_difference(spark, entries, sets, percent)

    monkeypatch.setattr(jaccard_join, "_pairs_by_difference", counting)
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(edited_copies())], "doc_id long, text string")
    jaccard_join.group_near_duplicates(spark, docs, shingle_words=3, percent=90).collect()
    assert described == [0]
