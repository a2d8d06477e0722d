"""Stages of the corpus pipeline on small made-up texts."""

from collections import Counter

from corpus_pipeline import known_languages, without_copies, without_near_copies

SCHEMA = "doc_id long, text string, lang string"


def test_texts_without_labels_stay(spark):
    rows = [(1, "Rain fell all week.", None), (2, "東京", None), (3, None, None), (4, "", None), (5, "12 + 3!", None), (6, "x", None)]
    kept = known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[1], rows[5]]


def test_a_copy_takes_no_other_text_of_its_id_along(spark):
    words = [f"word{k}" for k in range(60)]
    text, near, other = " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))
    kept = lambda stage, rows: sorted(map(tuple, stage(spark, spark.createDataFrame(rows, SCHEMA), "").collect()))
    exact = [(1, other, "x"), (1, text, "x"), (2, text, "x"), (None, near, "x")]
    assert kept(without_copies, exact[:3]) == [exact[0], exact[2]] and kept(without_copies, exact[3:]) == exact[3:]
    close = [(1, text, "x"), (2, near, "x"), (2, other, "x")]
    assert kept(without_near_copies, close) == [close[0], close[2]]


def test_a_copy_without_an_id_gives_way(spark):
    rows = [(None, "same", "x"), (4, "same", "x"), (3, "same", "x"), (None, None, "x"), (None, None, "x"), (None, "alone", "x")]
    got = Counter(map(tuple, without_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()))
    assert got == Counter([(4, "same", "x"), (None, None, "x"), (None, "alone", "x")])
