"""Trained models by held-out accuracy, encoders by exact round trips.  All texts are made up."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from tickvault.llm import exact_dedup
from tickvault.llm.html_extraction import extract, extract_main_text, marginals, train
from tickvault.llm.labelled_pages import LABELLED_PAGES
from tickvault.llm.language_id import fit, identify
from tickvault.llm.pii_crf import find_personal_data, personal_data
from tickvault.llm.pii_crf import train as train_field
from tickvault.llm.piece_sampling import Lattices, _ids, decode_pieces, document_pieces, load_pieces, sample, sample_pieces
from tickvault.llm.token_store import WordEncoder, read_tokens, write_tokens

ODD = [(1, None), (2, ""), (3, " a  b\n\nc "), (4, "Émile 東京 \U0001f600 x"), (5, "word " * 20_000), (6, "same"), (7, "same"), (None, "no id"), (8, "a▁b ▁ c▁")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(k, t, "x") for k, t in ODD], "doc_id long, text string, ids string")


def test_language_is_learnt(spark, odd):
    rng = random.Random(1)
    syllables = {"aa": ["the", "ing", "wh", "ly"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["ción", "os", "ll", "ñ"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(k, text(lang, rng.randint(3, 300)), lang) for k in range(240) for lang in [rng.choice(sorted(syllables))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = fit(docs.where("doc_id < 160"), steps=400)
    found = {r.id: r for r in identify(spark, docs.where("doc_id >= 160"), network).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in rows[160:]]) > 0.95
    strange = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (4, "the"), (5, "東")], "doc_id long, text string")
    got = {r.id: r for r in identify(spark, strange, network).collect()}
    assert [got[k].lang_pred == "und" for k in range(1, 6)] == [True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert fit(docs.where("lang IS NULL")) is None and identify(spark, odd, None).where("lang_pred <> 'und'").count() == 0


def test_segmentations_are_distinct_draws_without_replacement():
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lattices, n = Lattices(pieces), 20_000
    ways, _, _ = sample(lattices, ["abcd"] * n, np.arange(n), 3)
    drawn, p = [], {}
    for way in ways:
        ids, text = _ids(lattices, way, n)
        cut = np.searchsorted(text, np.arange(n + 1))
        drawn.append([tuple(ids[a:b]) for a, b in zip(cut[:-1], cut[1:])])
        p |= {s: math.exp(v) for s, v in zip(drawn[-1], way.log_p)}
    assert all(len(set(x)) == 3 for x in zip(*drawn))
    for s, n_first in Counter(drawn[0]).most_common(3):
        assert abs(n_first / n - p[s]) < 0.015
    for (a, b), n_pair in Counter(zip(*drawn[:2])).most_common(4):
        assert abs(n_pair / n - p[a] * p[b] / (1 - p[a])) < 0.015


def test_building_many_lattices_takes_bounded_memory():
    """The words are made up."""
    import tracemalloc

    rng = random.Random(3)
    lattices = Lattices(load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    words = [" ".join(["", "".join(rng.choices(["the", "ing", "er", "on"], k=6))]).encode() for _ in range(60_000)]
    words = sorted(set(words) | {b" %d" % k for k in range(60_000)})
    tracemalloc.start()
    lattices.learn(words)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(lattices.known) == len(words) and peak < 2.5 * kept, (kept, peak)


def test_pieces_spell_the_text(spark, odd):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = sample_pieces(spark, odd, pieces, samples=3)
    flat = found.selectExpr("id", "posexplode(samples) AS (k, s)").selectExpr("id", "k", "s.ids AS ids", "s.inclusion AS inclusion")
    rows = decode_pieces(spark, flat, pieces).collect()
    assert all(r.decoded == (dict(ODD)[r.id] or "") and 0 <= r.inclusion <= 1 for r in rows)
    by_id = {k: [tuple(r.ids) for r in rows if r.id == k] for k, _ in ODD}
    assert all(len(set(v)) == len(v) for v in by_id.values()) and len(by_id[5]) == 3 and by_id[1] == [()]
    assert sample_pieces(spark, odd.where("false"), pieces).count() == 0


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files(spark, odd, tmp_dir, encoding):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as content:
        write_tokens(spark, odd, f"{tmp_dir}/t", content.read(), end_id=2, encoding=encoding)
    got, start = read_tokens(spark, f"{tmp_dir}/t").orderBy("start").collect(), 0
    for r, (k, t) in zip(got, sorted(ODD, key=lambda x: x[0] or 0)):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert (r.id, r.start, r.n_tokens, r.ids) == (k, start, len(ids), ids)
        start += len(ids)
    assert [r.id for r in read_tokens(spark, f"{tmp_dir}/t", 3, 4).collect()] == [3, 4]


def test_a_word_is_encoded_once_whatever_its_case_and_the_marks_behind_it():
    import pyarrow as pa
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as content:
        encoder = WordEncoder(content.read())
    encoder.encode(pa.array(["Harbour harbour, HARBOUR.\nharbour"]), 2)
    assert set(encoder.known) == {b"harbour", b",", b"."}
    texts = [
        "Don't! 'Twas O'NEIL'S, x's.", "<|endoftext|> a<|endoftext|>.", "<|ENDOFTEXT|>, B", "É, ×, ÷. ñ;ß: 3.14,15", "a=\u0338b e\u0301, E\u0301.",
        "", None, " \t\n", "\x00a\x1c,b", "a,b..c!?d--e_f@g.h", "ΑΣ, \u0130. \u212a!", "東京,x。", "\u00a0A\u2003b,\u00a0c",
    ]
    ids, n = encoder.encode(pa.array(texts), 2)
    expected = [Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == expected


def test_personal_data(spark, odd):
    field = train_field()
    text = "é mail a.b@c.org, 10.0.0.256 or 10.0.0.1; +1 (202) 555-0147 card 4000 0012 3456 7899 password=x81kq02mz7 in 2021."
    found = [(k, text[a:b]) for k, a, b in find_personal_data(field, [text])[0]]
    assert found == [("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4000 0012 3456 7899"), ("phone", "+1 (202) 555-0147"),
                     ("secret", "x81kq02mz7")]
    assert personal_data(spark, odd, ).where("size(spans) > 0").count() == 0


def test_main_text(spark):
    model = train(LABELLED_PAGES)
    body = "It rained for a week, and the river rose to the old bridge. " * 3
    page = (
        f"<html><head><title>T</title><script>a='</p>'</script></head><body><nav><a href=x>Home</a></nav><article><h1>Tom &amp; I</h1>"
        f"<p>Short <b>bold<br>text.<p>{body}</p><div class='ad'>Buy now</div></article><div class=comments><p>{body}</p></div></body>"
    )
    assert extract(model, [page, "", "<p"]) == [["Tom & I", "Short bold text.", " ".join(body.split())], [], []]
    rows = [(1, page), (2, None), (3, ""), (4, "<div>" * 3000)]
    got = {r.id: r.blocks for r in extract_main_text(spark, spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert len(got[1]) == 3 and got[2] == got[3] == got[4] == []


@pytest.mark.parametrize("tag", ["button", "select", "noscript", "iframe", "svg", "textarea", "template"])
def test_a_forgotten_end_tag_hides_no_text_after_it(tag):
    model = train(LABELLED_PAGES)
    body = "It rained for a week, and the river rose to the old bridge. " * 3
    article = f"<article><h1>Rain</h1><p>{body}</p></article>"
    expected = [["Rain", " ".join(body.split())]]
    assert extract(model, [f"<head><title>T</title><body>{article}"]) == expected
    assert extract(model, [f"<head><title>T</title><meta name=a>{article}"]) == expected
    for before in (f"<{tag}>Menu", f"<div><{tag}>Menu</div>", f"<{tag}><b>Menu</b>"):
        for after in ("", f"<{tag}>Menu</{tag}>"):
            assert extract(model, [f"<body>{before}{article}{after}</body>"]) == expected
    assert extract(model, [f"<body><{tag}><div>Menu<p>{body}</div></{tag}>{article}</body>"]) == expected


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    model = train(LABELLED_PAGES)
    parent, depth, local = np.array([0, 0, 0, 1, 1]), np.array([0, 1, 1, 2, 2]), rng.standard_normal((5, 3))
    total = np.zeros((5, 3))
    for states in np.ndindex(3, 3, 3, 3, 3):
        p = math.exp(model.root[states[0]] + sum(local[k, s] for k, s in enumerate(states))
                     + sum(model.follow[states[parent[k]], states[k]] for k in range(1, 5)))
        total[np.arange(5), states] += p
    assert np.allclose(marginals(model, local, parent, depth), total / total.sum(axis=1, keepdims=True))


def test_exact_copies_match_sql(spark, data_root):
    import duckdb

    folder = os.path.join(data_root, "sf0.001")
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = sorted(duckdb.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, folder).collect())) == expected


def test_sampled_documents_decode_to_their_texts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    got = document_pieces(spark, folder).collect()
    assert {r.doc_id: r.decoded_sha256 for r in got} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}
    assert all(r.n_samples == 2 and r.ids != r.other_ids for r in got if len(texts[r.doc_id]) > 20)
