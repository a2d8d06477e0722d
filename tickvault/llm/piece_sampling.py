"""Sampled SentencePiece segmentations without repetition, and decoding.

A text can be cut into pieces of a SentencePiece vocabulary in many ways; they
form a lattice.  A piece weighs by its rank in the vocabulary, and every way to
cut a text has a probability.  This operator draws the ``k`` ways with the
largest Gumbel-perturbed log-probabilities, which is a sample without
replacement.

The search is best-first over partial ways.  What lies ahead of a node is summed
exactly from the end of the text, so the best way below a node is drawn piece by
piece, and the best of the others that leave it at some node keeps a truncated
Gumbel value.  The next way starts where that value is largest.

No piece reaches across the blank before a word or a line end, so the lattice of a
text is a chain of word lattices, which are built once and remembered.  Draws
depend only on the row's key, the sample and the place in the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import lists, map_arrow
from tickvault.llm.text_words import combine, distinct_runs, mix, slices, text_bytes

SAMPLES = 2
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 60_000
#: Words whose lattices are built at a time, which bounds the memory that this takes.
LEARNED = 4_000
#: Bytes of text that are cut at a time; the arrays for them take many times as much.
SLICE_BYTES = 1 << 19
_BUCKET_BITS = 20
_GOLD = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the sign of a blank where a text itself has it; no valid text holds this character.
_OWN_SIGN = "\udfff"


class Pieces(NamedTuple):
    """A vocabulary: texts by id, and the beginnings of all pieces by hash with the piece that ends there, if any."""

    texts: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray  # -1: only the beginning of longer pieces
    log_p: np.ndarray
    first_byte: int
    log_byte: float


def _prefix_hashes(names: list[str]) -> dict[str, np.uint64]:
    """Hashes of all beginnings of some names."""
    known = {"": np.zeros(1, np.uint64)}
    for name in names:
        for n in range(1, len(name) + 1):
            if name[:n] not in known:
                known[name[:n]] = combine(known[name[: n - 1]], np.array([ord(name[n - 1])], np.uint64))
    del known[""]
    return {name: h[0] for name, h in known.items()}


def load_pieces(model_path: str) -> Pieces:
    """Read a model file with byte fallback; the weight of a piece falls with its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    size = model.vocab_size()
    names = [model.id_to_piece(k) for k in range(size)]
    plain = [k for k in range(size) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    weight = 1 / (10.0 + np.maximum(0.0, [-model.get_score(k) for k in plain]))
    log_p = np.log(weight / weight.sum())
    known = _prefix_hashes([names[k] for k in plain])
    number = {names[k]: n for n, k in enumerate(plain)}
    own = np.array([number.get(name, -1) for name in known])
    hashes = np.fromiter(known.values(), np.uint64, len(known))
    order = np.argsort(hashes)
    first_byte = next(k for k in range(size) if model.is_byte(k))
    texts = [
        bytes([k - first_byte]) if model.is_byte(k) else b"" if model.is_control(k) else n.replace("▁", " ").encode()
        for k, n in enumerate(names)
    ]
    return Pieces(
        texts, hashes[order], np.where(own >= 0, np.array(plain)[own], -1)[order], log_p[own][order], first_byte,
        float(log_p.min()) - 2,
    )


class Lattices:
    """Word lattices in flat arrays.  A node is a place in a word; its edges are sorted by probability."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        # Hashes by their first bits; the last one stands for no piece and ends every search.
        self.hashes = np.append(pieces.hashes, np.uint64(2**64 - 1))
        self.ids, self.log_p = np.append(pieces.ids, -1), np.append(pieces.log_p, 0.0)
        self.bucket = np.searchsorted(pieces.hashes, np.arange(1 << _BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS))
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)  # node -> its first edge
        self.piece, self.source, self.target = (np.zeros(0, np.int32) for _ in range(3))
        self.log_q, self.upto = np.zeros(0, np.float32), np.zeros(0, np.float32)

    def _find(self, h: np.ndarray) -> np.ndarray:
        """The place of the first hash that is not smaller."""
        place = self.bucket[h >> np.uint64(64 - _BUCKET_BITS)]
        behind = np.flatnonzero(self.hashes[place] < h)
        while len(behind):
            place[behind] += 1
            behind = behind[self.hashes[place[behind]] < h[behind]]
        return place

    def learn(self, words: list[bytes]) -> None:
        new = [self._build(words[a : a + LEARNED]) for a in range(0, len(words), LEARNED)]
        self.known.update(zip(words, range(len(self.start), len(self.start) + len(words))))
        node, edge = len(self.first) - 1, len(self.piece)
        for part in new:
            for name in ("start", "source", "target"):
                part[name] += node
            part["first"] += edge
            node, edge = node + len(part["first"]), edge + len(part["piece"])
        for name in list(new[0]):
            setattr(self, name, np.concatenate([getattr(self, name), *(part.pop(name) for part in new)]))

    def _build(self, runs: list[bytes]) -> dict[str, np.ndarray]:
        """The arrays of some words, with nodes and edges counted from 0."""
        p, words = self.pieces, [w.decode().replace("▁", _OWN_SIGN).replace(" ", "▁") for w in runs]
        size = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        word = np.repeat(np.arange(len(words)), size)
        left = np.repeat(np.cumsum(size), size) - np.arange(len(chars))
        # Lengthen all beginnings of pieces letter by letter.
        here, h, n, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0, []
        while len(here):
            h, n = combine(h, chars[here + n]), n + 1
            place = self._find(h)
            hit = self.hashes[place] == h
            whole = hit & (self.ids[place] >= 0)
            found.append((here[whole], np.full(int(whole.sum()), n), self.ids[place[whole]], self.log_p[place[whole]]))
            if n == 1:  # a character without a piece becomes its bytes; several bytes are stored as -1 - character
                c = chars[here[~whole]].astype(np.int64)
                n_bytes = 1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)
                found.append((here[~whole], np.ones(len(c), np.int64), np.where(c < 0x80, p.first_byte + c, -1 - c), n_bytes * p.log_byte))
            more = hit & (left[here] > n)
            here, h = here[more], h[more]
        source, length, piece, log_p = (np.concatenate(x) for x in zip(*found))
        # Sum what lies ahead of each node, from the ends of the words.
        ahead = np.zeros(len(chars) + len(words))
        node, to = source + word[source], source + word[source] + length
        order = np.argsort(left[source] * len(ahead) + node)
        node, to, piece, log_p, distance = node[order], to[order], piece[order], log_p[order], left[source][order]
        fence = np.searchsorted(distance, np.arange(1, int(distance.max(initial=0)) + 2))
        for a, b in zip(fence[:-1], fence[1:]):
            value = log_p[a:b] + ahead[to[a:b]]
            begin = np.flatnonzero(np.concatenate([[True], node[a + 1 : b] != node[a : b - 1]]))
            top = np.maximum.reduceat(value, begin)
            total = np.add.reduceat(np.exp(value - np.repeat(top, np.diff(np.append(begin, b - a)))), begin)
            ahead[node[a:b][begin]] = top + np.log(total)
        log_q = np.minimum(log_p + ahead[to] - ahead[node], 0)
        order = np.argsort(node - np.exp(log_q) * 0.999)
        node, to, piece, log_q = node[order], to[order], piece[order], log_q[order]
        q = np.concatenate([[0], np.cumsum(np.exp(log_q))])
        first = np.searchsorted(node, np.arange(len(ahead) + 1))
        return {
            "start": np.cumsum(size + 1) - size - 1, "size": size, "first": first[1:], "piece": piece.astype(np.int32),
            "source": node.astype(np.int32), "target": to.astype(np.int32), "log_q": log_q.astype(np.float32),
            "upto": (q[1:] - q[first[node]]).astype(np.float32),
        }

    def words_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts and the number of words in each."""
        data, offsets = text_bytes(pa.array([" " + t if t else "" for t in texts], pa.large_string()))
        blank, line = data == 0x20, data == 0x0A
        cut = np.zeros(len(data), bool)
        cut[1:] = (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        code, runs = distinct_runs(data, start)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = set(runs).difference(self.known)
        if new:
            self.learn(list(new))
        number = np.fromiter(map(self.known.__getitem__, runs), np.int64, len(runs))
        return number[code], np.diff(np.searchsorted(start, offsets))


def _uniform(seed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on a seed and a place only."""
    return ((mix(seed + place.astype(np.uint64) * _GOLD) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class _Way(NamedTuple):
    """One way to cut every text of a slice."""

    edge_at: np.ndarray  # by place in the slice: the edge that starts there, or -1
    log_p: np.ndarray  # by text
    value: np.ndarray  # by text: perturbed log-probability; -inf if the text has no such way
    step_text: np.ndarray
    step_place: np.ndarray
    rest: np.ndarray  # by step: perturbed value of the best way that leaves here
    branch: np.ndarray  # by text: place where the way left an earlier one, or -1
    taken: list[np.ndarray]  # by text: edges at that place that earlier ways took


def _walk(lat: Lattices, edge_at: np.ndarray, node: np.ndarray, place: np.ndarray, seed: np.ndarray) -> None:
    """Draw pieces from each node to the end of its word."""
    while len(node):
        first, last = lat.first[node], lat.first[node + 1]
        inside = first < last
        if not inside.all():
            node, place, seed, first, last = node[inside], place[inside], seed[inside], first[inside], last[inside]
        u, edge = _uniform(seed, place), first
        beyond = np.flatnonzero(u > lat.upto[edge])
        while len(beyond):
            beyond = beyond[edge[beyond] + 1 < last[beyond]]
            edge[beyond] += 1
            beyond = beyond[u[beyond] > lat.upto[edge[beyond]]]
        edge_at[place] = edge
        place = place + (lat.target[edge] - node)
        node = lat.target[edge]


def _finish(lat, edge_at, value, seed, begin, branch, taken) -> _Way:
    """Probabilities of a way and the values of those that leave it."""
    place = np.flatnonzero(edge_at >= 0)
    edge = edge_at[place]
    start = np.searchsorted(place, begin)
    text = np.repeat(np.arange(len(begin) - 1), np.diff(start))
    log_q = lat.log_q[edge].astype(float)
    total = np.concatenate([[0.0], np.cumsum(log_q)])
    before = total[:-1] - total[start[text]]
    q = np.exp(log_q)
    at_branch = np.flatnonzero(place == branch[text])
    for t in taken:
        earlier = t[text[at_branch]]
        q[at_branch] += np.where(earlier >= 0, np.exp(lat.log_q[earlier]), 0)
    with np.errstate(divide="ignore", over="ignore"):
        others = before + np.log(np.where(q < 1 - 1e-12, 1 - q, 0))
        rest = others - np.log(np.exp(others - value[text]) - np.log(_uniform(seed[text] + np.uint64(1), place - begin[text])))
    # What leaves before the branch belongs to the earlier way.
    rest[(place < branch[text]) | ~np.isfinite(others) | ~np.isfinite(value[text])] = -np.inf
    log_p = total[start[1:]] - total[start[:-1]]
    return _Way(edge_at, log_p, value, text, place, rest, branch, taken)


def _best(ways: list[_Way], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest waiting value of each text, the way it leaves and the place."""
    best, way, place = np.full(n, -np.inf), np.zeros(n, np.int64), np.full(n, -1)
    for k, w in enumerate(ways):
        top = np.full(n, -np.inf)
        np.maximum.at(top, w.step_text, w.rest)
        better = top > best
        best[better], way[better] = top[better], k
        hit = np.flatnonzero((w.rest == top[w.step_text]) & better[w.step_text])
        place[w.step_text[hit]] = w.step_place[hit]
    return best, way, place


def sample(lat: Lattices, texts: list[str], keys: np.ndarray, k: int) -> tuple[list[_Way], np.ndarray, np.ndarray]:
    """The ``k`` best perturbed ways of each text, the next best value, and where texts begin in the slice."""
    word, count = lat.words_of(texts)
    size = lat.size[word]
    place = np.cumsum(size) - size
    text = np.repeat(np.arange(len(texts)), count)
    begin = np.concatenate([[0], np.cumsum(np.bincount(text, size, minlength=len(texts)).astype(np.int64))])
    seed = mix(keys.view(np.uint64))
    value = -np.log(-np.log(_uniform(seed, np.full(len(texts), -1, np.int64))))
    edge_at = np.full(begin[-1], -1, np.int64)
    local = lambda t: seed[t] - begin[t].astype(np.uint64) * _GOLD  # so that a draw depends on the place in the text
    _walk(lat, edge_at, lat.start[word], place, local(text))
    ways = [_finish(lat, edge_at, value, seed, begin, np.full(len(texts), -1), [])]
    for _ in range(1, k):
        value, way, at = _best(ways, len(texts))
        seed = mix(seed + _GOLD)
        edge_at, taken = np.full(begin[-1], -1, np.int64), [np.full(len(texts), -1, np.int64) for _ in ways]
        chosen = np.full(len(texts), -1, np.int64)
        for n, w in enumerate(ways):
            mine = np.flatnonzero((way == n) & (at >= 0))
            if not len(mine):
                continue
            keep = np.isin(w.step_text, mine) & (w.step_place < at[w.step_text])
            edge_at[w.step_place[keep]] = w.edge_at[w.step_place[keep]]
            same = w.branch[mine] == at[mine]
            for m, t in enumerate(w.taken):
                taken[m][mine[same]] = t[mine[same]]
            taken[-1][mine] = w.edge_at[at[mine]]
            leaving = at[w.step_text] == w.step_place
            w.rest[leaving & (way[w.step_text] == n)] = -np.inf
        some = np.flatnonzero(at >= 0)
        node = lat.source[taken[-1][some]]
        first, degree = lat.first[node], lat.first[node + 1] - lat.first[node]
        choice = first[:, None] + np.arange(int(degree.max(initial=1)))
        q = np.where(np.arange(choice.shape[1]) < degree[:, None], np.exp(lat.log_q[np.minimum(choice, len(lat.log_q) - 1)]), 0)
        for t in taken:
            q[choice == t[some][:, None]] = 0
        upto = np.cumsum(q, axis=1)
        draw = _uniform(seed[some], at[some] - begin[some]) * upto[:, -1]
        pick = np.minimum((upto <= draw[:, None]).sum(axis=1), degree - 1)
        chosen[some] = first + pick
        edge_at[at[some]] = chosen[some]
        later = np.flatnonzero((at[text] >= 0) & (place > at[text]))
        target = lat.target[chosen[some]]
        _walk(
            lat, edge_at, np.concatenate([target, lat.start[word[later]]]),
            np.concatenate([at[some] + target - node, place[later]]), np.concatenate([local(some), local(text[later])]),
        )
        ways.append(_finish(lat, edge_at, np.where(at >= 0, value, -np.inf), seed, begin, at, taken))
    return ways, _best(ways, len(texts))[0], begin


def _ids(lat: Lattices, way: _Way, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of a way and the text of each."""
    piece, text = lat.piece[way.edge_at[way.step_place]], way.step_text
    rare = np.flatnonzero(piece < 0)
    if len(rare):
        spelled = [chr(-1 - int(c)).replace(_OWN_SIGN, "▁").encode("utf-8", "replace") for c in piece[rare]]
        repeat = np.ones(len(piece), np.int64)
        repeat[rare] = list(map(len, spelled))
        start = np.cumsum(repeat) - repeat
        piece, text = np.repeat(piece, repeat), np.repeat(text, repeat)
        for a, b in zip(start[rare], spelled):
            piece[a : a + len(b)] = np.frombuffer(b, np.uint8).astype(np.int32) + lat.pieces.first_byte
    return piece, text


def _sampled(lat: Lattices, part: pa.RecordBatch, k: int, spelled: pa.Array | None) -> pa.RecordBatch:
    """The samples of some texts, decoded too if the texts of all pieces are given."""
    n = len(part)
    keys = part.column("key").to_numpy(zero_copy_only=False)
    ways, next_value, _ = sample(lat, part.column("text").to_pylist(), keys, k)
    ids, text, row, log_p, inclusion = [], [], [], [], []
    for m, way in enumerate(ways):
        piece, owner = _ids(lat, way, n)
        there = np.flatnonzero(np.isfinite(way.value))
        ids.append(piece)
        text.append(owner * k + m)
        row.append(there * k + m)
        log_p.append(way.log_p[there])
        with np.errstate(over="ignore"):
            inclusion.append(-np.expm1(-np.exp(way.log_p[there] - next_value[there])))
    order = np.argsort(np.concatenate(row))
    row, log_p, inclusion = (np.concatenate(x)[order] for x in (row, log_p, inclusion))
    order = np.argsort(np.concatenate(text), kind="stable")
    ids, text = np.concatenate(ids)[order], np.concatenate(text)[order]
    offsets = np.append(np.searchsorted(text, row), len(ids)).astype(np.int32)
    samples = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(log_p), pa.array(inclusion)],
        ["ids", "log_p", "inclusion"],
    )
    columns = {"id": part.column("id"), "samples": lists(samples, row // k, n)}
    if spelled is not None:
        first = text % k == 0
        found = decode_ids(spelled, ids[first], np.searchsorted(text[first], np.arange(n + 1) * k))
        columns["decoded_sha256"] = pa.array([sha256(t.encode()).hexdigest() for t in found], pa.string())
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _encode(pieces, k: int, decode: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lat, spelled = Lattices(pieces.value), pa.array(pieces.value.texts, pa.large_binary()) if decode else None
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield _sampled(lat, part, k, spelled)  # in a function of its own, whose arrays are gone before the next part

    return run


def sample_pieces(
    spark: SparkSession, docs: DataFrame, pieces: Pieces, *, id_col: str = "doc_id", text_col: str = "text",
    key_col: str | None = None, samples: int = SAMPLES, decode: bool = False,
) -> DataFrame:
    """Draw distinct segmentations of every text.

    Returns ``id`` and ``samples``, best first: piece ``ids``, natural ``log_p`` and ``inclusion``, the probability that a
    segmentation with this ``log_p`` enters the sample, given the best value that did not.  A text with fewer ways to cut
    it has them all; a null or empty text has one without pieces.  ``key_col`` (default: the id) seeds the draws, so
    equal rows get equal samples.  ``decode`` adds ``decoded_sha256``, the digest of the text that the first sample decodes to.
    """
    keyed = docs.select(
        docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
        F.xxhash64(docs[key_col or id_col]).alias("key"),
    )
    shared = spark.sparkContext.broadcast(pieces)
    added = "samples array<struct<ids:array<int>,log_p:double,inclusion:double>>" + ", decoded_sha256 string" * decode
    return map_arrow(keyed, _encode(shared, samples, decode), ["id"], added)


def decode_ids(spelled: pa.Array, ids: np.ndarray, at: np.ndarray) -> Iterator[str]:
    """The texts that piece ids spell, each from one place in ``at`` to the next; the blank that encoding puts first is taken off."""
    data, offsets = text_bytes(spelled.take(pa.array(ids)))
    for a, b in zip(offsets[at[:-1]], offsets[at[1:]]):
        yield data[a:b].tobytes().decode("utf-8", "replace")[1:]


def _decode(pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(pieces.value.texts, pa.large_binary())
        for batch in batches:
            column = batch.column("ids")
            texts = list(decode_ids(spelled, column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()))
            rest = [batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return run


def decode_pieces(spark: SparkSession, encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``decoded``, the text of the column ``ids``; no ids give an empty text."""
    filled = encoded.withColumn("ids", F.coalesce("ids", F.expr("CAST(array() AS array<int>)")))
    return map_arrow(filled, _decode(spark.sparkContext.broadcast(pieces)), filled.columns, "decoded string")


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, with a digest of the text that the first one decodes to.

    Columns: ``doc_id, ids, log_p, inclusion, n_samples, other_ids, other_log_p, other_inclusion, decoded_sha256``.
    ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR.
    """
    pieces = load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = sample_pieces(spark, spark.read.parquet(f"{folder}/documents.parquet"), pieces, decode=True)
    first, other = F.get("samples", F.lit(0)), F.get("samples", F.lit(1))
    return found.select(
        F.col("id").alias("doc_id"), first["ids"].alias("ids"), first["log_p"].alias("log_p"),
        first["inclusion"].alias("inclusion"), F.size("samples").alias("n_samples"), other["ids"].alias("other_ids"),
        other["log_p"].alias("other_log_p"), other["inclusion"].alias("other_inclusion"),
        "decoded_sha256",
    )
