"""Language identification with a byte convolutional network trained in numpy.

A text is cut into windows of ``WINDOW_BYTES`` bytes.  Every byte gets a small
vector; filters of several widths slide over them, each keeps its strongest
response in the window, and a softmax turns the responses into languages.  The
prediction for a text is the mean over all of its windows.

The network is fitted on the driver on a bounded sample: about
``TEXTS_PER_LANGUAGE`` texts of each language, ``WINDOWS_PER_TEXT`` windows each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import id_and_text, map_arrow
from tickvault.llm.text_words import slices, text_bytes

TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 4
WINDOW_BYTES = 256
VECTOR = 8
FILTERS = 16
WIDTHS = (2, 3, 4)
STEPS = 2000
BATCH = 64
UNKNOWN = "und"
_PAD = 32

_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True


class Network(NamedTuple):
    languages: list[str]
    vectors: np.ndarray  # byte -> vector
    filters: list[np.ndarray]  # one matrix per width
    bias: list[np.ndarray]
    weights: np.ndarray  # responses -> languages
    base: np.ndarray


def _runs(vectors: np.ndarray, width: int) -> np.ndarray:
    """All runs of ``width`` neighbouring vectors in each window, flattened."""
    n, length, size = vectors.shape
    a, b, c = vectors.strides
    return np.lib.stride_tricks.as_strided(vectors, (n, length - width + 1, width * size), (a, b, c))


def _responses(net: Network, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The strongest response of every filter in every window, where it lies, and the byte vectors."""
    vectors = np.take(net.vectors, windows, axis=0)
    best, place = [], []
    for width, f, b in zip(WIDTHS, net.filters, net.bias):
        response = (_runs(vectors, width).reshape(-1, width * VECTOR) @ f).reshape(len(windows), -1, FILTERS)
        place.append(response.argmax(axis=1))
        best.append(np.take_along_axis(response, place[-1][:, None], axis=1)[:, 0] + b)
    return np.concatenate(best, axis=1), place, vectors


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def predict(net: Network, windows: np.ndarray) -> np.ndarray:
    """Language probabilities of byte windows."""
    vectors = np.take(net.vectors, windows, axis=0)
    best = [
        (_runs(vectors, width).reshape(-1, width * VECTOR) @ f).reshape(len(windows), -1, FILTERS).max(axis=1) + b
        for width, f, b in zip(WIDTHS, net.filters, net.bias)
    ]
    return _softmax(np.maximum(np.concatenate(best, axis=1), 0) @ net.weights + net.base)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = STEPS, seed: int = 7) -> Network:
    """Fit the network by Adam on windows (bytes) with their language numbers; languages are drawn evenly."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = Network(
        languages, rng.standard_normal((256, VECTOR)).astype(np.float32), [normal(w * VECTOR, FILTERS) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS], normal(FILTERS * len(WIDTHS), len(languages)),
        np.zeros(len(languages), np.float32),
    )
    parameters = [net.vectors, *net.filters, *net.bias, net.weights, net.base]
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    of = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        y = rng.integers(len(languages), size=BATCH)
        x = windows[[rng.choice(of[k]) for k in y]].copy()
        # Short texts leave most of a window blank, so part of the windows is cut at a random length.
        cut = np.where(rng.random(BATCH) < 0.4, rng.integers(12, WINDOW_BYTES, BATCH), WINDOW_BYTES)
        x[np.arange(WINDOW_BYTES) >= cut[:, None]] = _PAD
        best, place, vectors = _responses(net, x)
        active = np.maximum(best, 0)
        error = _softmax(active @ net.weights + net.base)
        error[np.arange(BATCH), y] -= 1
        error /= BATCH
        back = (error @ net.weights.T) * (best > 0)
        by_vector, by_filter, by_bias = np.zeros_like(net.vectors), [], []
        for k, (width, f) in enumerate(zip(WIDTHS, net.filters)):
            g = back[:, k * FILTERS : (k + 1) * FILTERS]
            run = _runs(vectors, width)[np.arange(BATCH)[:, None], place[k]]
            by_filter.append(np.einsum("bfi,bf->if", run, g))
            by_bias.append(g.sum(axis=0))
            byte = x[np.arange(BATCH)[:, None, None], place[k][:, :, None] + np.arange(width)]
            np.add.at(by_vector, byte, (g[:, :, None] * f.T[None]).reshape(BATCH, FILTERS, width, VECTOR))
        gradients = [by_vector, *by_filter, *by_bias, active.T @ error, error.sum(axis=0)]
        rate = 0.01 * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for p, g, m, s in zip(parameters, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * m / (np.sqrt(s) + 1e-8)
    return net


def _windows(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Bytes from ``start`` up to ``stop``, filled up with blanks."""
    place = start[:, None] + np.arange(WINDOW_BYTES)
    out = data[np.minimum(place, len(data) - 1)]
    out[place >= stop[:, None]] = _PAD
    return out


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some evenly spaced windows of each text, with its language."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            text = np.repeat(np.arange(len(part)), WINDOWS_PER_TEXT)
            share = np.tile(np.arange(WINDOWS_PER_TEXT) / WINDOWS_PER_TEXT, len(part))
            size = offsets[text + 1] - offsets[text]
            keep = (size > 0) & ((share == 0) | (size > WINDOW_BYTES))
            start = (offsets[text] + share * size).astype(np.int64)[keep]
            if not len(start):
                continue
            cut = _windows(data, start, offsets[text[keep] + 1])
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(text[keep])), pa.array([w.tobytes() for w in cut], pa.binary())],
                ["lang", "piece"],
            )


def fit(
    docs: DataFrame, *, lang_col: str = "lang", text_col: str = "text", key_col: str = "doc_id",
    texts_per_language: int = TEXTS_PER_LANGUAGE, steps: int = STEPS,
) -> Network | None:
    """Train on the labelled rows of ``docs``; rows without text or language do not count.

    The sample takes the texts whose hashed key is below a share that gives about ``texts_per_language`` for each
    language.  Without any labelled text there is no network (None).
    """
    labelled = docs.select(
        docs[lang_col].cast("string").alias("lang"), docs[text_col].cast("string").alias("text"),
        F.pmod(F.xxhash64(docs[key_col]), F.lit(1_000_003)).alias("draw"),
    ).where("lang IS NOT NULL AND length(text) > 0")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))))
    drawn = labelled.where(F.col("draw") < shares[F.col("lang")] * 1_000_003)
    rows = map_arrow(drawn.select("lang", "text"), _sample_windows, ["lang"], "piece binary").collect()
    languages = sorted({r["lang"] for r in rows})
    rows.sort(key=lambda r: (r["lang"], bytes(r["piece"])))
    windows = np.frombuffer(b"".join(bytes(r["piece"]) for r in rows), np.uint8).reshape(-1, WINDOW_BYTES)
    return train(windows, np.array([languages.index(r["lang"]) for r in rows]), languages, steps)


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any alphabet."""
    ascii_letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    found = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
    for k in np.flatnonzero(~found):
        found[k] = any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "replace")))
    return found


def _classify(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = network.value
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                data, offsets = text_bytes(part.column("text"))
                known = has_letter(data, offsets) & (net is not None)
                names, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                if known.any():
                    size = np.where(known, np.diff(offsets), 0)
                    count = -(-size // WINDOW_BYTES)
                    text = np.repeat(np.arange(len(part)), count)
                    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                    start = offsets[text] + at * WINDOW_BYTES
                    total = np.zeros((len(part), len(net.languages)))
                    for k in range(0, len(text), 512):
                        some = slice(k, k + 512)
                        p = predict(net, _windows(data, start[some], offsets[text[some] + 1]))
                        np.add.at(total, text[some], p * np.minimum(offsets[text[some] + 1] - start[some], WINDOW_BYTES)[:, None])
                    share = total[known] / size[known, None]
                    names[known] = np.array(net.languages, object)[share.argmax(axis=1)]
                    score[known] = np.clip(share.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names, pa.string()), pa.array(score)], ["id", "lang_pred", "score"]
                )

    return run


def identify(
    spark: SparkSession, docs: DataFrame, network: Network | None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every text: ``id, lang_pred, score`` (the network's mean probability).

    A null or empty text, or one without a letter, is ``und`` with score 0, as is every text if there is no network.
    Only the text is looked at, so repeated texts get the same answer.
    """
    shared = spark.sparkContext.broadcast(network)
    return map_arrow(id_and_text(docs, id_col, text_col), _classify(shared), ["id"], "lang_pred string, score double")


def _with_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part.select(["id"]).filter(pa.array(has_letter(*text_bytes(part.column("text")))))


def texts_with_letter(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The column ``id`` of the rows whose text has a letter of any alphabet."""
    return map_arrow(id_and_text(docs, id_col, text_col), _with_letter, ["id"], "")


def is_held_out() -> F.Column:
    """A quarter of the documents, chosen by id, never serves for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those not held out: ``doc_id, held_out, lang_pred, score``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = fit(docs.where(~F.coalesce(is_held_out(), F.lit(False))))
    found = identify(spark, docs, network).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
