"""Personal data in texts: patterns with checks, and a conditional random field.

Mail and network addresses, card and phone numbers have patterns and checks of
their own.  Secrets such as passwords, tokens and keys have none: a linear-chain
conditional random field labels the words around every word that holds a digit or
a sign of assignment, from the shapes of the word and its neighbours.  It is
trained on the labelled lines of this package and decoded by Viterbi in numpy,
many word sequences at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import id_and_text, map_arrow
from tickvault.llm.labelled_secrets import LABELLED_LINES
from tickvault.llm.text_words import slices, text_bytes

PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # No match starts or ends within a run of digits, so long runs are tried once.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]++")
KINDS = [*PATTERNS, "secret"]
#: Words of context on either side of a word that may be a secret.
CONTEXT = 3
#: Words, padding included, that are decoded together; a longer run is decoded alone.
WORDS_AT_ONCE = 1 << 18
OTHER, SECRET, VALUE = range(3)

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CANDIDATE = re.compile(r"[0-9=:]")
_MARKED = np.zeros(256, bool)
_MARKED[[*range(0x30, 0x3A), ord("="), ord("@"), ord(":")]] = True
_HINT = re.compile(r"pass|pwd|secret|token|key|auth|bearer|credential", re.IGNORECASE)


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _passes(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-9:]) <= 255 for part in text.split("."))
    if kind == "card":
        digits = _digits(text)
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind != "phone" or 8 <= len(_digits(text)) <= 15


def _addresses(text: str) -> Iterator[re.Match]:
    """All matches of the pattern for email addresses; each run of characters that may stand before an @ is tried once."""
    at = 0
    while run := _LOCAL_PART.search(text, at):
        found = PATTERNS["email"].match(text, run.start()) if text.startswith("@", run.end()) else None
        if found:
            yield found
        at = (found or run).end()


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of every pattern that pass its check."""
    found = []
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        matches = _addresses(text) if kind == "email" else pattern.finditer(text)
        found += [(kind, *m.span()) for m in matches if _passes(kind, m[0])]
    return found


def _shape(word: str) -> list[str]:
    """Word-shape features."""
    core = word.rsplit("=", 1)[-1].strip("\"'.,;:()")
    digits = sum(map(str.isdigit, core))
    letters = sum(map(str.isalpha, core))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(core, core[1:]))
    out = [
        f"length {min(len(core) // 4, 6)}", f"digits {min(digits, 6)}", f"changes {min(changes, 5)}",
        "letters and digits" if digits and letters else "digits" if digits else "letters" if letters else "signs",
    ]
    if core.isupper() and letters > 3:
        out.append("capitals")
    if "@" in core or "/" in core or "." in core:
        out.append("address signs")
    if "=" in word[:-1]:
        out.append("assigned")
    if digits and letters and changes >= 2 and len(core) >= 10 and core.isalnum():
        out.append("random")
    return out


def features(words: list[str], k: int) -> list[str]:
    """Features of the word at ``k`` and of the two before it."""
    out = _shape(words[k])
    if _HINT.search(words[k]):
        out.append("hint here")
    before = words[max(0, k - 2) : k]
    if any(map(_HINT.search, before)):
        out.append("hint before")
    if before and before[-1][-1] in "=:":
        out.append("sign before")
    return out


class Field(NamedTuple):
    weights: dict[str, np.ndarray]  # feature -> score of each label
    follow: np.ndarray  # label, next label -> score


def _labelled() -> list[tuple[list[str], list[int]]]:
    out = []
    for line in LABELLED_LINES.strip().splitlines():
        marked = re.sub("‹[^›]*›", lambda m: m[0].replace(" ", "›\x00‹"), line).replace("\x00", " ").split()
        labels = [SECRET if "«" in w else VALUE if "‹" in w else OTHER for w in marked]
        out.append(([re.sub("[«»‹›]", "", w) for w in marked], labels))
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train(steps: int = 150, rate: float = 0.5, decay: float = 0.002) -> Field:
    """Fit the field to the labelled lines by gradient ascent; forward and backward sums give the expected counts."""
    lines = _labelled()
    names = sorted({f for words, _ in lines for k in range(len(words)) for f in features(words, k)})
    number = {f: k for k, f in enumerate(names)}
    length = max(len(words) for words, _ in lines)
    x = np.zeros((len(lines), length, len(names)))
    y = np.zeros((len(lines), length, 3))
    for row, (words, labels) in enumerate(lines):
        for k, label in enumerate(labels):
            x[row, k, [number[f] for f in features(words, k)]] = 1
            y[row, k, label] = 1
    real = y.any(axis=2)
    weights, follow = np.zeros((len(names), 3)), np.zeros((3, 3))
    seen = np.einsum("nta,ntb->ab", y[:, :-1], y[:, 1:])
    for _ in range(steps):
        local = x @ weights
        forward, backward = local.copy(), np.zeros_like(local)
        for t in range(1, length):
            forward[:, t] += np.where(real[:, t, None], _log_sum(forward[:, t - 1, :, None] + follow, 1), 0)
        for t in range(length - 2, -1, -1):
            ahead = _log_sum(follow + (local[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], ahead, 0)
        total = _log_sum(forward[:, 0] + backward[:, 0], 1)
        p = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = np.exp(
            forward[:, :-1, :, None] + follow + (local + backward)[:, 1:, None, :] - total[:, None, None, None]
        ) * real[:, 1:, None, None]
        weights += rate * (np.einsum("ntf,ntl->fl", x, y - p) / len(lines) - decay * weights)
        follow += rate * ((seen - pair.sum(axis=(0, 1))) / len(lines) - decay * follow)
    return Field(dict(zip(names, weights)), follow)


def viterbi(field: Field, sequences: list[list[list[str]]]) -> list[np.ndarray]:
    """The best labels of many feature sequences; those of similar length are decoded together, so little is padded."""
    order = sorted(range(len(sequences)), key=lambda k: len(sequences[k]))
    labels: dict[int, np.ndarray] = {}
    first = 0
    while first < len(order):
        stop = first + 1
        while stop < len(order) and (stop + 1 - first) * len(sequences[order[stop]]) <= WORDS_AT_ONCE:
            stop += 1
        labels |= zip(order[first:stop], _decode_together(field, [sequences[k] for k in order[first:stop]]))
        first = stop
    return [labels[k] for k in range(len(sequences))]


def _decode_together(field: Field, sequences: list[list[list[str]]]) -> list[np.ndarray]:
    length = max(map(len, sequences))
    local = np.zeros((len(sequences), length, 3))
    for row, words in enumerate(sequences):
        for k, found in enumerate(words):
            for f in found:
                if f in field.weights:
                    local[row, k] += field.weights[f]
    best, back = local[:, 0], np.zeros((len(sequences), length, 3), np.int64)
    sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
    for t in range(1, length):
        options = best[:, :, None] + field.follow
        back[:, t] = np.where((t < sizes)[:, None], options.argmax(axis=1), np.arange(3))
        best = np.where((t < sizes)[:, None], options.max(axis=1) + local[:, t], best)
    label = best.argmax(axis=1)
    out = np.zeros((len(sequences), length), np.int64)
    for t in range(length - 1, -1, -1):
        out[:, t] = label
        label = back[np.arange(len(sequences)), t, label] if t else label
    return [row[:n] for row, n in zip(out, sizes)]


def _sequences(text: str) -> list[list[re.Match]]:
    """Runs of words around those that hold a digit or a sign of assignment."""
    words = list(_WORD.finditer(text))
    runs, upto = [], -1
    for k, m in enumerate(words):
        if _CANDIDATE.search(m[0]):
            if runs and k - CONTEXT <= upto:
                runs[-1] += words[upto + 1 : k + CONTEXT + 1]
            else:
                runs.append(words[max(0, k - CONTEXT) : k + CONTEXT + 1])
            upto = min(k + CONTEXT, len(words) - 1)
    return runs


def _value_span(m: re.Match) -> tuple[int, int]:
    """Where the value lies in a word such as ``name="value".``"""
    start = m.start() + (m[0].rstrip("=").rfind("=") + 1)
    while start < m.end() - 1 and m.string[start] in "\"'(":
        start += 1
    end = m.end()
    while end > start + 1 and m.string[end - 1] in "\"').,;:":
        end -= 1
    return start, end


def find_personal_data(field: Field, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """All spans (kind, start, end) of each text: the patterns' own, then secrets apart from them."""
    found = [find_patterns(text) for text in texts]
    runs = [(k, run) for k, text in enumerate(texts) for run in _sequences(text)]
    spelled = [[m[0] for m in run] for _, run in runs]
    labels = viterbi(field, [[features(words, i) for i in range(len(words))] for words in spelled])
    for (k, run), label in zip(runs, labels):
        for m in (run[i] for i in np.flatnonzero(label == SECRET)):
            start, end = _value_span(m)
            if all(end <= a or b <= start for _, a, b in found[k]):
                found[k].append(("secret", start, end))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return [sorted(spans, key=lambda s: (order[s[0]], s[1])) for spans in found]


def _find(field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                marks = np.concatenate([[0], np.cumsum(_MARKED[data])])
                some = np.flatnonzero(marks[offsets[1:]] > marks[offsets[:-1]])
                spans = [[] for _ in range(len(part))]
                for k, found in zip(some, find_personal_data(field.value, part.column("text").take(pa.array(some)).to_pylist())):
                    spans[k] = [{"kind": a, "start": b, "stop": c} for a, b, c in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))),
                    ],
                    ["id", "spans"],
                )

    return run


def personal_data(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", field: Field | None = None
) -> DataFrame:
    """Personal data and secrets in every text: ``id`` and ``spans`` (kind, start, stop in characters).

    Kinds come in the order email, ip, card, phone, secret, each from left to right.  A null or empty text has no spans;
    repeated rows get the same ones.
    """
    shared = spark.sparkContext.broadcast(field or train())
    return map_arrow(
        id_and_text(docs, id_col, text_col), _find(shared), ["id"], "spans array<struct<kind:string,start:int,stop:int>>"
    )


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    Columns: ``doc_id``, the number of each kind (``n_email, n_ip, n_card, n_phone, n_secret``), ``base_sha256`` (of the
    spans found by patterns) and ``spans``, all of them as ``kind:start:end`` joined by commas.
    """
    found = personal_data(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select(
        F.col("id").alias("doc_id"), *map(number, PATTERNS), F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), number("secret"),
    )
