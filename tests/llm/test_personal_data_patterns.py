"""Patterns of personal data against their plain definitions, and time and memory on long runs.  All data are made up."""

import random
import re
import time
import tracemalloc

import numpy as np

from tickvault.llm import pii_crf
from tickvault.llm.pii_crf import PATTERNS, _passes, find_personal_data, find_patterns, train, viterbi

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_matches_equal_the_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "_", "@", ".", "@b.c", "x@d.com_", "7", "12", "10.0.0.1", "+", " ", "-", "é", "4111111111111111", "+49 (30) 1234567", "255", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = [(kind, *m.span()) for kind in PATTERNS for m in re.finditer(PLAIN[kind], text) if _passes(kind, m[0])]
        assert find_patterns(text) == want, text


def test_long_runs_take_time_in_proportion():
    start = time.process_time()
    find_patterns("1" * 300_000 + " " + "a." * 150_000 + " x@y")
    assert time.process_time() - start < 3


def test_one_long_run_does_not_widen_the_others(monkeypatch):
    field = train(steps=20)
    text = " ".join(f"{k}=" for k in range(15_000))
    tracemalloc.start()
    find_personal_data(field, [text] + ["the key is x9 today " + "word " * 20] * 1_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    rng = random.Random(2)
    names = list(field.weights)
    sequences = [[rng.choices(names, k=3) for _ in range(rng.randint(1, 30))] for _ in range(60)]
    together = viterbi(field, sequences)
    monkeypatch.setattr(pii_crf, "WORDS_AT_ONCE", 1)
    assert all(np.array_equal(a, b) for a, b in zip(together, viterbi(field, sequences), strict=True))
