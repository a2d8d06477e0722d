"""Cutting bytes into distinct runs.  All texts are made up."""

import time

import numpy as np
import pyarrow as pa

from tickvault.llm.text_words import distinct_runs


def seconds(run):
    """The least processor time of three tries."""
    found = []
    for _ in range(3):
        start = time.process_time()
        run()
        found.append(time.process_time() - start)
    return min(found)


def test_runs_are_cut_faster_than_arrow_values_are_turned_into_python_ones():
    words = [f"wörd{n}".encode() for n in range(200_000)]
    data = np.frombuffer(b"".join(words * 2), np.uint8)
    start = np.cumsum([0, *map(len, words * 2)])[:-1]
    code, runs = distinct_runs(data, start)
    assert runs == words and code.tolist() == [*range(len(words))] * 2
    values = pa.array(words, pa.large_binary())
    assert seconds(lambda: distinct_runs(data, start)) < seconds(values.to_pylist)


def test_no_bytes_have_no_runs():
    code, runs = distinct_runs(np.zeros(0, np.uint8), np.zeros(0, np.int64))
    assert len(code) == 0 and runs == []
