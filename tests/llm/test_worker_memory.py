"""What a task used does not stay with its Python worker."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow as pa

from tickvault.llm.common import made_once, map_arrow


def _use_memory(batches):
    for batch in batches:
        blocks = [np.ones(12_000) for _ in range(2_000)]  # 192 MB in blocks that the C library keeps when they are free
        made_once(np.ones, 12_000)  # stays for the next tasks and lies behind them
        del blocks
        yield pa.RecordBatch.from_arrays([pa.array([os.getpid()] * len(batch))], ["pid"])


def _megabytes(pid: int) -> float:
    return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_worker_gives_its_memory_back_after_a_task(spark):
    pid = map_arrow(spark.range(1, numPartitions=1), _use_memory, [], "pid bigint").collect()[0]["pid"]
    until = time.time() + 10
    while (left := _megabytes(pid)) > 200 and time.time() < until:
        time.sleep(0.1)
    assert left <= 200
