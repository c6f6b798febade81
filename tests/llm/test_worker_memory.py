"""Test that operators limit Python worker count and memory usage, since workers outlive their tasks."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.core import rdd

from tests.llm.corpus import make_documents
from tillhouse.llm.exact_dedup import flag_duplicate_candidates
from tillhouse.llm.texts import with_memory_release


def get_rss_mib() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024
    )


def test_task_releases_fragmented_heap_memory():
    def fragment_heap(batches):
        blocks = [np.ones(4096) for _ in range(8192)]
        yield get_rss_mib(), blocks[::-64]

    ((peak_rss_mib, results),) = with_memory_release(fragment_heap)(iter([]))
    assert peak_rss_mib - get_rss_mib() > 200
    assert all(block.all() for block in results)


def test_failed_task_restores_default_arrow_memory_pool():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(ZeroDivisionError):
        list(
            with_memory_release(lambda batches: (1 / batch for batch in batches))(
                iter([1, 0])
            )
        )
    assert pa.default_memory_pool().backend_name == original_backend


def test_duplicate_flagging_stages_each_use_one_rdd_worker_per_task(spark, monkeypatch):
    original_wrap_function = rdd._wrap_function
    calls = []

    def wrap_function_spy(*args):
        calls.append(args)
        return original_wrap_function(*args)

    monkeypatch.setattr(rdd, "_wrap_function", wrap_function_spy)
    rows = flag_duplicate_candidates(
        make_documents(spark, ["a", "b", "a"]), 1 / 1024
    ).collect()
    assert sorted(row.doc_id for row in rows if row.suspect) == [0, 2]
    assert len(calls) == 2
