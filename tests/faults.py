"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after_writing(table: str, skip: int = 0) -> Iterator[None]:
    """Inject a failure after a write to ``table`` and assert that the block raises it.

    The first ``skip`` writes succeed. The next one writes its files and then raises.
    """
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_then_fail(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        if path.split("/")[-2].endswith(table):
            written_paths.append(path)
            if len(written_paths) > skip:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        yield
