"""Arrow arrays on their way through Python functions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def in_runs(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The batches in runs of few rows.

    Spark sends thousands of rows at once. What a function makes of them in Python takes many
    times their size, so it had better see few at a time. Python workers live on after a task;
    what they no longer need goes back to the machine.
    """
    for batch in batches:
        for start in range(0, max(len(batch), 1), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
