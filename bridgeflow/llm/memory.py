"""Returns a task's memory to the system, since Python workers live on between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def frees_memory(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step`` over a task's batches, after which freed memory goes back to the system.

    Allocators keep what was freed for later use.  With many small arrays that can be hundreds
    of megabytes in each worker, which the executor's other workers then lack.
    """
    @wraps(step)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from step(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run


def each_batch(convert: Callable[..., pa.Array]) -> Callable[[Iterator], Iterator]:
    """``convert``, a function of one or more columns, over all batches of a task."""
    if convert.__code__.co_argcount == 1:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(convert, batches)
    else:
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                yield convert(*columns)
    return frees_memory(run)
