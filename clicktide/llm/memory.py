"""Limit memory growth in the Python workers that Spark reuses across tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")


def release_memory() -> None:
    """Return memory freed by this process to the operating system.

    Arrow and glibc otherwise retain it, which leaves the worker at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def releasing_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, releasing unused memory before the first and after the last."""
    release_memory()
    yield from batches
    release_memory()
