"""Memory of Python workers, which outlive the tasks that needed it."""

from __future__ import annotations

import ctypes


def give_back() -> None:
    """Return freed memory to the system, where the C library can do so.

    Spark keeps its Python workers for later stages, and an allocator keeps
    what they freed.  Called once at the end of a task, this takes some
    milliseconds.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
