"""Release unused memory to the operating system."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release the freed memory that the Arrow and C allocators retain for reuse.

    Otherwise, a process that sits idle after a memory-intensive step holds that memory for the rest of the session,
    and it counts against the same limit as the session's JVM.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
