"""Task-local arrays and priority queues that spill to disk when they exceed a memory limit.

Spill files are anonymous and are deleted when the task ends. Nothing else reads them, so a failed
task can simply be retried.
"""

from __future__ import annotations

import heapq
import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Workspace:
    """Scratch space where each array or queue over ``memory_bytes`` spills to ``folder`` if set."""

    folder: str | None
    memory_bytes: int

    @property
    def chunk(self) -> int:
        """The number of elements to process per chunk."""
        return max(self.memory_bytes // 128, 4)

    def chunks(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Iterate over an array in chunks."""
        return (
            values[start : start + self.chunk]
            for start in range(0, len(values), self.chunk)
        )

    def overflows(self, size_bytes: int) -> bool:
        """Return whether data of this size should spill to disk."""
        return self.folder is not None and size_bytes > self.memory_bytes

    def array(self, length: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it needs to spill."""
        if not self.overflows(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def gather(
        self, arrays: Iterable[np.ndarray], max_length: int, dtype=np.int64
    ) -> np.ndarray:
        """Concatenate ``arrays``, whose total length must not exceed ``max_length``."""
        values, length = self.array(max_length, dtype), 0
        for array in arrays:
            values[length : length + len(array)] = array
            length += len(array)
        return values[:length]


class DiskQueue:
    """A priority queue of 64-bit values with bulk push and pop. Ties are popped in FIFO order."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._heap: list[int] = []
        # Per priority: spilled pages (offset, size) of older values, and a buffer of newer ones.
        self._values: dict[int, tuple[list, bytearray]] = {}
        self._held_bytes = 0
        self._page_bytes = 8 * workspace.chunk
        self._file = None

    def __bool__(self) -> bool:
        return bool(self._values)

    def lowest(self) -> int:
        """Return the lowest priority with queued values."""
        while self._heap[0] not in self._values:
            heapq.heappop(self._heap)
        return self._heap[0]

    def push(self, priority: int, values: np.ndarray) -> None:
        """Enqueue ``values`` at the given priority."""
        if priority not in self._values:
            self._values[priority] = [], bytearray()
            heapq.heappush(self._heap, priority)
        self._values[priority][1].extend(values.data)
        self._held_bytes += values.nbytes
        if self._workspace.overflows(self._held_bytes):
            self._spill()

    def pop(self, priority: int) -> np.ndarray:
        """Dequeue up to one chunk of the oldest values at the given priority."""
        pages, buffer = self._values[priority]
        if pages:
            offset, size = pages.pop(0)
            self._file.seek(offset)
            page = bytearray(self._file.read(size))
        else:
            page = self._take_page(buffer)
        if not pages and not buffer:
            del self._values[priority]
        return np.frombuffer(page, np.int64)

    def pop_all(self, priority: int) -> np.ndarray:
        """Dequeue all values at the given priority, returning an empty array if there are none."""
        chunks = [np.empty(0, np.int64)]
        while priority in self._values:
            chunks.append(self.pop(priority))
        return np.concatenate(chunks)

    def close(self) -> None:
        """Close the spill file, if any."""
        if self._file:
            self._file.close()

    def _take_page(self, buffer: bytearray) -> bytearray:
        page = buffer[: self._page_bytes]
        del buffer[: len(page)]
        self._held_bytes -= len(page)
        return page

    def _spill(self) -> None:
        """Spill buffers to disk, those needed last first, until half the memory budget is free."""
        self._file = self._file or tempfile.TemporaryFile(dir=self._workspace.folder)
        self._file.seek(0, os.SEEK_END)
        for priority in sorted(self._values, reverse=True):
            pages, buffer = self._values[priority]
            while buffer:
                pages.append(
                    (self._file.tell(), self._file.write(self._take_page(buffer)))
                )
            if not self._workspace.overflows(2 * self._held_bytes):
                return
