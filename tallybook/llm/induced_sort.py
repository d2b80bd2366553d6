"""Build the suffix array of one shard by induced sorting with disk-backed priority queues.

Based on Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013). A
suffix is *S-type* (small) if it sorts before the next suffix in the text, and *L-type* (large)
otherwise. An *LMS* (leftmost S-type, or S-star) suffix is an S-type suffix that follows an L-type
one. Given the sorted LMS suffixes, an ascending pass induces the order of all L-type suffixes and a
descending pass that of all S-type ones. The LMS suffixes are sorted by naming each LMS substring
with its rank and recursively sorting the reduced text.

Each queue entry packs into 64 bits a position and the length of its longest common prefix (LCP)
with the previous entry. LCPs are induced along with the suffix order of the input bytes; recursive
levels need only the order. Entries are processed in batches: each priority, or *lane*, identifies
one suffix type within a *bucket*, which holds one frequent symbol or a bounded number of rare ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallybook.llm.rows import find_run_starts
from tallybook.llm.workspace import DiskQueue, Workspace

_PREFIX_BITS = 8
_UNKNOWN_PREFIX = (1 << _PREFIX_BITS) - 1
MAX_PREFIX = _UNKNOWN_PREFIX - 1
_LARGE, _SMALL = 0, 1


def iter_suffixes_descending(
    text: np.ndarray, max_lcp: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of a byte array in descending order, in batches.

    Each batch holds the suffix positions and each suffix's LCP with the one yielded before it,
    capped at ``max_lcp``.
    """
    if len(text):
        level = _RecursionLevel(text, np.arange(257), workspace)
        for entries in level.sort(_CommonPrefixes(text, max_lcp, workspace)):
            yield entries >> _PREFIX_BITS, entries & _UNKNOWN_PREFIX


class _CommonPrefixes:
    """Computes the LCP field of packed queue entries."""

    def __init__(self, text: np.ndarray, max_lcp: int, workspace: Workspace) -> None:
        padded = chain(workspace.chunks(text), [np.zeros(max_lcp + 1, np.uint8)])
        padded = workspace.gather(padded, len(text) + max_lcp + 1, np.uint8)
        self._windows = sliding_window_view(padded, max_lcp + 1)
        self._length, self._limit = len(text), max_lcp

    def complete(self, batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Fill in unknown LCPs, and those at batch boundaries, by comparing the text directly."""
        last_position = self._length
        for entries in batches:
            entries[0] |= _UNKNOWN_PREFIX
            unknown = np.flatnonzero(entries & _UNKNOWN_PREFIX == _UNKNOWN_PREFIX)
            positions = entries[unknown] >> _PREFIX_BITS
            prev_positions = entries[unknown - 1] >> _PREFIX_BITS
            prev_positions[0], last_position = (
                last_position,
                entries[-1] >> _PREFIX_BITS,
            )
            mismatches = self._windows[positions] != self._windows[prev_positions]
            mismatches[:, -1] = True
            lcps = np.minimum(
                mismatches.argmax(axis=1),
                self._length - np.maximum(positions, prev_positions),
            )
            entries[unknown] = positions << _PREFIX_BITS | lcps
            yield entries

    def induce(self, entries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return the capped LCPs of induced entries: the minimum LCP between their sources, plus 1."""
        min_lcps = np.minimum.reduceat(
            np.append(entries, 0).astype(np.uint8), sources + 1
        )
        return np.minimum(np.roll(min_lcps, 1) + 1, self._limit)


class _RecursionLevel:
    """Sorts the text at one recursion level. ``bucket_edges`` holds each bucket's first symbol."""

    def __init__(
        self, text: np.ndarray, bucket_edges: np.ndarray, workspace: Workspace
    ) -> None:
        self._text, self._workspace = text, workspace
        self._has_one_symbol = np.diff(bucket_edges) == 1
        self._lanes = workspace.array(
            len(text), np.min_scalar_type(2 * len(bucket_edges))
        )
        next_is_s_type = False
        for start in reversed(range(0, len(text), workspace.chunk)):
            symbols = text[start : start + workspace.chunk]
            next_symbols = np.append(
                symbols[1:], text[min(start + len(symbols), len(text) - 1)]
            )
            # A run of equal symbols shares one suffix type, determined by the next different symbol.
            run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
            run_is_s_type = np.append(symbols < next_symbols, next_is_s_type)[run_ends]
            is_s_type = np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1))[:-1]
            buckets = np.searchsorted(bucket_edges, symbols, "right") - 1
            self._lanes[start : start + len(symbols)] = 2 * buckets + is_s_type
            next_is_s_type = is_s_type[0]

    def sort(self, prefixes: _CommonPrefixes | None = None) -> Iterator[np.ndarray]:
        """Return batches of packed entries for all suffixes, in descending order."""
        return self._induce(self._sorted_stars(), prefixes)

    def _stars_among(self, batches: Iterable[np.ndarray]) -> np.ndarray:
        lms_batches = (
            pos[(pos > 0) & (self._lanes[pos] & 1 > self._lanes[pos - 1] & 1)]
            for pos in batches
        )
        return self._workspace.gather(lms_batches, len(self._text) // 2)

    def _sorted_stars(self) -> np.ndarray:
        workspace = self._workspace
        length = len(self._text)
        starts = range(0, length, workspace.chunk)
        lms_positions = self._stars_among(
            np.arange(start, min(start + workspace.chunk, length)) for start in starts
        )
        if len(lms_positions) < 2:
            return lms_positions
        # Inducing from unsorted LMS positions sorts them by their LMS substrings.
        sorted_lms = self._stars_among(
            batch >> _PREFIX_BITS for batch in self._induce(lms_positions)
        )[::-1]
        names = self._name(lms_positions, sorted_lms)
        if (max_name := names[sorted_lms[-1] // 2]) == len(lms_positions) - 1:
            return sorted_lms

        name_chunks = (names[pos // 2] for pos in workspace.chunks(lms_positions))
        reduced_text = workspace.gather(name_chunks, len(lms_positions), names.dtype)
        # Sample bucket edges at even intervals. A name sampled twice is frequent and gets its own bucket.
        samples = names[sorted_lms[:: max(workspace.chunk // 8, 4)] // 2]
        bucket_edges = np.union1d(
            samples, np.append(samples[1:][samples[1:] == samples[:-1]], max_name) + 1
        )
        batches = _RecursionLevel(reduced_text, bucket_edges, workspace).sort()
        descending = (lms_positions[batch >> _PREFIX_BITS] for batch in batches)
        return workspace.gather(descending, len(lms_positions))[::-1]

    def _name(self, lms_positions: np.ndarray, sorted_lms: np.ndarray) -> np.ndarray:
        """Return the dense rank of each LMS substring, indexed by ``position // 2``."""
        chunk_size = self._workspace.chunk
        dtype = np.min_scalar_type(-len(self._text) - 1)
        lengths, names = (
            self._workspace.array(len(self._text) // 2 + 1, dtype) for _ in range(2)
        )
        # The last substring reaches the end of the text. Its length stays zero, so it is unique.
        for start in range(0, len(lms_positions), chunk_size):
            positions = lms_positions[start : start + chunk_size + 1]
            lengths[positions[:-1] // 2] = np.diff(positions) + 1
        for start in range(0, len(lms_positions), chunk_size):
            positions = sorted_lms[start : start + chunk_size + 1]
            chunk_lengths = lengths[positions // 2]
            differs = chunk_lengths[1:] != chunk_lengths[:-1]
            pending, offset = np.flatnonzero(~differs), 0
            while len(pending):
                mismatches = (
                    self._text[positions[pending] + offset]
                    != self._text[positions[pending + 1] + offset]
                )
                differs[pending[mismatches]] = True
                offset += 1
                pending = pending[~mismatches & (chunk_lengths[pending] > offset)]
            names[positions[1:] // 2] = names[positions[0] // 2] + np.cumsum(differs)
        return names

    def _induce(
        self, lms_positions: np.ndarray, prefixes: _CommonPrefixes | None = None
    ) -> Iterator[np.ndarray]:
        workspace = self._workspace
        seeds = (
            pos << _PREFIX_BITS | _UNKNOWN_PREFIX
            for pos in workspace.chunks(lms_positions)
        )
        ascending = self._sweep(
            prefixes.complete(seeds) if prefixes else seeds, _LARGE, prefixes
        )
        l_type_batches = (
            batch[self._lanes[batch >> _PREFIX_BITS] & 1 == _LARGE]
            for batch in ascending
        )
        # After reversing, each entry takes the LCP of its former successor.
        reversed_batches = (
            batch & ~_UNKNOWN_PREFIX | np.roll(batch & _UNKNOWN_PREFIX, 1)
            for batch in workspace.chunks(
                workspace.gather(l_type_batches, len(self._text))[::-1]
            )
        )
        return self._sweep(reversed_batches, _SMALL, prefixes)

    def _sweep(
        self,
        seeds: Iterable[np.ndarray],
        suffix_type: int,
        prefixes: _CommonPrefixes | None,
    ) -> Iterator[np.ndarray]:
        """Induce the entries of ``suffix_type`` from ``seeds`` and yield both in merged order."""
        direction = 1 if suffix_type == _LARGE else -1

        def enqueue(entries: np.ndarray, lanes: np.ndarray) -> None:
            starts = find_run_starts(lanes)
            entries[starts] |= _UNKNOWN_PREFIX
            bounds = [*starts.tolist(), len(entries)]
            for lane, start, stop in zip(lanes[starts].tolist(), bounds, bounds[1:]):
                queue.push(direction * lane, entries[start:stop])

        def drain_queue() -> Iterator[np.ndarray]:
            while queue:
                bucket = direction * queue.lowest() // 2
                if self._has_one_symbol[bucket]:
                    yield queue.pop(queue.lowest())
                else:
                    lane = 2 * bucket + suffix_type
                    popped = queue.pop_all(direction * lane), queue.pop_all(
                        direction * (lane ^ 1)
                    )
                    yield self._settle(*popped, lane, direction)

        with closing(DiskQueue(self._workspace)) as queue:
            # The implicit end-of-text sentinel sorts first and induces the last suffix.
            last_suffix = (
                [np.array([len(self._text) - 1 << _PREFIX_BITS])]
                if suffix_type == _LARGE
                else []
            )
            for entries in chain(last_suffix, seeds):
                lanes = self._lanes[entries >> _PREFIX_BITS]
                order = np.argsort(lanes, kind="stable")
                enqueue(entries[order], lanes[order])
            for batch in (
                prefixes.complete(drain_queue()) if prefixes else drain_queue()
            ):
                prev_positions = (batch >> _PREFIX_BITS) - 1
                lanes, bucket = (
                    self._lanes[prev_positions],
                    self._lanes[prev_positions[0] + 1] // 2,
                )
                should_induce = (lanes & 1 == suffix_type) & (prev_positions >= 0)
                if not self._has_one_symbol[bucket]:
                    should_induce &= lanes // 2 != bucket
                if len(sources := np.flatnonzero(should_induce)):
                    sources = sources[np.argsort(lanes[sources], kind="stable")]
                    lcps = (
                        prefixes.induce(batch, sources) if prefixes else _UNKNOWN_PREFIX
                    )
                    enqueue(
                        prev_positions[sources] << _PREFIX_BITS | lcps, lanes[sources]
                    )
                yield batch

    def _settle(self, queued: np.ndarray, seeds: np.ndarray, lane: int, direction: int):
        """Sort a multi-symbol bucket, including all entries induced within the bucket."""
        num_popped = len(queued) + len(seeds)
        positions = [np.append(queued, seeds) >> _PREFIX_BITS]
        source_batches = [np.arange(num_popped)]
        num_entries = 0
        while len(prev_positions := positions[-1] - 1):
            inducing_indices = np.flatnonzero(
                (self._lanes[prev_positions] == lane) & (prev_positions >= 0)
            )
            positions.append(prev_positions[inducing_indices])
            source_batches.append(num_entries + inducing_indices)
            num_entries += len(prev_positions)
        positions = np.concatenate(positions)
        sources = np.concatenate(source_batches)

        # Within each symbol, queued entries come first, then locally induced entries, then seeds.
        symbols = direction * self._text[positions]
        symbols = (symbols - symbols.min()).astype(np.min_scalar_type(np.ptp(symbols)))
        order = np.r_[: len(queued), num_popped:num_entries, len(queued) : num_popped]
        order = order[np.argsort(symbols[order], kind="stable")]
        rank = np.empty_like(order)
        rank[order] = np.arange(num_entries)
        # Locally induced entries sort by their source's rank. Resolve chains by prefix doubling.
        slots = np.flatnonzero(order >= num_popped)
        sort_keys = symbols[order[slots]]
        while len(starts := find_run_starts(sort_keys)) < len(slots):
            induced = order[slots]
            rank[induced] = np.repeat(slots[starts], np.diff(starts, append=len(slots)))
            sort_keys = rank[induced] * num_entries + rank[sources[induced]]
            sources = sources[sources]
            order[slots], sort_keys = induced[np.argsort(sort_keys)], np.sort(sort_keys)
        return positions[order] << _PREFIX_BITS
