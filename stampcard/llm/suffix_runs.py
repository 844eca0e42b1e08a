"""Suffix extraction, partitioning, serialization and sorting within a single task.

Only the first ``width`` bytes of a suffix are compared. The substring with the minimum hash in
that window is the suffix's anchor (its minimizer), so equal suffixes have equal anchors. Suffixes
are ordered by anchor, bytes, document and position. Consecutive suffixes usually share an anchor
and are shuffled as a single run, which costs a few bytes per suffix instead of ``width``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from stampcard.llm.buffers import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from stampcard.llm.multikey_sort import PADDING, sort_strings
from stampcard.llm.shingles import HASH_MULTIPLIER

TILE_SIZE = 1 << 15
SUFFIXES_PER_SORT = 1 << 17
POSITION_BYTES = 16


def anchor_bytes(width: int) -> int:
    return max(1, width // 4 - 1)


def _find_anchors(data: np.ndarray, count: int, width: int) -> np.ndarray:
    """Return the anchor offsets of the first ``count`` suffixes, choosing the leftmost on ties."""
    length = anchor_bytes(width)
    n_candidates = width - length + 1
    hashes = np.zeros(count + n_candidates - 1, np.uint64)
    words = np.ndarray(len(hashes) + length - 1, "<u8", data, strides=(1,)).copy()
    for offset in range(0, length, 8):
        hashes += words[offset : offset + len(hashes)] << 8 * max(
            0, offset + 8 - length
        )
        hashes *= HASH_MULTIPLIER
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < n_candidates:
        step = min(window_size, n_candidates - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return minima.astype(np.uint32)


def _to_sort_keys(*parts: np.ndarray) -> np.ndarray:
    """Concatenate byte matrices into one key per row, which numpy compares lexicographically."""
    rows = np.ascontiguousarray(np.hstack(parts))
    return rows.view(f"S{rows.shape[1]}").ravel()


def _group_sizes(is_group_start: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.flatnonzero(is_group_start), len(is_group_start)))


@dataclass(frozen=True)
class Runs:
    """Runs of ``count`` consecutive suffixes, each beginning at offset ``start`` in a document.

    ``at`` is the run's byte offset in ``data``. ``anchor`` is relative to the run's first byte.
    """

    width: int
    data: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    at: np.ndarray

    @classmethod
    def of_texts(cls, doc_ids: np.ndarray, texts: pa.Array, width: int) -> "Runs":
        """Build runs from each text's suffixes of at least ``width`` bytes, in corpus order."""
        data, offsets = get_bytes_and_offsets(texts)
        data = np.concatenate((data, np.zeros(width, np.uint8), PADDING))
        ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[offsets] = is_boundary[ends] = True
        anchors, previous_anchor = [], -1
        for tile_start in range(0, len(is_boundary), TILE_SIZE):
            tile = is_boundary[tile_start : tile_start + TILE_SIZE]
            tile_anchors = _find_anchors(
                data[tile_start:], len(tile), width
            ) + np.int64(tile_start)
            tile |= np.diff(tile_anchors, prepend=previous_anchor) != 0
            anchors.append(tile_anchors[tile])
            previous_anchor = tile_anchors[-1]
        bounds = np.flatnonzero(is_boundary)
        pos = bounds[:-1]
        anchors = np.concatenate(anchors)[:-1]
        doc = np.searchsorted(offsets, pos, "right") - 1
        runs = cls(
            width,
            data,
            doc_ids[doc],
            pos - offsets[doc],
            np.diff(bounds),
            anchors - pos,
            pos,
        )
        return runs[pos < ends[doc]].in_corpus_order()

    @classmethod
    def of_keys(cls, keys: np.ndarray, width: int) -> "Runs":
        """Decode the output of ``sort_keys`` into single-suffix runs."""
        rows = keys.view(np.uint8).reshape(-1, keys.itemsize)
        anchor_len = anchor_bytes(width)
        positions = rows[:, -POSITION_BYTES:].copy().view(">u8") ^ np.uint64(1 << 63)
        doc_id, start = positions.astype(np.int64).T
        anchor = np.array(
            [bytes(row[anchor_len:]).find(bytes(row[:anchor_len])) for row in rows],
            np.int64,
        )
        offsets = anchor_len + keys.itemsize * np.arange(len(keys))
        return cls(
            width,
            np.append(rows, PADDING),
            doc_id,
            start,
            np.ones_like(offsets),
            anchor,
            offsets,
        )

    @classmethod
    def of_blocks(cls, blocks: Iterable[bytes], width: int) -> "Runs":
        tables = [np.empty((4, 0), np.int64)]
        data = bytearray()
        for block in map(zstandard.decompress, blocks):
            n_runs = int.from_bytes(block[:8], "little")
            byte_planes = np.frombuffer(block, np.uint8, 32 * n_runs, 8).reshape(
                32, n_runs
            )
            tables.append(byte_planes.T.copy().view("<i8").T)
            data += block[8 + byte_planes.size :]
        data += PADDING.tobytes()
        doc_id, start, count, anchor = np.hstack(tables)
        offsets = lengths_to_offsets(count + width - 1)[:-1]
        runs = cls(
            width, np.frombuffer(data, np.uint8), doc_id, start, count, anchor, offsets
        )
        return runs.in_corpus_order()

    def __getitem__(self, index: np.ndarray | slice) -> "Runs":
        columns = self.doc_id, self.start, self.count, self.anchor, self.at
        return Runs(self.width, self.data, *(column[index] for column in columns))

    @property
    def length(self) -> np.ndarray:
        return self.count + self.width - 1

    def in_corpus_order(self) -> "Runs":
        return self[np.lexsort((self.start, self.doc_id))]

    def spans(self) -> np.ndarray:
        """Return the covered byte ranges as (doc_id, start, end) rows, merging adjacent runs."""
        runs = self.in_corpus_order()
        is_boundary = np.ones(len(runs.at) + 1, bool)
        is_boundary[1:-1] = runs.doc_id[1:] != runs.doc_id[:-1]
        is_boundary[1:-1] |= np.diff(runs.start) > runs.count[:-1]
        first = runs[is_boundary[:-1]]
        last = runs[is_boundary[1:]]
        return np.column_stack((first.doc_id, first.start, last.start + last.length))

    def singles(self) -> "Runs":
        """Expand the runs into one run per suffix."""
        expanded = self[np.repeat(np.arange(len(self.at)), self.count)]
        shift = concat_ranges(np.zeros_like(self.count), self.count)
        columns = (
            expanded.start + shift,
            np.ones_like(shift),
            expanded.anchor - shift,
            expanded.at + shift,
        )
        return Runs(self.width, self.data, expanded.doc_id, *columns)

    def in_singles(self) -> Iterator["Runs"]:
        """Yield the result of ``singles`` in batches of bounded size."""
        return (
            self[chunk].singles()
            for chunk in slice_by_size(self.count, SUFFIXES_PER_SORT)
        )

    def _anchor_rows(self) -> np.ndarray:
        return sliding_window_view(self.data, anchor_bytes(self.width))[
            self.at + self.anchor
        ]

    def anchor_keys(self) -> np.ndarray:
        return _to_sort_keys(self._anchor_rows())

    def sort_keys(self) -> np.ndarray:
        """Return the full sort key of each run's first suffix."""
        positions = np.column_stack((self.doc_id, self.start)).view(
            np.uint64
        ) ^ np.uint64(1 << 63)
        prefixes = sliding_window_view(self.data, self.width)[self.at]
        return _to_sort_keys(
            self._anchor_rows(), prefixes, positions.astype(">u8").view(np.uint8)
        )

    def blocks(self, buckets: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield each bucket with its runs as one compressed block. Integers are byte-transposed."""
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        compressor = zstandard.ZstdCompressor(level=3)
        for bucket, indices in zip(
            bucket_ids.tolist(), np.split(order, starts)[1:], strict=True
        ):
            runs = self[indices]
            table = np.column_stack((runs.doc_id, runs.start, runs.count, runs.anchor))
            byte_planes = table.astype("<i8").view(np.uint8).T
            header = len(indices).to_bytes(8, "little") + byte_planes.tobytes()
            body = (
                self.data[concat_ranges(runs.at[chunk], runs.length[chunk])].tobytes()
                for chunk in slice_by_size(runs.length, 1 << 20)
            )
            yield bucket, compressor.compress(b"".join((header, *body)))

    def later_copies(self, group_sizes: np.ndarray | None = None) -> np.ndarray:
        """Flag runs that duplicate an earlier run. All suffixes of such a run are duplicates."""
        order, is_group_start = sort_strings(
            self.data, self.at, self.length, group_sizes
        )
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = ~is_group_start
        return is_duplicate

    def repeats(self) -> Iterator[np.ndarray]:
        """Yield the ``spans`` of all suffixes that duplicate an earlier suffix.

        Runs are sorted by anchor first, and only ties are sorted by their bytes. Only distinct runs
        that share an anchor are expanded to sort their individual suffixes.
        """
        lengths = np.full(len(self.at), anchor_bytes(self.width))
        order, is_group_start = sort_strings(self.data, self.at + self.anchor, lengths)
        runs, sizes = self[order]._tied(_group_sizes(is_group_start))
        is_duplicate = runs.later_copies(sizes)
        yield runs[is_duplicate].spans()
        runs, sizes = runs[~is_duplicate]._tied(
            np.diff(lengths_to_offsets(~is_duplicate)[lengths_to_offsets(sizes)])
        )
        bounds = lengths_to_offsets(sizes)
        n_suffixes = np.diff(lengths_to_offsets(runs.count)[bounds])
        for groups in slice_by_size(n_suffixes, SUFFIXES_PER_SORT):
            suffixes = runs[bounds[groups.start] : bounds[groups.stop]].singles()
            yield suffixes[suffixes.later_copies(n_suffixes[groups])].spans()

    def _tied(self, sizes: np.ndarray) -> tuple["Runs", np.ndarray]:
        return self[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
