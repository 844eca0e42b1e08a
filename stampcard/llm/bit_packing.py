"""A file format that bit-packs token IDs at the minimum width for the vocabulary.

All numbers are little-endian. A shard contains, in order:

    blocks          ``block_ids`` IDs each (the last may have fewer), least significant bit first
    block offsets   int64: the byte offset of each block, then the end offset of the last
    document IDs    int64, ascending
    document starts int64: the token offset of each document, then the total token count
    footer          magic, bits per ID, IDs per block, token count, document count
"""

import os
import struct
from typing import BinaryIO

import numpy as np

from stampcard.llm.buffers import lengths_to_offsets
from stampcard.llm.tokenizing import ID_TYPE

MAGIC = b"BITPACK1"
FOOTER_FORMAT = "<8sIIQQ"
INDEX_TYPE = np.dtype("<i8")
IDS_PER_BLOCK = 4096

# Groups of eight IDs are byte-aligned at any width, so every eighth ID has the same bit offset.
LANES = 8


def get_bit_width(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack IDs into ``bit_width`` bits each, zero-padded to a multiple of eight IDs."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"the id {ids.max()} does not fit into {bit_width} bits")
    groups = np.pad(ids, (0, -len(ids) % LANES)).reshape(-1, LANES)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bit_width, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack the output of ``pack`` into IDs, including the zero padding."""
    n_groups = len(packed) // bit_width
    padded = packed + bytes(bit_width + 8)
    ids = np.empty((n_groups, LANES), ID_TYPE)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(n_groups, "<u8", padded, first_byte, (bit_width,))
        ids[:, lane] = (words >> shift) & ((1 << bit_width) - 1)
    return ids.ravel()


class ShardWriter:
    """Writes documents to a stream, buffering less than one block of token IDs."""

    def __init__(self, stream: BinaryIO, bit_width: int):
        self._stream, self._bits = stream, bit_width
        self._waiting = np.empty(0, ID_TYPE)
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(lengths)
        self.n_tokens += len(ids)
        ids = np.concatenate((self._waiting, ids))
        blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % IDS_PER_BLOCK])
        self._stream.write(pack(blocks, self._bits))

    def finish(self) -> tuple[int, int]:
        """Write the final block, index and footer, and return the first and last document IDs."""
        self._stream.write(pack(self._waiting, self._bits))
        block_offsets = np.arange(0, self.n_tokens, IDS_PER_BLOCK) * self._bits // 8
        doc_ids = np.concatenate(self._doc_ids)
        starts = lengths_to_offsets(np.concatenate(self._lengths))
        index = np.concatenate((block_offsets, [self._stream.tell()], doc_ids, starts))
        self._stream.write(index.astype(INDEX_TYPE).tobytes())
        footer = MAGIC, self._bits, IDS_PER_BLOCK, self.n_tokens, len(doc_ids)
        self._stream.write(struct.pack(FOOTER_FORMAT, *footer))
        return int(doc_ids[0]), int(doc_ids[-1])


class ShardReader:
    """Random-access reader for a shard in any seekable stream. Does not require a Spark session."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(-struct.calcsize(FOOTER_FORMAT), os.SEEK_END)
        footer = struct.unpack(FOOTER_FORMAT, stream.read())
        magic, self.bits, self._block_ids, self.n_tokens, n_docs = footer
        if magic != MAGIC:
            raise ValueError("this is not a complete shard of packed ids")
        n_offsets = -(-self.n_tokens // self._block_ids) + 1
        index_offset = (
            footer_offset - (n_offsets + 2 * n_docs + 1) * INDEX_TYPE.itemsize
        )
        index = np.frombuffer(self._bytes(index_offset, footer_offset), INDEX_TYPE)
        self._blocks, self.doc_ids, self.starts = np.split(
            index, [n_offsets, n_offsets + n_docs]
        )

    def _bytes(self, start: int, stop: int) -> bytes:
        self._stream.seek(int(start))
        return self._stream.read(int(stop - start))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start}:{stop} is not within the shard's {self.n_tokens} ids"
            )
        first_block, offset = divmod(start, self._block_ids)
        packed = self._bytes(
            self._blocks[first_block], self._blocks[-(-stop // self._block_ids)]
        )
        return unpack(packed, self.bits)[offset : offset + stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        position = np.searchsorted(self.doc_ids, doc_id)
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.starts[position], self.starts[position + 1])
