"""The token file format: fixed-width, bit-packed token ids in independently readable blocks.

All numbers are little-endian. A file contains these sections, in order:

==============  ==========================================================================================
blocks          ``block_ids`` ids each (the last may have fewer), LSB first, padded to a multiple of 8 ids
block offsets   uint64: the byte offset of each block, followed by the end offset of the last block
documents       per document: id (int64), id validity flag (1 byte), end offset in tokens (int64)
trailer         block and document counts (uint64), ``block_ids`` and bit width (uint32), 8 magic bytes
==============  ==========================================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from tillrank.llm.tokenizing import ID_TYPE

BLOCK_IDS = 4096

_MAGIC = b"TOKBITS1"
_TRAILER = struct.Struct("<QQII8s")
_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])

# A group of eight ids is byte-aligned at any bit width, so each id has a fixed bit offset within its group.
_GROUP_SIZE = 8


def bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to represent ``vocab_size`` distinct ids."""
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits (1 to 32)."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"the id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    words = np.zeros((len(groups), -(-bits // 8)), "<u8")
    for lane in range(_GROUP_SIZE):
        word_index, shift = divmod(lane * bits, 64)
        values = groups[:, lane].astype(np.uint64)
        words[:, word_index] |= values << shift
        if shift + bits > 64:
            words[:, word_index + 1] |= values >> (64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Unpack bit-packed ids, including the zero padding in the last group."""
    padded = data + bytes(bits + 8)
    groups = np.empty((len(data) // bits, _GROUP_SIZE), ID_TYPE)
    for lane in range(_GROUP_SIZE):
        byte_offset, shift = divmod(lane * bits, 8)
        windows = np.ndarray(
            len(groups), "<u8", padded, offset=byte_offset, strides=(bits,)
        )
        groups[:, lane] = (windows >> shift) & (2**bits - 1)
    return groups.ravel()


class TokenFileWriter:
    """Appends documents to an output stream, buffering only the index and one partial block in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int = BLOCK_IDS):
        if block_ids <= 0 or block_ids % _GROUP_SIZE:
            raise ValueError(f"block_ids must be a positive multiple of {_GROUP_SIZE}")
        self.stream = stream
        self.bits = bits
        self.block_ids = block_ids
        self.n_documents = self.n_tokens = 0
        self._pending = np.empty(0, ID_TYPE)
        self._documents: list[bytes] = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        index = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        index["doc_id"] = doc_ids.fill_null(0).to_numpy()
        index["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        index["end"] = self.n_tokens + offsets[1:]
        self._documents.append(index.tobytes())
        self.n_documents += len(index)
        self.n_tokens += len(token_ids)
        pending = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            pending, [len(pending) - len(pending) % self.block_ids]
        )
        self.stream.write(pack(full_blocks, self.bits))

    def finish(self) -> None:
        """Flush the last block, then write the index and trailer."""
        self.stream.write(pack(self._pending, self.bits))
        end = self.stream.tell()
        block_starts = np.arange(0, end, self.block_ids * self.bits // 8)
        self.stream.write(np.append(block_starts, end).astype(_OFFSET_DTYPE).tobytes())
        self.stream.write(b"".join(self._documents))
        self.stream.write(
            _TRAILER.pack(
                len(block_starts), self.n_documents, self.block_ids, self.bits, _MAGIC
            )
        )


class TokenFileReader:
    """Random-access reader for an open token file. Document ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        trailer_start = max(0, file.size() - _TRAILER.size)
        trailer = file.read_at(_TRAILER.size, trailer_start)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, self.block_ids, self.bits, _ = _TRAILER.unpack(trailer)
        offset_bytes = (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        index_bytes = offset_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        index = file.read_at(index_bytes, trailer_start - index_bytes)
        self._block_offsets = np.frombuffer(index[:offset_bytes], _OFFSET_DTYPE)
        documents = np.frombuffer(index[offset_bytes:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = np.concatenate([[0], documents["end"]])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        first_block, n_skipped = divmod(start, self.block_ids)
        begin, end = self._block_offsets[
            [first_block, -(-stop // self.block_ids)]
        ].tolist()
        return unpack(self.file.read_at(end - begin, begin), self.bits)[
            n_skipped : n_skipped + stop - start
        ]
