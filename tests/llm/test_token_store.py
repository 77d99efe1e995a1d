"""Exact round-trip tests for bit packing and the token store."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    serialize_ids,
    edge_case_rows,
    random_text,
    read_rows,
    token_ids,
)
from tests.support import LARGE_DATA_CONF, sorted_rows, settings
from tillrank.llm import plans, standard, token_store
from tillrank.llm.bit_packing import (
    TokenFileReader,
    TokenFileWriter,
    bit_width,
    pack,
    unpack,
)
from tillrank.llm.tokenizing import Encoder, resolve_tokenizer_path


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_packed_lsb_first_and_round_trip(bits):
    ids = np.array(
        [0, 2**bits - 1, *np.random.default_rng(bits).integers(2**bits, size=19)],
        np.uint32,
    )
    packed_int = sum(
        int(value) << (bits * position) for position, value in enumerate(ids)
    )
    assert pack(ids, bits) == packed_int.to_bytes(3 * bits, "little")
    assert unpack(pack(ids, bits), bits).tolist() == [*ids, 0, 0, 0]
    assert len(unpack(pack(ids[:0], bits), bits)) == 0


def test_bit_width_is_minimal_and_overflow_raises():
    assert [
        bit_width(vocab_size) for vocab_size in (1, 2, 3, 32000, 49408, 65536, 65537)
    ] == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8], np.uint32), 3)


def test_token_file_supports_arbitrary_range_reads():
    ids = np.arange(53, dtype=np.uint32) * 37
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits=11, block_ids=16)
    writer.append(pa.array([None, 4]), ids[:21], np.array([0, 1, 21]))
    writer.append(pa.array([5]), ids[21:], np.array([0, 32]))
    writer.finish()
    content = stream.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.offsets.tolist()) == (
        [None, 4, 5],
        [0, 1, 21, 53],
    )
    assert all(
        (reader.ids(start, stop) == ids[start:stop]).all()
        for stop in range(54)
        for start in range(stop + 1)
    )
    with pytest.raises(IndexError):
        reader.ids(0, 54)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize(
    "name, by_word", [(standard.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer(name, by_word):
    texts = [text for _, text, _ in edge_case_rows()]
    for _ in range(2):
        ids, offsets = Encoder(resolve_tokenizer_path(name), 3, by_word).encode(
            pa.array(texts)
        )
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
            token_ids(text, 3, name) for text in texts
        ]


def test_plan_round_trips_all_documents_in_order(spark, corpus):
    encoded = [(doc_id, token_ids(text, 1)) for doc_id, text in read_rows(corpus)]
    with settings(spark, LARGE_DATA_CONF):
        rows = sorted(
            plans.bit_packed_tokens(spark, corpus).collect(), key=lambda row: row.start
        )
    expected = [
        (doc_id, len(ids), zlib.crc32(serialize_ids(ids))) for doc_id, ids in encoded
    ]
    assert sorted_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows]
    ) == sorted_rows(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert rows == sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def test_store_is_compact_and_ignores_orphan_file_from_failed_task(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, random_text(doc_id, 900)) for doc_id in range(40)]
    )
    store_dir = tmp_path / "the store"
    with settings(spark, LARGE_DATA_CONF):
        token_store.write_tokens(docs, str(store_dir), standard.build_encoder(1))
    part_files = list(store_dir.glob("*.tokens"))
    (store_dir / "part-000001-lost.tokens").write_bytes(
        part_files[0].read_bytes()[:100]
    )
    stored_rows = token_store.read_tokens(spark, str(store_dir)).collect()
    assert len(part_files) > 4 and len(stored_rows) == 40
    assert sum(path.stat().st_size for path in part_files) < 2.05 * sum(
        row.n_tokens for row in stored_rows
    )
    with pytest.raises(FileExistsError):
        token_store.write_tokens(docs, str(store_dir), standard.build_encoder(1))


def test_range_read_skips_files_outside_token_range(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id, 40)) for doc_id in range(40)]
    store_dir = tmp_path / "store"
    with settings(spark, LARGE_DATA_CONF):
        token_store.write_tokens(
            documents(spark, rows),
            str(store_dir),
            standard.build_encoder(1),
            block_ids=64,
        )
    stream = [token for _, text in rows for token in token_ids(text, 1)]
    midpoint = len(stream) // 2

    def read_range(start, stop):
        return b"".join(
            row.ids
            for row in sorted(
                token_store.read_token_range(
                    spark, str(store_dir), start, stop
                ).collect()
            )
        )

    assert read_range(-5, len(stream) + 5) == serialize_ids(stream)
    assert (
        read_range(midpoint, midpoint)
        == read_range(len(stream), len(stream) + 9)
        == b""
    )
    # Deliberately corrupt the last file to verify that it is not read.
    max(store_dir.glob("*.tokens")).write_bytes(b"damaged")
    assert read_range(70, midpoint) == serialize_ids(stream[70:midpoint])
