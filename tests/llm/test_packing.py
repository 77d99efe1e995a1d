"""Test that vector best-fit packing preserves all tokens, respects capacity limits and wastes little space."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

from tests.llm.support import (
    documents,
    serialize_ids,
    random_text,
    read_rows,
    token_ids,
)
from tests.support import LARGE_DATA_CONF, sorted_rows, settings
from tillrank.llm import plans, standard
from tillrank.llm.packing import (
    SequenceCapacity,
    OpenSequences,
    assemble_sequences,
    pack_documents,
)


def lengths_by_sequence(rows) -> list[list[int]]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def test_plan_packs_all_chunks_with_near_optimal_sequence_count(spark, corpus):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(serialize_ids(ids[start : start + 2048])),
        )
        for doc_id, ids in (
            (doc_id, token_ids(text, 0)) for doc_id, text in read_rows(corpus)
        )
        for start in range(0, len(ids), 2048)
    ]
    rows = plans.best_fit_packing(spark, corpus).collect()
    assert sorted_rows([row[:5] for row in rows]) == sorted_rows(expected)
    token_counts = [sum(lengths) for lengths in lengths_by_sequence(rows)]
    assert max(token_counts, default=0) <= 2048
    assert len(token_counts) <= math.ceil(1.005 * sum(token_counts) / 2048)


def test_packing_respects_capacity_limits_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(doc_id, rng.choice([1, 3, 9, 20, 70])))
        for doc_id in range(200)
    ] + [(7, "same")] * 100
    capacity = SequenceCapacity(
        tokens=128, documents=5, attention_share=0.4, weights=(1, 1, 1)
    )
    with settings(spark, LARGE_DATA_CONF):
        packed = [
            pack_documents(
                documents(spark, rows, 1), standard.build_encoder(0), capacity, 50
            ).collect()
        ]
    packed.append(
        pack_documents(
            documents(spark, rows[::-1], 1), standard.build_encoder(0), capacity, 50
        ).collect()
    )
    assert sorted_rows(packed[0]) == sorted_rows(packed[1])
    for lengths in lengths_by_sequence(packed[0]):
        assert sum(lengths) <= 128 and len(lengths) <= 5
        assert len(lengths) == 1 or sum(length**2 for length in lengths) <= 0.4 * 128**2


def test_weights_determine_best_fit_sequence():
    def get_last_placement(weights):
        sequences = OpenSequences(
            SequenceCapacity(tokens=100, documents=4, weights=weights), max_open=9
        )
        return [sequences.place(length) for length in (90, 40, 40, 5)][-1]

    assert get_last_placement((1, 0, 0)) == (0, 90)
    assert get_last_placement((0, 1, 0)) == (1, 80)


def test_closes_fullest_sequence_when_max_open_is_exceeded():
    sequences = OpenSequences(SequenceCapacity(tokens=10), max_open=2)
    assert [sequences.place(length) for length in (9, 8, 7, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 8),
    ]


def test_document_tokens_round_trip_through_assembled_sequences(spark):
    rows = [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(30)]
    actual = {}
    for sequence in assemble_sequences(
        pack_documents(documents(spark, rows), standard.build_encoder(0))
    ).collect():
        offsets = [0, *accumulate(4 * length for length in sequence.lengths)]
        actual |= {
            doc_id: sequence.ids[start:end]
            for doc_id, start, end in zip(sequence.doc_ids, offsets, offsets[1:])
        }
    assert actual == {
        doc_id: serialize_ids(token_ids(text, 0)) for doc_id, text in rows
    }
