import math

import pytest

from tests.llm.support import edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (20, 1),
        (20, 1),
        (21, 1),
        (22, None),
        (None, 0),
        (5, 0),
        (5, 1),
        (2, 0),
        (404, 1),
    ]
    labels += [(doc_id, 1) for doc_id in range(23, 40)]
    vectors = [
        (vec_id, [(vec_id % 7 - 3) / 4, vec_id % 3 / 8, 0.1])
        for vec_id in range(-20, 50)
    ]
    vectors += [
        (60, None),
        (80, [1, None, 1]),
        (100, [math.nan, 1, 1]),
        (101, [1, -math.inf, 1]),
        (None, [9, 9, 9]),
    ]
    vectors += [
        (120, [0, 0, 0]),
        (140, []),
        (141, [0.5]),
        (160, [0.1, -0.2, 0.3, 0.4]),
        (7, [1, 1, 1]),
        (7, [1, 1, 1]),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), edge_case_rows(), labels, vectors
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.fixture(params=["warehouse", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
