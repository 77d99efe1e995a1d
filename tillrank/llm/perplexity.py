"""Score full documents with a hierarchical Pitman-Yor language model.

Document bigrams are shuffled to the model's grid cells, which return only per-document sums. Each token's
probability is the mean of its predictive probabilities across the Gibbs samples.

Null or empty text is scored as a single end token. Every row is scored, whether its ID is null, duplicated or
unique; rows are keyed by a 64-bit hash of ID and text. Empty input produces an empty result.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tillrank.llm.batches import Batches
from tillrank.llm.bigram_grid import (
    BOUNDARY_TOKEN,
    Parcel,
    compress_arrays,
    map_groups,
    single_row_batch,
    thaw,
)
from tillrank.llm.pitman_yor import LanguageModel, GibbsSample
from tillrank.operators.broadcasting import broadcast_if_small
from tillrank.operators.joins import join_lookup
from tillrank.workspace import written

Arrays = Iterator[np.ndarray]

# Sort order within a lane (a salted cell group): the three model parts first, then the bigram parcels.
_ROW, _COLUMN, _CELL, _PARCEL = range(4)

_SUM_COLUMNS = ("copies", "n_tokens", "n_known", "base_score", "score")
_MIN_AGGREGATION_ROWS = 100_000


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` and ``perplexity`` per row.

    ``score`` is the text's log10 probability. ``base_score`` is the same measure under a unigram baseline with
    add-one smoothing.
    """
    texts = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("value"))
    doc_keys = written(
        texts.select("doc_id", "value", octet_length("text").alias("bytes")),
        "scored-rows",
    )
    parallelism = broadcast_if_small(
        _plan_cell_parallelism(model, doc_keys.agg(F.sum("bytes")).first()[0] or 0)
    )
    parcels = model.grid.deal(texts.drop("doc_id"), add_up=False).withColumn(
        "sender", spark_partition_id()
    )
    requests = parcels.join(parallelism, "cell").selectExpr(
        "cell",
        "sender % lanes AS lane",
        f"{_PARCEL} AS kind",
        "array(parcel) AS frozen",
        "sender",
    )
    model_parts = (
        _model_parts(model)
        .join(parallelism, "cell")
        .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
    )
    samples = model.samples
    train_tokens = model.n_tokens

    def score_group(group: Iterator[dict]) -> Batches:
        row, column, cell = (
            chain.from_iterable(map(thaw, next(group)["frozen"]))
            for _ in range(_PARCEL)
        )
        scorer = _CellScorer(row, column, cell, samples, train_tokens)
        for request in group:
            parcel = Parcel.from_bytes(*request["frozen"])
            sums = compress_arrays(parcel.values, *scorer.sums(parcel).view(np.int64))
            yield single_row_batch(
                {"sender": request["sender"], "cell": request["cell"], "sums": sums}
            )

    scoring_input = model_parts.drop("lanes").unionByName(
        requests, allowMissingColumns=True
    )
    partial_scores = map_groups(
        scoring_input,
        ["cell", "lane"],
        score_group,
        "sender bigint, cell bigint, sums binary",
        "kind",
    )
    schema = ", ".join(["value bigint", *(f"{name} double" for name in _SUM_COLUMNS)])
    sums = map_groups(partial_scores, ["sender"], _merge_partial_scores, schema, "cell")
    # Duplicate rows are summed under the same hash. Each has one end token, so divide by the end token count.
    totals = sums.groupBy("value").agg(
        *((F.sum(name) / F.sum("copies")).alias(name) for name in _SUM_COLUMNS[1:])
    )
    score_exprs = ["base_score", "score", "pow(10, -score / n_tokens) AS perplexity"]
    return join_lookup(doc_keys, totals, ["value"]).selectExpr(
        "doc_id", "bigint(n_tokens)", "bigint(n_known)", *score_exprs
    )


def _merge_partial_scores(replies: Iterator[dict]) -> Batches:
    """Merge all cells' partial scores for one source partition into one row per document."""
    partials, aggregated_rows, pending_rows = [], 0, 0
    for reply in replies:
        doc_hashes, *sums = thaw(reply["sums"])
        partials.append(
            pa.table(
                [doc_hashes, *(column.view(float) for column in sums)],
                ["value", *_SUM_COLUMNS],
            )
        )
        pending_rows += len(doc_hashes)
        if pending_rows > max(aggregated_rows, _MIN_AGGREGATION_ROWS):
            partials = [_sum_by_document(partials)]
            aggregated_rows = len(partials[0])
            pending_rows = 0
    return _sum_by_document(partials).to_batches()


def _sum_by_document(partials: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partials)
        .group_by("value", use_threads=False)
        .aggregate([(name, "sum") for name in _SUM_COLUMNS])
    )
    return totals.rename_columns({f"{name}_sum": name for name in _SUM_COLUMNS})


def _plan_cell_parallelism(model: LanguageModel, input_bytes: int) -> DataFrame:
    """Return the task count per cell, scaled up for skewed cells or input larger than the training corpus."""
    token_share = greatest(
        col("tokens") / max(model.n_tokens, 1), lit(1 / model.grid.side**2)
    )
    return model.cells.select(
        "cell",
        (1 + floor(token_share * input_bytes / (2 * model.cell_bytes))).alias("lanes"),
    )


def _model_parts(model: LanguageModel) -> DataFrame:
    """Return one row per ``cell`` and ``kind``, with the compressed model arrays in ``frozen``."""

    def replicate_stripes(axis: str, kind: int, samples_col: str) -> DataFrame:
        compressed = concat(array("words", "counts"), samples_col)
        return model.stripes.select(model.grid.cells_along(axis), lit(kind), compressed)

    cells = model.cells.selectExpr(
        "cell", f"{_CELL} AS kind", "concat(array(bigrams), tables) AS frozen"
    )
    return cells.union(replicate_stripes("row", _ROW, "context_tables")).union(
        replicate_stripes("column", _COLUMN, "root_seating")
    )


class _SortedLookup:
    """Lookup table of numeric columns indexed by sorted keys. Missing keys return zeros."""

    def __init__(self, keys: np.ndarray, columns: Arrays):
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._columns = [
            np.append(column, 0).astype(np.min_scalar_type(column.max(initial=0)))
            for column in columns
        ]

    def positions(self, keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._keys, keys)
        return np.where(self._keys[positions] == keys, positions, len(self._keys) - 1)

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        positions = self.positions(keys)
        return [column[positions].astype(float) for column in self._columns]


class _CellScorer:
    """Scores bigrams using one model cell and its row and column stripes (vocabulary shards)."""

    def __init__(
        self,
        row: Arrays,
        column: Arrays,
        cell: Arrays,
        samples: tuple[GibbsSample, ...],
        train_tokens: int,
    ):
        self._samples = samples
        self._train_tokens = train_tokens
        self._contexts = _SortedLookup(next(row), row)
        self._words = _SortedLookup(next(column), column)
        self._bigrams = _SortedLookup(next(cell) << 32 | next(cell), cell)

    def sums(self, parcel: Parcel) -> np.ndarray:
        """Sum the parcel's token metrics by document, returning one row per entry in ``_SUM_COLUMNS``."""
        context_counts, *context_tables = self._contexts(parcel.contexts)
        word_counts, *root_seatings = self._words(parcel.words)
        contexts = parcel.context_codes
        words = parcel.word_codes
        keys = (
            self._contexts.positions(parcel.contexts)[contexts] << 32
            | self._words.positions(parcel.words)[words]
        )
        counts, *tables = self._bigrams(keys)
        customers, prob_sums = context_counts[contexts], 0
        for i, sample in enumerate(self._samples):
            parent_probs = sample.root_chances(*root_seatings[2 * i : 2 * i + 2])[words]
            total_tables = context_tables[i][contexts]
            prob_sums += sample.contexts.predict(
                counts, tables[i], customers, total_tables, parent_probs
            )
        token_metrics = {
            "copies": (parcel.words == BOUNDARY_TOKEN)[words],
            "n_tokens": np.ones(len(words)),
            "n_known": (word_counts > 0)[words],
            "base_score": np.log10(
                (word_counts + 1) / (self._train_tokens + self._samples[0].menu)
            )[words],
            "score": np.log10(prob_sums / len(self._samples)),
        }
        return np.stack(
            [
                np.bincount(parcel.value_codes, token_metrics[name])
                for name in _SUM_COLUMNS
            ]
        )
