"""Fit a hierarchical Pitman-Yor language model (Teh, 2006) to a full corpus with Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens following it.
Each table adds one customer to a shared root restaurant, whose base distribution is uniform over the vocabulary
plus one unknown token. A text is tokenised into its words, with A-Z lowercased, followed by one end token.

Counts are never pruned, and the model stays distributed. Bigram counts are partitioned into grid cells, and the
vocabulary into stripes (shards). Each sweep resamples the context table counts per cell given the root, then the
root table counts per stripe given those tables. All sampling is seeded, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from tillrank.llm.batches import Batches
from tillrank.llm.bigram_grid import (
    Grid,
    Parcel,
    merge_parcels,
    compress_arrays,
    map_groups,
    map_rows,
    single_row_batch,
    thaw,
)
from tillrank.llm.seating import Level, sample_table_counts, estimate_discount
from tillrank.workspace import scratch_tables, session_settings, written

# Each sampling step in a sweep uses its own RNG stream.
_OPENING, _ROOT_WEIGHTS, _CELL, _ROOT_OPENING, _STRIPE, _CONCENTRATION = range(6)

# The arrays are already compressed, and a Parquet codec would hold equally large off-heap buffers.
_UNCOMPRESSED_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "uncompressed"}

_COUNTS_SCHEMA = "types bigint, tokens bigint, once bigint, twice bigint"
_SEATING_SCHEMA = """stripe bigint, context_tables binary, root_seating binary,
              root_customers bigint, root_tables bigint, likelihood array<double>"""


@dataclass(frozen=True)
class GibbsSample:
    """Hyperparameters and global counts from one Gibbs sweep."""

    contexts: Level
    root: Level
    root_customers: int
    root_tables: int
    menu: int

    def root_chances(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the root predictive probabilities for tokens with the given customer and table counts."""
        return self.root.predict(
            customers, tables, self.root_customers, self.root_tables, 1 / self.menu
        )


@dataclass(frozen=True)
class LanguageModel:
    """Counts and sampled seating arrangements. Binary columns are encoded with ``bigram_grid.compress_arrays``.

    ``stripes``
        One row per stripe, with its sorted ``words`` and their ``counts``. For each of the ``samples``, holds each
        context's table count (``context_tables``) and each word's root customer and table counts (``root_seating``).
    ``cells``
        One row per cell, with its number of ``tokens`` and its ``bigrams`` (indices into the row and column
        vocabularies, and counts). For each sample, ``tables`` holds the table count of every bigram.
    """

    grid: Grid
    stripes: DataFrame
    cells: DataFrame
    samples: tuple[GibbsSample, ...]
    n_tokens: int
    cell_bytes: int


def fit_language_model(
    docs: DataFrame,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    cell_bytes: int = 32 * 2**20,
) -> LanguageModel:
    """Fit the model on the full text of every row, including duplicates. Null or empty text is a single end token.

    Retains ``samples`` sweeps after ``burn_in``. A few sweeps suffice, since each resamples all tables for a token
    jointly. The grid has one cell per ``cell_bytes`` of text. Empty input produces an empty vocabulary.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "burn_in must not be negative, and at least one sample is needed"
        )
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    grid = Grid(math.ceil(math.sqrt(text_bytes / cell_bytes)))
    with scratch_tables(docs.sparkSession, "gibbs") as materialize, session_settings(
        docs.sparkSession, _UNCOMPRESSED_PARQUET_CONF
    ):
        bigram_counts = materialize(_count_bigrams(docs, grid))
        stripes = materialize(_count_words(bigram_counts, grid))
        cells = materialize(_index_cells(bigram_counts, stripes, grid))
        count_aggs = [
            zeroifnull(F.sum(name)) for name in ("types", "tokens", "once", "twice")
        ]
        n_types, n_tokens, *rare_word_counts = stripes.agg(*count_aggs).first()
        _, _, *rare_bigram_counts = cells.agg(*count_aggs).first()

        # Initialise the Markov chain with one table per token.
        seating = stripes.selectExpr(
            "stripe", "counts AS context_tables", "first_root_seating AS root_seating"
        )
        levels = Level(estimate_discount(*rare_bigram_counts), 1.0), Level(
            estimate_discount(*rare_word_counts), 1.0
        )
        sample, sweeps = GibbsSample(*levels, n_tokens, n_types, menu=n_types + 1), []
        for sweep in range(burn_in + samples):
            tables = materialize(
                _resample_context_tables(cells, seating, grid, sample, (seed, sweep))
            )
            seating = materialize(
                _resample_root_tables(tables, stripes, grid, sample, (seed, sweep))
            )
            sample = _resample_concentrations(seating, sample, (seed, sweep))
            sweeps.append((tables, seating, sample))

        posterior_tables, posterior_seatings, posterior_samples = zip(*sweeps[burn_in:])
        seatings = _collect_by_sweep(
            posterior_seatings, "stripe", "context_tables", "root_seating"
        )
        stripes = written(
            stripes.select("stripe", "words", "counts").join(seatings, "stripe"),
            "model-stripes",
        )
        tables = _collect_by_sweep(posterior_tables, "cell", "tables")
        cells = written(
            cells.select("cell", "tokens", "bigrams").join(tables, "cell"),
            "model-cells",
        )
    return LanguageModel(grid, stripes, cells, posterior_samples, n_tokens, cell_bytes)


def _count_bigrams(docs: DataFrame, grid: Grid) -> DataFrame:
    """Return each cell's serialised bigram counts (``parcel``) and unigram counts (``word_parcel``)."""

    def aggregate_cell(rows: Iterator[dict]) -> Batches:
        cell = next(rows)["cell"]
        parcel = merge_parcels(row["parcel"] for row in rows)
        counts = _sum_by_index(
            parcel.word_codes, parcel.values[parcel.value_codes], len(parcel.words)
        )
        unigrams = Parcel.of(
            np.stack([np.zeros_like(counts), parcel.words, counts]), add_up=False
        )
        yield single_row_batch(
            {
                "cell": cell,
                "parcel": parcel.to_bytes(),
                "word_parcel": unigrams.to_bytes(),
            }
        )

    parcels = grid.deal(docs.selectExpr("text", "1L AS value"), add_up=True)
    cell_ids = docs.sparkSession.range(grid.side**2).toDF("cell")
    return _map_cogroups(
        cell_ids,
        parcels,
        "cell",
        aggregate_cell,
        "cell bigint, parcel binary, word_parcel binary",
    )


def _count_words(bigram_counts: DataFrame, grid: Grid) -> DataFrame:
    def aggregate_stripe(rows: Iterator[dict]) -> Batches:
        stripe = next(rows)["stripe"]
        _, words, counts = merge_parcels(row["word_parcel"] for row in rows).bigrams()
        first_root_seating = compress_arrays(counts, np.ones_like(counts))
        arrays = {
            "words": compress_arrays(words),
            "counts": compress_arrays(counts),
            "first_root_seating": first_root_seating,
        }
        yield single_row_batch({"stripe": stripe} | arrays | _summarize_counts(counts))

    parcels = bigram_counts.select(
        (col("cell") % grid.side).alias("stripe"), "word_parcel"
    )
    schema = f"stripe bigint, words binary, counts binary, first_root_seating binary, {_COUNTS_SCHEMA}"
    return _map_cogroups(
        bigram_counts.sparkSession.range(grid.side).toDF("stripe"),
        parcels,
        "stripe",
        aggregate_stripe,
        schema,
    )


def _index_cells(bigram_counts: DataFrame, stripes: DataFrame, grid: Grid) -> DataFrame:
    """Replace each cell's token hashes with indices into its row and column stripes."""

    def index_cell(cell: dict) -> dict:
        parcel = Parcel.from_bytes(cell["parcel"])
        contexts = np.searchsorted(*thaw(cell["row"]), parcel.contexts)[
            parcel.context_codes
        ]
        words = np.searchsorted(*thaw(cell["column"]), parcel.words)[parcel.word_codes]
        counts = parcel.values[parcel.value_codes]
        return {
            "cell": cell["cell"],
            "bigrams": compress_arrays(contexts, words, counts),
        } | _summarize_counts(counts)

    joined = grid.with_stripes(
        bigram_counts.select("cell", "parcel"), stripes, "words", "words"
    )
    return map_rows(
        joined, index_cell, f"cell bigint, bigrams binary, {_COUNTS_SCHEMA}"
    )


def _resample_context_tables(
    cells: DataFrame, seating: DataFrame, grid: Grid, sample: GibbsSample, seed: tuple
) -> DataFrame:
    """Resample each cell's bigram table counts (``tables``) and sum them ``by_context`` and ``by_word``."""

    def resample_cell(cell: dict) -> dict:
        row, column = divmod(cell["cell"], grid.side)
        contexts, words, counts = thaw(cell["bigrams"])
        # Seed by grid row or column so that all cells sharing a stripe draw the same values for it.
        (context_tables,) = thaw(cell["row"])
        new_table_rates = sample.contexts.opening_rates(
            context_tables, np.random.default_rng([*seed, _OPENING, row])
        )
        customers, root_tables = thaw(cell["column"])
        parent_weights = _sample_parent_distribution(
            customers,
            root_tables,
            sample,
            np.random.default_rng([*seed, _ROOT_WEIGHTS, column]),
        )
        rng = np.random.default_rng([*seed, _CELL, cell["cell"]])
        tables = sample_table_counts(
            counts,
            new_table_rates[contexts] * parent_weights[words],
            sample.contexts.discount,
            rng,
        )
        return {
            "cell": cell["cell"],
            "tables": compress_arrays(tables),
            "by_context": compress_arrays(
                _sum_by_index(contexts, tables, len(new_table_rates))
            ),
            "by_word": compress_arrays(
                _sum_by_index(words, tables, len(parent_weights))
            ),
        }

    joined = grid.with_stripes(
        cells.select("cell", "bigrams"), seating, "context_tables", "root_seating"
    )
    return map_rows(
        joined,
        resample_cell,
        "cell bigint, tables binary, by_context binary, by_word binary",
    )


def _sample_parent_distribution(
    customers: np.ndarray,
    tables: np.ndarray,
    sample: GibbsSample,
    rng: np.random.Generator,
):
    """Return one stripe of a Dirichlet sample of the root distribution, normalised by the expected global sum."""
    total = sample.root.concentration + sample.root_customers
    return rng.standard_gamma(total * sample.root_chances(customers, tables)) / total


def _resample_root_tables(
    tables: DataFrame, stripes: DataFrame, grid: Grid, sample: GibbsSample, seed: tuple
) -> DataFrame:
    """Sum table counts over each stripe's grid row and column, then resample root tables from the column sums."""
    rate = (
        sample.root.opening_rates(
            sample.root_tables, np.random.default_rng([*seed, _ROOT_OPENING])
        )
        / sample.menu
    )

    def resample_stripe(rows: Iterator[dict]) -> Batches:
        header = next(rows)
        (counts,) = thaw(header["counts"])
        context_tables, customers = totals = np.zeros((2, len(counts)), np.int64)
        for row in rows:
            totals[row["axis"]] += next(thaw(row["sums"]))
        rng = np.random.default_rng([*seed, _STRIPE, header["stripe"]])
        root_tables = sample_table_counts(
            customers, np.full(len(counts), rate), sample.root.discount, rng
        )
        yield single_row_batch(
            {
                "stripe": header["stripe"],
                "context_tables": compress_arrays(context_tables),
                "root_seating": compress_arrays(customers, root_tables),
                "root_customers": int(customers.sum()),
                "root_tables": int(root_tables.sum()),
                "likelihood": sample.contexts.concentration_likelihood(
                    counts, context_tables
                ).tolist(),
            }
        )

    sums = tables.selectExpr(
        f"stack(2, cell DIV {grid.side}, 0, by_context, cell % {grid.side}, 1, by_word) AS (stripe, axis, sums)"
    )
    return _map_cogroups(
        stripes.select("stripe", "counts"),
        sums,
        "stripe",
        resample_stripe,
        _SEATING_SCHEMA,
    )


def _resample_concentrations(
    seating: DataFrame, sample: GibbsSample, seed: tuple
) -> GibbsSample:
    """Resample the concentration parameters at the end of a sweep, collecting one small summary row per stripe."""
    rows = seating.select("root_customers", "root_tables", "likelihood").collect()
    customers, tables, likelihood = (np.sum(column, axis=0) for column in zip(*rows))
    rng = np.random.default_rng([*seed, _CONCENTRATION])
    root = sample.root.redrawn(
        sample.root.concentration_likelihood(customers, tables), rng
    )
    return GibbsSample(
        sample.contexts.redrawn(likelihood, rng),
        root,
        int(customers),
        int(tables),
        sample.menu,
    )


def _map_cogroups(
    headers: DataFrame, details: DataFrame, key: str, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` per key to its single ``headers`` row followed by any matching ``details`` rows."""
    rows = headers.withColumn("is_head", lit(True)).unionByName(
        details, allowMissingColumns=True
    )
    return map_groups(rows, [key], func, schema, desc("is_head"))


def _collect_by_sweep(
    sweeps: tuple[DataFrame, ...], key: str, *columns: str
) -> DataFrame:
    """Return one row per key, with each column's values collected into an array in sweep order."""
    indexed_dfs = (
        df.select(key, struct(lit(i), *columns).alias("sample"))
        for i, df in enumerate(sweeps)
    )
    grouped = (
        reduce(DataFrame.union, indexed_dfs)
        .groupBy(key)
        .agg(sort_array(collect_list("sample")).alias("samples"))
    )
    return grouped.select(key, *(f"samples.{column}" for column in columns))


def _sum_by_index(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    return np.bincount(indices, values, length).astype(np.int64)


def _summarize_counts(counts: np.ndarray) -> dict[str, int]:
    n_singletons, n_doubletons = (
        int(np.count_nonzero(counts == count)) for count in (1, 2)
    )
    return {
        "types": len(counts),
        "tokens": int(counts.sum()),
        "once": n_singletons,
        "twice": n_doubletons,
    }
