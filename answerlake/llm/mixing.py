"""Sample a corpus to match target token proportions across several dimensions at once.

Weighting by source alone skews languages and topics, as they are correlated. Iterative proportional
fitting ("raking"; Deming and Stephan, 1940) finds a sampling rate for each *cell*, a combination
of levels, such that all margins hold and the corpus is otherwise changed as little as possible.

Only built-in Spark functions are used. Documents are aggregated into cells before any shuffle, and
fitting runs on the cells alone. Cell cardinality is unbounded, for example when every host is a
source, so raking runs in a single task only if the cell count is small enough.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    struct,
    try_divide,
    when,
)

from answerlake.llm.frames import materialize_lookup_table, uniform, unwrap_row
from answerlake.llm.texts import WORD_PATTERN
from answerlake.operators.skew import skew_join
from answerlake.storage import materialize

_LOG = logging.getLogger(__name__)

# Substrings used to infer a topic for corpora without topic labels.
TOPIC_MARKERS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": (" = ", "://", "();"),
    "correspondence": ("@", "Dear "),
}

_CELLS_PER_TASK = 100_000
_SWEEPS_PER_JOB = 5
# Cap the scaling factor to prevent overflow when a level cannot reach its target.
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class Mixture:
    """Target distribution of the sample and convergence settings for raking.

    ``margins`` maps each column to a target: either a weight per level, with unlisted levels
    weighted 0, or an exponent. With an exponent, proportions follow ``tokens ** exponent``, so 1
    keeps the original distribution and 0 makes it uniform. Proportions are normalised over the
    levels that have tokens. The sample targets ``token_fraction`` of all tokens and includes each
    document at most ``max_copies`` times. Fitting converges when a sweep changes at most a
    ``tolerance`` fraction of the sample, and otherwise stops after ``max_sweeps`` with a warning.
    """

    margins: Mapping[str, float | Mapping[object, float]]
    token_fraction: float = 0.5
    max_copies: int = 1
    tolerance: float = 1e-3
    max_sweeps: int = 40

    def __post_init__(self):
        if (
            not self.margins
            or min(self.token_fraction, self.max_copies, self.max_sweeps) <= 0
        ):
            raise ValueError(
                "a mixture needs a margin, and a positive fraction and limits"
            )


def count_words(text: Column) -> Column:
    """Return the word count as a proxy for the token count, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def classify_topic(
    text: Column, markers: Mapping[str, Sequence[str]] = TOPIC_MARKERS
) -> Column:
    """Return the first topic with a marker in the text, or 'general' for unmatched or null text."""
    topic_matches = (
        when(reduce(or_, map(text.contains, substrings)), topic)
        for topic, substrings in markers.items()
    )
    return coalesce(*topic_matches, lit("general"))


def calibrate(
    documents_df: DataFrame, mixture: Mixture, tokens_col: str = "n_tokens"
) -> DataFrame:
    """Return each ``cell`` with its ``tokens``, its sampling ``rate`` and its ``targets``.

    ``cell`` and ``targets`` have one field per margin, holding the level and its target token
    count respectively. A level with too few tokens is sampled ``max_copies`` times and misses its
    target; compare the target with the sum of ``tokens * rate`` to detect this. If margins
    conflict, the last one takes precedence.

    Null is treated as a regular level. Null or negative token counts are treated as 0, and a level
    without tokens has rate 0. Input rows are not deduplicated.
    """
    cells_df = materialize(
        documents_df.groupBy(struct(*mixture.margins).alias("cell")).agg(
            F.sum(greatest(tokens_col, lit(0))).cast("double").alias("tokens")
        )
    )
    n_cells, n_tokens = cells_df.agg(count("*"), F.sum("tokens")).first()
    budget = mixture.token_fraction * (n_tokens or 0.0)
    sum_by_level = _sum_in_one_task if n_cells <= _CELLS_PER_TASK else _sum_across_tasks
    state_df = materialize(
        _with_targets(cells_df, mixture, budget).withColumn(
            "factor", lit(mixture.token_fraction)
        )
    )
    rate = least("factor", lit(float(mixture.max_copies)))
    for completed_sweeps in range(0, mixture.max_sweeps, _SWEEPS_PER_JOB):
        for _ in range(min(_SWEEPS_PER_JOB, mixture.max_sweeps - completed_sweeps)):
            state_df = _run_raking_sweep(
                state_df.withColumn("earlier_rate", rate), mixture, rate, sum_by_level
            )
        state_df = materialize(state_df)
        delta = state_df.agg(
            F.sum(col("tokens") * F.abs(rate - col("earlier_rate")))
        ).first()[0]
        if (delta or 0.0) <= mixture.tolerance * budget:
            break
    else:
        _LOG.warning(
            "the last sweep still moved %.3g of the sample's tokens", delta / budget
        )
    return state_df.select("cell", "tokens", rate.alias("rate"), "targets")


def sample_by_rates(
    documents_df: DataFrame,
    rates_df: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Sample each document ``rate`` times on average, adding ``rate`` and a 0-based ``copy``.

    Sampling uses a seeded hash of ``key_cols``, so it is deterministic across runs and retries.
    Rows with equal keys, including nulls, get the same random value. Existing ``rate`` and
    ``copy`` columns are overwritten.
    """
    keyed_df = documents_df.select(
        struct("*").alias("row"),
        struct(*rates_df.schema["cell"].dataType.names).alias("cell"),
        uniform(lit(seed), *key_cols).alias("draw"),
    )
    n_copies = ceil(col("rate") - col("draw")).cast("int")
    sampled_df = keyed_df.join(
        materialize_lookup_table(rates_df.select("cell", "rate")), "cell"
    ).select("row", posexplode(array_repeat("rate", n_copies)).alias("copy", "rate"))
    return unwrap_row(sampled_df, {"rate": col("rate"), "copy": col("copy")})


def mix(
    documents_df: DataFrame,
    mixture: Mixture,
    tokens_col: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Calibrate sampling rates on all documents and apply them. Empty input gives empty output."""
    return sample_by_rates(
        documents_df, calibrate(documents_df, mixture, tokens_col), seed=seed
    )


def _with_targets(cells: DataFrame, mixture: Mixture, budget: float) -> DataFrame:
    joined_df, targets = cells, []
    for i, (margin, target_spec) in enumerate(mixture.margins.items()):
        levels_df = (
            cells.groupBy(col("cell")[margin].alias("level"))
            .agg(F.sum("tokens").alias("available"))
            .select("level", _level_weight(target_spec).alias(f"weight_{i}"))
        )
        levels_df = materialize_lookup_table(levels_df)
        total = levels_df.agg(F.sum(f"weight_{i}")).first()[0]
        targets.append(
            (col(f"weight_{i}") * (budget / total if total else 0.0)).alias(margin)
        )
        joined_df = joined_df.join(
            levels_df, equal_null(col("cell")[margin], "level")
        ).drop("level")
    return joined_df.select("cell", "tokens", struct(*targets).alias("targets"))


def _level_weight(target_spec: float | Mapping[object, float]) -> Column:
    if isinstance(target_spec, Mapping):
        cases = (
            when(col("level").eqNullSafe(level), share)
            for level, share in target_spec.items()
        )
        weight = greatest(coalesce(*cases, lit(0.0)), lit(0.0))
    else:
        weight = F.pow("available", target_spec)
    return when(col("available") > 0, weight).otherwise(0.0)


def _run_raking_sweep(
    state_df: DataFrame,
    mixture: Mixture,
    rate: Column,
    sum_by_level: Callable[[DataFrame, Column, Column], DataFrame],
) -> DataFrame:
    """Rescale the cell factors to match each margin's targets in turn."""
    for margin in mixture.margins:
        state_df = sum_by_level(state_df, col("cell")[margin], col("tokens") * rate)
        scale = coalesce(try_divide(col("targets")[margin], "level_sum"), lit(0.0))
        state_df = state_df.withColumn(
            "factor", least(col("factor") * scale, lit(_MAX_FACTOR))
        )
    return state_df


def _sum_in_one_task(cells: DataFrame, level: Column, value: Column) -> DataFrame:
    """Add ``level_sum`` to each cell without a shuffle, so multiple sweeps run in one job."""
    return cells.coalesce(1).withColumn(
        "level_sum", F.sum(value).over(Window.partitionBy(level))
    )


def _sum_across_tasks(cells: DataFrame, level: Column, value: Column) -> DataFrame:
    """Add ``level_sum`` to each cell by partial aggregation, so no task processes a whole level."""
    keyed_df = materialize(cells.drop("level_sum").withColumn("level", struct(level)))
    level_sums_df = keyed_df.groupBy("level").agg(F.sum(value).alias("level_sum"))
    return skew_join(keyed_df, level_sums_df, ["level"])
