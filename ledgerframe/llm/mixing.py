"""Mix a corpus's sources according to target weights, with exact word budgets.

Every document gets a pseudorandom hash key. Each source is range-partitioned and sorted by key, and
distributed prefix sums of document sizes locate the cutoff for its budget. A source smaller than
its budget is first repeated in full epochs. Only (source, key, size) is shuffled. The result is one
cutoff per source, which is applied without shuffling the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerframe.llm.text import first_words, word_count
from ledgerframe.session import get_shuffle_partitions
from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

# Weights are config held in memory. Exceeding this limit raises an error; no source is dropped.
MAX_SOURCES = 200_000

_RANGES_PER_PARTITION = 8
_ADDED_COLUMNS = ("size", "source_size", "target", "taken")


def repeating_weights(
    pattern: Sequence[float],
) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that cycles ``pattern`` over sources sorted by code point, nulls last."""

    def assign_weights(sources: Sequence[Source]) -> Weights:
        return dict(
            zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
        )

    return assign_weights


def source_targets(
    sizes: Mapping[Source, int], weights: Weights, total: float, max_epochs: float
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    A capped source's excess is redistributed to the others. Sources without a weight get zero.
    """
    source_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if min([total, max_epochs, *source_weights.values()]) < 0:
        raise ValueError("weights, the budget and max_epochs cannot be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    words_left = Fraction(total)
    weight_left = sum(source_weights.values())
    # Sources reach their caps in this order, so no allocation needs to be revisited.
    for source in sorted(
        filter(source_weights.get, sizes),
        key=lambda name: sizes[name] / source_weights[name],
    ):
        uncapped_target = words_left * source_weights[source] / weight_left
        targets[source] = min(uncapped_target, Fraction(max_epochs) * sizes[source])
        words_left = words_left - targets[source]
        weight_left = weight_left - source_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_words: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the word-count columns ``size``, ``source_size``, ``target`` and ``taken`` to ``docs``.

    ``docs`` must have ``doc_id``, ``source`` and ``text``; existing columns with the added names
    are replaced. The budget is ``total_words``, defaulting to the corpus size. For each source,
    ``taken`` sums to the rounded ``target`` and is deterministic given the rows and ``seed``.

    Null text has size 0, a null source is its own group, and null ids get no special handling.
    Rows with the same id and text are treated identically: if the cutoff falls on them, they split
    the remaining budget evenly, rounding down. Empty input produces an empty plan.
    """
    sized_df = docs.select(
        struct("*").alias("row"),
        col("source").cast("string").alias("source"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        word_count("text").alias("size"),
    )
    keys_df = materialize(sized_df.drop("row")).frame
    budgets_df = _compute_source_budgets(keys_df, weights, total_words, max_epochs)
    cutoffs_df = materialize(
        _find_epoch_cutoffs(_prefix_sums(keys_df, budgets_df))
    ).frame

    partial_epoch_words = (
        when(col("key") < col("cut_key"), col("size"))
        .when(col("key") == col("cut_key"), least("size", "cut_words"))
        .otherwise(0)
    )
    plan_df = _join_on_source(_join_on_source(sized_df, budgets_df), cutoffs_df)
    plan_df = plan_df.withColumn(
        "taken", col("epochs") * col("size") + partial_epoch_words
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    return plan_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *_ADDED_COLUMNS
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus from a :func:`plan_mix` plan: one row per sampled document and ``epoch``.

    Epochs start at 1. The copy that exhausts a source's budget is truncated to its allocated word
    count. Documents with no words or with ``taken`` equal to 0 are dropped.
    """
    epochs = sequence(lit(1), expr("(taken + size - 1) div size"))
    mixed_df = plan.where("taken > 0").withColumn("epoch", explode(epochs))
    words_left = col("taken") - (col("epoch") - 1) * col("size")
    text = when(words_left < col("size"), first_words("text", words_left)).otherwise(
        col("text")
    )
    return mixed_df.withColumn("text", text).drop(*_ADDED_COLUMNS)


def _join_on_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    """Null-safe left join to a per-source table, broadcast as it has at most ``MAX_SOURCES`` rows."""
    lookup_df = broadcast(per_source_df.withColumnRenamed("source", "of_source"))
    return df.join(lookup_df, expr("source <=> of_source"), "left").drop("of_source")


def _compute_source_budgets(
    keys_df: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_words: int | None,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's target, full ``epochs``, remainder (``rest``) and key range count."""
    source_stats_df = keys_df.groupBy("source").agg(F.sum("size"), count("*"))
    source_stats = source_stats_df.limit(MAX_SOURCES + 1).collect()
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    sizes = {source: size for source, size, _num_rows in source_stats}
    targets = source_targets(
        sizes,
        weights(list(sizes)) if callable(weights) else weights,
        sum(sizes.values()) if total_words is None else total_words,
        max_epochs,
    )
    total_rows = sum(num_rows for _source, _size, num_rows in source_stats)
    total_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(keys_df.sparkSession)
    budgets = []
    for source, size, num_rows in source_stats:
        epochs, remainder = divmod(round(targets[source]), size or 1)
        num_ranges = 1 + num_rows * total_ranges // total_rows
        budgets.append(
            (source, size, float(targets[source]), epochs, remainder, num_ranges)
        )
    schema = "source string, source_size long, target double, epochs long, rest long, ranges long"
    return create_literal_table(keys_df.sparkSession, budgets, schema)


def _prefix_sums(keys_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Compute ``copies``, ``words`` and the exclusive prefix sum ``before`` per source and key.

    Keys are uniformly distributed, so equal-width ranges have similar row counts at any source
    size. Each range is sorted and summed independently, offset by the total of preceding ranges.
    """
    key_range = expr("shiftright((shiftright(key, 32) + 2147483648) * ranges, 32)")
    bucketed_df = (
        _join_on_source(keys_df, budgets_df)
        .where("rest > 0")
        .withColumn("key_range", key_range)
    )
    bucketed_df = bucketed_df.withColumn("part", struct("source", "key_range"))
    key_totals_df = bucketed_df.groupBy("part", "key", "rest").agg(
        count("*").alias("copies"), F.sum("size").alias("words")
    )
    running_total = F.sum("words").over(Window.partitionBy("part").orderBy("key"))
    return key_totals_df.join(broadcast(_range_offsets(bucketed_df)), "part").select(
        "part.source",
        "key",
        "rest",
        "copies",
        "words",
        (col("start") + running_total - col("words")).alias("before"),
    )


def _range_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Return each range's word offset. Collects one row per source plus a few per shuffle partition."""
    range_totals = bucketed_df.groupBy("source", "key_range").sum("size").collect()
    offsets, running_totals = [], Counter()
    for source, key_range, num_words in sorted(
        range_totals, key=lambda row: row.key_range
    ):
        offsets.append(((source, key_range), running_totals[source]))
        running_totals[source] += num_words
    schema = "part struct<source: string, key_range: long>, start long"
    return create_literal_table(bucketed_df.sparkSession, offsets, schema)


def _find_epoch_cutoffs(prefix_sums_df: DataFrame) -> DataFrame:
    """Find the key ending each source's partial epoch and the word budget per row with that key."""
    return prefix_sums_df.where("before < rest AND rest <= before + words").selectExpr(
        "source", "key AS cut_key", "(rest - before) div copies AS cut_words"
    )
