"""Approximate key profiling, using sketches that scan every row but shuffle very little data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerframe.operators.catalog.key_values import (
    KeyValueEncoder,
    is_key_non_null,
    key_text,
    quoted,
)
from ledgerframe.operators.catalog.schema import ColumnSet, ForeignKey
from ledgerframe.operators.keyed import summarize, union_all
from ledgerframe.sources.database import Tables, create_literal_table
from ledgerframe.sources.scratch import materialize

# 2**15 HyperLogLog buckets give a standard error of 0.6%.
_HLL_BUCKET_BITS = 15
# A frequent-items sketch of this size has a maximum error of about 0.02% of the row count.
_MAX_TRACKED_VALUES = 10_000
# A Bloom filter block has eight 64-bit words. 36 keys per block give about 0.3% false positives.
_BLOOM_WORDS = 8
_KEYS_PER_BLOCK = 36
# A sketch of this many distinct values estimates containment with a standard error under 0.008.
_SKETCH_SIZE = 4096


def estimate_key_uniqueness(
    tables: Tables, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Return the row count, non-null key count and approximate distinct count per constraint."""

    def build_metrics(constraint: ColumnSet) -> list[Column]:
        key_hash = when(
            is_key_non_null(constraint), xxhash64(*map(quoted, constraint.columns))
        )
        estimate = hll_sketch_estimate(hll_sketch_agg(key_hash, _HLL_BUCKET_BITS))
        return [count("*"), count(key_hash), least(estimate, count(key_hash))]

    schema = "table_rows bigint, keyed_rows bigint, distinct_keys bigint"
    return _aggregate_per_constraint(tables, column_sets, build_metrics, schema)


def estimate_heavy_hitters(
    tables: Tables, foreign_keys: Sequence[ColumnSet], min_fraction: float = 0.0045
) -> DataFrame:
    """Return the foreign key values with an estimated frequency of at least ``min_fraction``."""

    def build_metrics(constraint: ColumnSet) -> list[Column]:
        key_string = when(is_key_non_null(constraint), key_text(constraint))
        # Null may occupy one of the top-k slots.
        top_k = min(int(1 / min_fraction) + 2, _MAX_TRACKED_VALUES)
        frequent_items = call_function(
            "approx_top_k", key_string, lit(top_k), lit(_MAX_TRACKED_VALUES)
        )
        return [count_if(is_key_non_null(constraint)), frequent_items]

    schema = "keyed_rows bigint, frequent array<struct<item: string, count: bigint>>"
    return (
        _aggregate_per_constraint(tables, foreign_keys, build_metrics, schema)
        .selectExpr(
            "constraint_name",
            "keyed_rows",
            "inline(frequent) AS (key_text, child_rows)",
        )
        .where(f"key_text IS NOT NULL AND child_rows >= {min_fraction} * keyed_rows")
        .select("constraint_name", "key_text", "keyed_rows", "child_rows")
    )


def find_orphans_approx(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return nearly all orphaned foreign key values with exact counts, and never a valid value.

    References are probed against a Bloom filter of the parent keys, at about two bytes per key. The
    filter is a table of blocks. One hash of a value selects its block, and the bit groups of a
    second hash select one bit in each of the block's words. The filter, and therefore the result,
    is the same whether or not it is small enough to broadcast.
    """
    spark = SparkSession.active()
    if not foreign_keys:
        schema = "constraint_name string, key_text string, table_name string, orphan_rows bigint"
        return create_literal_table(spark, [], schema)
    encoder = KeyValueEncoder(tables, foreign_keys)
    parent_keys = union_all(
        tables[key.table].select(encoder.encode(key)) for key in encoder.keys
    )
    key_cols_sql = ", ".join(encoder.columns)
    hashes = {
        "block": expr(
            f"pmod(xxhash64({key_cols_sql}), {parent_keys.count() // _KEYS_PER_BLOCK + 1})"
        ),
        "picks": expr(f"xxhash64({key_cols_sql}, 1)"),
    }
    bit_masks = {
        f"word_{word}": f"shiftleft(1L, CAST(shiftright(picks, {6 * word}) & 63 AS int))"
        for word in range(_BLOOM_WORDS)
    }
    words = (expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    blocks = materialize(parent_keys.withColumns(hashes).groupBy("block").agg(*words))

    def filter_orphans(df: DataFrame) -> DataFrame:
        might_contain = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()
        )
        probed = df.withColumns(hashes).join(blocks.for_join(), "block", "left")
        return probed.where(f"({might_contain}) IS NOT TRUE")

    def count_by_key(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("constraint_name", "table_name", *encoder.columns)
        return grouped.agg(count("*").alias("orphan_rows"))

    # With a broadcast filter only orphans are shuffled; otherwise each distinct value is, once.
    references = encoder.references()
    orphans = (
        count_by_key(filter_orphans(references))
        if blocks.is_small
        else filter_orphans(count_by_key(references))
    )
    key_string = encoder.text().alias("key_text")
    return orphans.select("constraint_name", key_string, "table_name", "orphan_rows")


def discover_foreign_keys(tables: Tables, parent_columns: Sequence[str]) -> DataFrame:
    """Estimate the containment of each ``bigint`` column in each candidate key.

    Columns are written ``table.column``. ``containment`` is the fraction of the child's distinct
    values found in the parent. Each child is sketched by sampling the values with the lowest
    hashes, and these are looked up in the full parent, so the error does not depend on the
    relative sizes of the two columns.
    """
    id_columns = [
        ColumnSet(f"{table}.{name}", table, (name,))
        for table, df in tables.items()
        for name, data_type in df.dtypes
        if data_type == "bigint"
    ]
    estimates = estimate_key_uniqueness(tables, id_columns)
    cardinalities = dict(estimates.select("constraint_name", "distinct_keys").collect())

    def is_sampled(column: ColumnSet, value: Column) -> Column:
        return (
            pmod(xxhash64(value, lit(1)), lit(cardinalities[column.name] + 1))
            < _SKETCH_SIZE
        )

    child_values = _unpivot_columns(tables, id_columns, is_sampled).toDF(
        "child_column", "value"
    )
    sketch = materialize(child_values.distinct())
    candidates = [column for column in id_columns if column.name in parent_columns]
    parent_values = _unpivot_columns(tables, candidates, lambda *_: lit(True))
    matched_values = parent_values.toDF("parent_column", "value").join(
        sketch.for_join(), "value", "left_semi"
    )
    matches = summarize(matched_values, matched_values.columns).join(
        sketch.for_join(), "value"
    )

    pairs = create_literal_table(
        child_values.sparkSession,
        [
            (child, parent)
            for child in cardinalities
            for parent in parent_columns
            if child != parent
        ],
        "child_column string, parent_column string",
    )
    sketch_sizes = sketch.frame.groupBy("child_column").agg(
        count("*").alias("sketch_size")
    )
    return (
        pairs.join(matches.groupBy(pairs.columns).count(), pairs.columns, "left")
        .join(sketch_sizes, "child_column", "left")
        .selectExpr(*pairs.columns, "coalesce(count, 0) / sketch_size AS containment")
    )


def _unpivot_columns(
    tables: Tables,
    columns: Sequence[ColumnSet],
    predicate: Callable[[ColumnSet, Column], Column],
) -> DataFrame:
    """Unpivot columns to non-null (name, value) rows matching ``predicate``, one scan per table."""

    def to_name_value(column: ColumnSet) -> Column:
        value = col(quoted(column.columns[0]))
        pair = struct(lit(column.name).alias("name"), value.alias("value"))
        return when(predicate(column, value), pair)

    def unpivot_table(table: str) -> DataFrame:
        pairs = (to_name_value(column) for column in columns if column.table == table)
        return tables[table].select(inline(array(*pairs)))

    table_names = sorted({column.table for column in columns})
    return union_all(map(unpivot_table, table_names)).where("value IS NOT NULL")


def _aggregate_per_constraint(
    tables: Tables,
    constraints: Sequence[ColumnSet],
    build_metrics: Callable[[ColumnSet], list[Column]],
    metrics_schema: str,
) -> DataFrame:
    """Return one row of aggregated metrics per constraint, scanning each table once."""
    schema = f"constraint_name string, table_name string, {metrics_schema}"
    result = create_literal_table(SparkSession.active(), [], schema)
    for table in sorted({constraint.table for constraint in constraints}):
        metric_structs = [
            struct(lit(constraint.name), lit(table), *build_metrics(constraint))
            for constraint in constraints
            if constraint.table == table
        ]
        metrics_df = tables[table].agg(array(*metric_structs).alias("lines"))
        result = result.union(metrics_df.selectExpr("inline(lines)"))
    return result
