"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from recordmill.functions.expressions import total
from recordmill.llm.texts import word_count
from recordmill.operators.joins import lookup_join
from recordmill.operators.ranking import number_rows
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.scratch import materialize, materialize_with_metrics

# Partition the random draws into 4096 blocks by their leading bits, so that no task sorts a whole source.
_BITS_WITHIN_BLOCK = 52


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning the weights of `cycle` round-robin in code point order, nulls last."""
    sources_df = number_rows(
        docs.select("source").distinct(),
        [col("source").asc_nulls_last()],
        "rank",
        start=0,
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources_df.select(
        "source", weights[(col("rank") % len(cycle)).cast("int")].alias("weight")
    )


def source_targets(
    sources_df: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add `target`, each source's allocation of the budget, to (source, source_size, weight).

    The budget is `budget_ratio` times the total size and is allocated in proportion to weight.
    Sources that would repeat more than `max_epochs` times are capped, and the excess is redistributed
    among the others until none exceeds its cap. If the budget still cannot be fully allocated, every
    source with a positive weight ends at its cap.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    is_invalid = ~weight.between(0, 1e300)
    sources_df, metrics = materialize_with_metrics(
        sources_df, size=total("source_size"), invalid=count_if(is_invalid)
    )
    if metrics["invalid"] or budget_ratio < 0 or max_epochs < 0:
        raise ValueError(
            "Weights, the budget and the maximum of epochs must be finite and not negative"
        )
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        capped_size, uncapped_weight = sources_df.agg(
            total(when(is_capped, cap)), total(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget_ratio * metrics["size"] - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", least(weight * level, cap))
        level = next_level


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_ratio: float,
    max_epochs: float,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count by default), `source_size`, `target` and the number of `copies` in the mix to `docs`.

    `weights` has columns (source, weight); see `source_targets`. Every document is included once per
    full epoch of its source. For the remaining partial epoch, documents are sampled in a seeded order
    while that brings the source closer to its target, so the error is at most half a document. The
    sampling order depends only on the ids and the seed, and the text column is never shuffled.

    A null source is treated like any other, and a source without a weight gets no copies. Null and
    empty texts have size 0. Rows that share an id, including null, each count and are sampled
    together. Existing columns with the four output names are replaced. Empty input returns no rows.
    """
    size = word_count() if size is None else coalesce(size, lit(0)).cast("bigint")
    draw = xxhash64(lit(seed).cast("bigint"), "doc_id")
    sized_df = docs.select("source", draw.alias("draw"), size.alias("size"))
    draws_df = materialize(
        sized_df.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )

    source_sizes_df = draws_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_df = _join_by_source(
        source_sizes_df,
        weights.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
    )
    targets_df = source_targets(
        weighted_df.fillna({"weight": 0.0}), budget_ratio, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets_df = targets_df.select(
        "source", "source_size", "target", epochs.alias("epochs")
    )
    plan_df = _join_by_source(targets_df, _find_cutoff_draws(draws_df, targets_df))

    # Pack the plan into one struct named after an output column to avoid name collisions with input columns.
    packed_df = plan_df.select(
        "source", struct("source_size", "target", "epochs", "last_draw").alias("copies")
    )
    extra_copy = coalesce(draw <= col("copies.last_draw"), lit(False)).cast("int")
    return _join_by_source(
        docs.withColumn("size", size).drop("copies"), packed_df
    ).withColumns(
        {
            "source_size": col("copies.source_size"),
            "target": col("copies.target"),
            "copies": (col("copies.epochs") + extra_copy).cast("int"),
        }
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated by the number of copies that `plan_mix` assigns it."""
    packed_df = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    plan_df = plan_mix(
        packed_df, weights, budget_ratio=budget_ratio, max_epochs=max_epochs, seed=seed
    )
    return plan_df.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _find_cutoff_draws(draws_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the largest draw included in each source's partial epoch."""
    block = shiftright("draw", _BITS_WITHIN_BLOCK)
    cumulative_df = with_preceding_aggregates(
        draws_df, ["source"], ["draw"], sums={"before": col("size")}, block=block
    )
    sampled_df = _join_by_source(cumulative_df, targets_df).filter(
        "coalesce(before, 0) + size / 2 < target - epochs * source_size"
    )
    return sampled_df.groupBy("source").agg(F.max("draw").alias("last_draw"))


def _join_by_source(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Left-join `sources_df` on `source` with null-safe equality, without sending a skewed source to a single task."""
    # Wrap the join key in a struct so that nulls compare equal.
    join_key = struct("source").alias("key")
    lookup_df = sources_df.select(
        join_key, struct(*sources_df.drop("source").columns).alias("found")
    )
    return lookup_join(
        df.select(join_key, struct("*").alias("row")), lookup_df, ["key"], "left"
    ).select("row.*", "found.*")
