"""Weighted source mixing using Pareto order sampling (Rosén 1997)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tabloom.llm.corpus import join_annotations, temp_column_name, text_or_empty
from tabloom.operators.lookup import attach, join_null_safe
from tabloom.operators.ordering import running_totals
from tabloom.session import materialize


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text has a count of 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add ``target`` to a materialized DataFrame with a ``source_size`` and a ``weight`` per source.

    The fraction ``share`` of the total size is allocated to sources by weight. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed to the other sources until none exceeds its cap.
    """
    cap = max_repeats * col("source_size")
    weight = col("weight")
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= size_per_weight * weight
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), size_per_weight * weight)
            )
        size_per_weight = (share * total_size - capped_size) / uncapped_weight
        prev_capped_count = capped_count


def _pareto_rank(sample_hash: Column, inclusion_prob: Column) -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is at least 1, null if it is 0."""
    uniform = (shiftrightunsigned(sample_hash, 12) + 0.5) / 2.0**52
    odds_ratio = (uniform / (1 - uniform)) * try_divide(
        1 - inclusion_prob, inclusion_prob
    )
    return when(inclusion_prob >= 1, 0.0).otherwise(odds_ratio)


def _allocate_source_quotas(
    sampling_units: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target, number of full copies, remainder, and inclusion rate per unit of priority."""
    sizes = sampling_units.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(col("size") * col("priority")).alias("mass"),
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_null_safe(sizes, source_weights, ["source"]).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    return (
        compute_source_targets(materialize(sources), share, max_repeats)
        .withColumn(
            "whole", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", expr("greatest(target - whole * source_size, 0)"))
        .withColumn("rate", expr("try_divide(remainder, mass)"))
    )


def _compute_rank_cutoffs(sampling_units: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's rank at which cumulative size is closest to the remainder. Large sources are range-partitioned."""
    rank = _pareto_rank(col("draw"), col("rate") * col("priority")).alias("rank")
    ranked = (
        attach(sampling_units, quotas.select("source", "rate", "remainder"), ["source"])
        .groupBy("source", "remainder", rank)
        .agg(F.sum("size").alias("size"))
        .where("rank IS NOT NULL")
    )
    within_quota = running_totals(ranked, ["source"], ["rank"], ["size"]).where(
        "size_upto - size / 2 <= remainder"
    )
    return within_quota.groupBy("source").agg(F.max("rank").alias("cutoff"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    priority: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times each document appears in the mix.

    ``weights`` has the columns ``source`` and ``weight``; see ``compute_source_targets``. Each source is repeated in
    full as many times as fits in its target, and the remainder is filled by a fixed-size sample. Both are measured in
    units of ``size`` (words by default). Inclusion probabilities are proportional to ``priority``, which may reference
    the added ``size`` column, and documents are selected in order of Pareto rank (random odds over inclusion odds).
    Each source ends up within half a document of its target. The random draw depends only on ``seed``, ID and size.

    A null source is treated as a regular source, and sources without a positive weight get no copies. A null or
    negative size or priority is treated as 0. Rows with the same source, ID, size and priority are sampled together.
    Text is never truncated, empty input produces empty output, and added columns replace existing ones of the same name.
    """
    sized_docs = docs.withColumn(
        "size", greatest((word_count() if size is None else size).cast("long"), lit(0))
    )
    priority = (
        lit(1.0) if priority is None else greatest(priority.cast("double"), lit(0.0))
    )
    sample_hash = xxhash64(lit(seed), col("doc_id").cast("long"), "size")
    sampling_units = materialize(
        sized_docs.select(
            "source", "size", priority.alias("priority"), sample_hash.alias("draw")
        )
    )
    quotas = _allocate_source_quotas(sampling_units, weights, share, max_repeats)
    plan_col = temp_column_name("plan")
    plans = join_null_safe(
        quotas, _compute_rank_cutoffs(sampling_units, quotas), ["source"]
    ).select(
        "source",
        struct("source_size", "target", "whole", "rate", "cutoff").alias(plan_col),
    )
    plan = col(plan_col)
    extra_copy = when(
        _pareto_rank(sample_hash, plan.rate * priority) <= plan.cutoff, 1
    ).otherwise(0)
    new_columns = {
        "source_size": plan.source_size,
        "target": plan.target,
        "copies": plan.whole + extra_copy,
    }
    return (
        join_annotations(sized_docs, plans, {"source": col("source")})
        .withColumns(new_columns)
        .drop(plan_col)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, numbered from 1 in ``copy_no``."""
    return mixed_docs.where("copies > 0").withColumn(
        "copy_no", explode(sequence(lit(1), "copies"))
    )
