"""Build a training mix from raw documents: filter toxic text, deduplicate, decontaminate, then mix sources.

Each stage takes the session, the previous stage's output, and the directory containing ``labels`` and ``benchmark``.
The filtering stages accept any schema, leave retained rows unchanged, and return empty output for empty input. No
stage truncates text, regardless of length. See the operators' docstrings for the handling of nulls, ties and
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.llm.decontamination import drop_contaminated
from tabloom.llm.exact_dedup import drop_exact_duplicates
from tabloom.llm.jobs import mix_with_cyclic_weights, read, training_labels
from tabloom.llm.mixing import explode_copies
from tabloom.llm.similarity_join import drop_near_duplicates
from tabloom.llm.toxicity import drop_toxic, fit_toxicity
from tabloom.session import new_scratch_path, spread


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the classifier on labelled documents and drop documents scoring >= 0.7. Null text is scored as empty."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (similarity 0.8). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item's shingles. Texts with no words are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document. Null is treated as a separate source.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``copy_no``, overwriting columns with the same names.
    """
    return explode_copies(mix_with_cyclic_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage for the next stage to read."""
    docs = read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, spread(docs), sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
