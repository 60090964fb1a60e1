"""Ready-to-run corpus reports. Each takes a Spark session and an input directory, and processes every input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    lit,
    log1p,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sha2,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from tabloom.llm import licenses, personal_data, secret_scan, toxicity
from tabloom.llm.chat_format import format_chats
from tabloom.llm.conversation_repair import repair_conversations, explode_repaired_turns
from tabloom.llm.corpus import store, text_or_empty
from tabloom.llm.decontamination import mark_contaminated
from tabloom.llm.exact_dedup import mark_exact_duplicates
from tabloom.llm.mixing import mix_sources, word_count
from tabloom.llm.similarity_join import cluster_near_duplicates
from tabloom.llm.spans import SpanRule
from tabloom.llm.substring_dedup import remove_repeated_substrings
from tabloom.llm.url_filter import apply_url_rules
from tabloom.llm.whitening import fit_whitening, identity_error, is_valid_vector
from tabloom.operators.ordering import add_row_numbers
from tabloom.session import materialize, create_local_dataframe, spread

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Embeddings are quantized in steps of 1 / EMBEDDING_STEPS. Those that are then equal count as duplicates.
EMBEDDING_STEPS = 256


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the third of document ids held out for evaluation."""
    return read(spark, data_dir, "labels").where(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def _span_report(spans_df: DataFrame, base_rules: Sequence[SpanRule]) -> DataFrame:
    """Summarize each document with a count per base rule, a digest of the base spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in base_rules]
    return spans_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII spans: email and IP addresses, card and phone numbers, and identifiers learned from context."""
    return _span_report(
        personal_data.find_personal_data(_read_documents(spark, data_dir)),
        personal_data.RULES,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans: password and token assignments, access keys, long hex strings and known credential formats."""
    return _span_report(
        secret_scan.find_secrets(_read_documents(spark, data_dir)),
        secret_scan.GENERIC_RULES,
    )


def mix_with_cyclic_weights(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Mix sources with weights 1, 2, 3, 1, ... assigned in source name order, nulls last.

    Short documents are less likely to get an extra copy.
    """
    sources_df = add_row_numbers(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    weights_df = sources_df.selectExpr("source", "(place - 1) % 3 + 1 AS weight")
    return mix_sources(docs, weights_df, size, priority=log1p("size"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus and report the words sampled from each document, including repeats."""
    sizes_df = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mixed_df = mix_with_cyclic_weights(sizes_df, col("size"))
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the license families it mentions and the specific license notices it contains."""
    family_labels = [template.label for template in licenses.FAMILY_PHRASES]
    licenses_df = licenses.find_licenses(_read_documents(spark, data_dir))
    return licenses_df.withColumn(
        "base", F.filter("licenses", lambda notice: notice.label.isin(family_labels))
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS LONG) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similarity links."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained id and the size of each document's exact-duplicate group."""
    marked_df = mark_exact_duplicates(_read_documents(spark, data_dir))
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    marked_df = mark_contaminated(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return marked_df.selectExpr(
        "doc_id", "contaminated", "containment", "array_join(item_ids, ',') AS items"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier 20-word sequences, and hash the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeated_substrings(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules_df = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def _scaled_squared_distance(
    vector: Column, count: int, sums: Sequence[int | None]
) -> Column:
    """Return an integer vector's squared distance from the mean times ``count`` squared, or null on 64-bit overflow."""
    totals = lit(list(sums)).cast("array<long>")
    scale = lit(count).cast("long")
    offsets = zip_with(
        vector, totals, lambda x, total: try_subtract(try_multiply(x, scale), total)
    )
    return aggregate(
        offsets, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Quantize valid embeddings in steps of 1/256 and whiten them along the top principal components.

    The model is fitted on deduplicated vectors. The result has one row per embedding and component, and includes the
    number of fitted vectors, the embedding's exact deviation from the mean, the component's explained variance ratio,
    and the distance between the whitened covariance and the identity matrix.
    """
    embedding = col("embedding").cast("array<double>")
    vector = col("vector")
    quantized = transform(embedding, lambda x: floor(x * EMBEDDING_STEPS))
    vectors_df = (
        read(spark, data_dir, "embeddings")
        .where(is_valid_vector(embedding))
        .select("vec_id", quantized.alias("vector"))
    )
    distinct_df = store(vectors_df.select(vector).distinct())
    model = fit_whitening(distinct_df, "vector", components)
    entries_df = distinct_df.where(model.accepts(vector)).select(
        posexplode(vector).alias("dimension", "entry")
    )
    sums = [
        total
        for _, total in sorted(
            entries_df.groupBy("dimension").agg(try_sum("entry")).collect()
        )
    ]
    metric_columns = _scaled_squared_distance(vector, model.count, sums).alias(
        "deviation"
    ), model.apply(vector).alias("scores")
    scored_df = vectors_df.where(F.size(vector) == len(sums)).select(
        "vec_id", *metric_columns
    )
    return scored_df.select(
        "vec_id", "deviation", posexplode_outer("scores").alias("at", "whitened")
    ).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "at").alias(
            "explained"
        ),
        lit(identity_error(model, distinct_df, "vector")).alias("identity_error"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation into alternating turns at minimum edit cost and return the turns with their edits."""
    return explode_repaired_turns(
        repair_conversations(read(spark, data_dir, "conversations"))
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask covering the assistant's turns."""
    return format_chats(read(spark, data_dir, "conversations"))


REPORTS = (
    toxicity_scores,
    personal_data_spans,
    source_mix,
    secret_spans,
    license_labels,
    similar_documents,
    exact_copies,
    benchmark_leaks,
    repeated_passages,
    url_verdicts,
    whitened_embeddings,
    repaired_conversations,
    formatted_chats,
)
