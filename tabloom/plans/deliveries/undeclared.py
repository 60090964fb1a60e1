"""Load delivered files that have no declared schema by inferring their columns and types."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    try_element_at,
    when,
)

from tabloom.functions.sql_text import disambiguate_column_names, quoted
from tabloom.plans import job
from tabloom.session import (
    collect_bounded,
    run_concurrently,
    new_scratch_path,
    create_local_dataframe,
    spread,
)
from tabloom.sources.deliveries import refused, parse_schemaless_records
from tabloom.sources.inference import infer_types
from tabloom.sources.outputs import RunFolder
from tabloom.sources.schemas import Schema
from tabloom.sources.tables import read_table

MAX_COLUMNS = 1_000_000

SUMMARY_SCHEMA = (
    "dataset string, column_name string, inferred_type string, "
    "filled bigint, missing bigint, distinct_values bigint, total double"
)


def safe_folder_name(dataset: str) -> str:
    """Return the dataset name if it is safe to use as a folder name, otherwise a name derived from its hash."""
    is_safe = re.fullmatch("[a-z][a-z0-9_]{0,63}", dataset)
    return (
        dataset
        if is_safe
        else f"dataset-{hashlib.sha256(dataset.encode()).hexdigest()[:32]}"
    )


def infer_schemas(records: DataFrame) -> dict[str, Schema]:
    """Infer each dataset's schema from all of its values, ordering columns by first appearance."""
    cells = records.select(
        "dataset", "file_id", posexplode("cells").alias("at", "column_name", "cell")
    )
    first_seen = F.min(struct("file_id", "at")).alias("first_seen")
    columns = collect_bounded(
        infer_types(cells, ["dataset", "column_name"], first_seen),
        MAX_COLUMNS,
        "columns",
    )
    schemas = defaultdict(dict)
    for column in sorted(columns, key=lambda column: column.first_seen):
        schemas[column.dataset][column.column_name] = column.inferred_type
    return dict(schemas)


def compute_column_stats(df: DataFrame) -> list[tuple]:
    """Return each column's non-null, null and distinct counts, and its sum (numbers, true values or string lengths)."""
    struct_exprs = []
    for name, dtype in df.dtypes:
        # Adding 0 normalizes -0.0 to 0.0.
        value_expr = f"{quoted(name)} + 0D" if dtype == "double" else quoted(name)
        amount_expr = f"length({value_expr})" if dtype == "string" else value_expr
        struct_exprs.append(
            f"struct({len(struct_exprs)} AS at, string({value_expr}) AS level, double({amount_expr}) AS amount)"
        )
    agg_exprs = (
        "count(level)",
        "count_if(level IS NULL)",
        "count(DISTINCT level)",
        "sum(amount)",
    )
    stats_df = (
        df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("at")
        .agg(*map(expr, agg_exprs))
    )
    stats_by_index = {index: stats for index, *stats in stats_df.collect()}
    return [
        tuple(stats_by_index.get(index, (0, 0, 0, None)))
        for index in range(len(struct_exprs))
    ]


def _load_dataset(
    records: DataFrame, run: RunFolder, dataset: str, schema: Schema
) -> list[tuple]:
    dataset_records = records.where(col("shelf") == sha2(lit(dataset), 256)).where(
        "record_no > 0"
    )
    typed = dataset_records.select(
        *(
            try_element_at("cells", lit(name)).cast(dtype)
            for name, dtype in schema.items()
        )
    )
    written = run.write(
        f"tables/{safe_folder_name(dataset)}",
        typed.toDF(*disambiguate_column_names(list(schema))),
    )
    return [
        (dataset, *column, *stats)
        for column, stats in zip(schema.items(), compute_column_stats(written))
    ]


@job
def csv_inferred_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivered dataset into a table whose schema is inferred from all of its values.

    Columns are matched by name, so files may have different columns or a different column order. Rejected records
    are quarantined with a reason. Returns per-column statistics computed from the written tables.
    """
    run = RunFolder.stamped(spark, output_dir, "inferred_load")
    staging_path = new_scratch_path(spark)
    files = spread(
        read_table(spark, data_dir, "csv_files").select("file_id", "dataset", "body")
    )
    # Parse once and stage the records partitioned by dataset, so each table load reads only its own partition.
    parsed = parse_schemaless_records(files).withColumn(
        "shelf", when(isnull("reason"), sha2("dataset", 256))
    )
    parsed.write.parquet(staging_path, partitionBy="shelf")
    records = spark.read.schema(parsed.schema).parquet(staging_path)
    schemas = infer_schemas(records.where("shelf IS NOT NULL"))
    load_tasks = [
        partial(_load_dataset, records, run, dataset, schema)
        for dataset, schema in schemas.items()
    ]
    _, *summaries = run_concurrently(
        spark, [partial(run.write, "refused", refused(records)), *load_tasks]
    )
    return run.write(
        "columns",
        create_local_dataframe(
            spark, [row for summary in summaries for row in summary], SUMMARY_SCHEMA
        ),
    )
