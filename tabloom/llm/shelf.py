"""Join large annotation tables to documents without shuffling the document text.

Documents are written once to a bucketed table, each by the task that read it. Annotations are then repartitioned to
the buckets containing their documents and sorted immediately before them. Duplicate rows stay in the partition they
were read from, so heavily duplicated documents do not cause skew.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    first,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tabloom.llm.corpus import (
    document_key,
    join_materialized,
    alias_columns,
    temp_column_name,
)
from tabloom.operators import lookup
from tabloom.session import new_scratch_path, partition_count

# Buckets are assigned by hash, so each task's rows are split into several sub-partitions to balance bucket sizes.
PARTITIONS_PER_TASK = 8
BUCKETS_PER_TASK = 2


class DocumentStore:
    """Lazily materialized documents, intended for repeated joins with annotations that cover most rows."""

    def __init__(self, docs: DataFrame):
        self.docs = docs

    def join(self, annotations: DataFrame, how: str = "left") -> DataFrame:
        """Join ``annotations``, which has one row per ``document_key``; ``how`` is ``left`` or ``inner``.

        Small tables are broadcast. The join is null-safe on IDs, and annotation columns replace document columns of
        the same name.
        """
        lookup_table = lookup.Lookup.of(annotations)
        if lookup_table.size <= lookup.BROADCAST_BYTES:
            return join_materialized(self.docs, lookup_table, document_key(), how)
        value_cols = [
            name for name in annotations.columns if name not in document_key()
        ]
        struct_col = temp_column_name("found")
        joined = self._deliver(
            lookup_table.table.select(
                *document_key(), struct(*value_cols).alias("found")
            )
        )
        filtered = joined if how == "left" else joined.where("found IS NOT NULL")
        flattened = filtered.select("doc.*", "found").toDF(
            *self.docs.columns, struct_col
        )
        return flattened.withColumns(
            {name: col(struct_col)[name] for name in value_cols}
        ).drop(struct_col)

    def _deliver(self, annotations: DataFrame) -> DataFrame:
        """Attach annotations to documents. The union is co-partitioned, so the window needs a sort but no shuffle."""
        key_cols = list(document_key())
        routed = lookup.join_null_safe(
            self._piles.select("pile", *key_cols).distinct(),
            annotations,
            key_cols,
            "inner",
        )
        merged = self._piles.unionByName(
            routed.repartition(self._buckets, "pile"), allowMissingColumns=True
        )
        window = (
            Window.partitionBy("pile", *key_cols)
            .orderBy("is_doc")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return merged.withColumn("found", first("found").over(window)).where("is_doc")

    @cached_property
    def _buckets(self) -> int:
        max_buckets = int(
            self.docs.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return min(BUCKETS_PER_TASK * max(partition_count(self.docs), 1), max_buckets)

    @cached_property
    def _piles(self) -> DataFrame:
        """Bucketed table of each ``doc``, its key and its sub-partition (``pile``). Dropped from the catalog once opened."""
        spark = self.docs.sparkSession
        table_name = f"tabloom{temp_column_name('shelf')}"
        key_cols = document_key()
        subpartition = spark_partition_id() * PARTITIONS_PER_TASK + pmod(
            xxhash64(*key_cols), lit(PARTITIONS_PER_TASK)
        )
        keyed_docs = self.docs.select(
            *alias_columns(key_cols), struct("*").alias("doc")
        ).withColumn("pile", subpartition)
        keyed_docs.write.bucketBy(self._buckets, "pile").saveAsTable(
            table_name,
            format="parquet",
            path=new_scratch_path(spark),
            compression="zstd",
        )
        # Strip the table qualifier from the columns, or Spark would not treat them as co-partitioned with the annotations.
        bucketed_docs = spark.table(table_name).toDF(*keyed_docs.columns)
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_docs.withColumn("is_doc", lit(True))
