"""Output paths and writers for a job's tables, reports and models."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabloom.session import run_concurrently, get_default_output_dir
from tabloom.sources.csv_files import CSV_OPTIONS
from tabloom.sources.flag_matrix import RECORD_DELIMITER, FlagMatrixLayout

RunDate = datetime.date | str | None


@dataclass(frozen=True)
class RunFolder:
    """The outputs of a single job run, laid out as ``<root>/<job>/<output>/<run>``.

    ``run`` is a partition directory such as ``run_date=2025-03-01``. Reading ``<root>/<job>/<output>`` therefore
    returns an output's history with the run as a partition column, and a rerun overwrites only its own partitions.
    """

    spark: SparkSession
    root: str
    job: str
    run: str

    @classmethod
    def dated(
        cls, spark: SparkSession, root: str | None, job: str, run_date: RunDate = None
    ) -> RunFolder:
        """Create a run partitioned by date (today by default). ``root`` falls back to the default output directory."""
        date = datetime.date.fromisoformat(str(run_date or datetime.date.today()))
        return cls(
            spark, root or get_default_output_dir(spark), job, f"run_date={date}"
        )

    @classmethod
    def versioned(
        cls, spark: SparkSession, root: str | None, job: str, version: int
    ) -> RunFolder:
        """Create a run partitioned by model version."""
        return cls(
            spark,
            root or get_default_output_dir(spark),
            job,
            f"run_version={int(version)}",
        )

    @classmethod
    def stamped(cls, spark: SparkSession, root: str | None, job: str) -> RunFolder:
        """Create a run with a unique timestamped ID, so it never overwrites an earlier run."""
        run_id = f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return cls(
            spark, root or get_default_output_dir(spark), job, f"run_id={run_id}"
        )

    def path(self, output: str) -> str:
        """Return the directory of ``output`` for this run."""
        return f"{self.root}/{self.job}/{output}/{self.run}"

    def write(
        self, output: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        df.write.parquet(self.path(output), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(output))

    def write_csv(
        self, output: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as CSV with a header and read it back."""
        df.write.save(
            self.path(output),
            format="csv",
            mode="overwrite",
            partitionBy=partition_by,
            **CSV_OPTIONS,
        )
        reader = self.spark.read.schema(df.schema).options(
            **CSV_OPTIONS, multiLine=True
        )
        return reader.csv(self.path(output), maxColumns=len(df.columns) + 1)

    def write_matrix(
        self, output: str, layout: FlagMatrixLayout, df: DataFrame, subdir: str = ""
    ) -> DataFrame:
        """Write rows with sparse ``slots`` as dense CSV, optionally under ``subdir``, and read them back."""
        path = f"{self.path(output)}/{subdir}"
        options = {"lineSep": RECORD_DELIMITER, "maxRecordsPerFile": 0}
        layout.lines(df).write.save(path, format="text", mode="overwrite", **options)
        return layout.rows(self.spark.read.text(path, lineSep=RECORD_DELIMITER))

    def write_reports(
        self, reports: Mapping[str, Callable[[], DataFrame]], as_csv: bool = False
    ) -> dict[str, DataFrame]:
        """Build and write independent reports concurrently, and read each one back."""

        def write_report(output: str) -> DataFrame:
            return (self.write_csv if as_csv else self.write)(output, reports[output]())

        return dict(
            zip(
                reports,
                run_concurrently(
                    self.spark, [partial(write_report, output) for output in reports]
                ),
            )
        )

    def save_model(self, output: str, model: MLWritable) -> None:
        """Save a fitted model to ``path(output)``."""
        model.write().overwrite().save(self.path(output))

    def read(self, output: str, schema: str) -> DataFrame:
        """Read a Parquet output of this run with the given schema, without scanning other runs."""
        return self.spark.read.schema(schema).parquet(self.path(output))
