"""Tests for reading inputs, writing outputs, and running a job from the command line."""

import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import day
from tabloom.plans.catalogue import sql as catalogue_sql
from tabloom.plans.catalogue.products import material_components
from tabloom.plans.catalogue.reports import catalogue_explore_report
from tabloom.plans.evaluation.mistakes import passenger_error_report
from tabloom.plans.passengers.manifest import passenger_features
from tabloom.plans.passengers.sql import PASSENGER_FEATURES
from tabloom.session import collect_bounded, get_shared_dir, create_local_dataframe
from tabloom.sources.csv_files import read_csv
from tabloom.sources.outputs import RunFolder
from tests.support import assert_same_rows, read_pandas_table, run_sql


def test_read_csv_preserves_leading_zeros_and_maps_missing_tokens_to_null(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(
        'size,code,note\n1.5,000142,"two\nlines, ""quoted"""\nN/A,12E345,None\n'
    )
    df = read_csv(
        spark,
        str(tmp_path / "in.csv"),
        {"code": "string", "size": "double", "note": "string"},
        multi_line=True,
    )
    assert df.collect() == [
        ("000142", 1.5, 'two\nlines, "quoted"'),
        ("12E345", None, None),
    ]


def test_read_csv_accepts_camel_case_headers_and_unnamed_key_column(spark, tmp_path):
    (tmp_path / "in.csv").write_text(",mainCatCode,VRDeck\n7,kids,1.5\n")
    schema = {"row_no": "bigint", "vr_deck": "double", "main_cat_code": "string"}
    assert read_csv(spark, str(tmp_path / "in.csv"), schema).collect() == [
        (7, 1.5, "kids")
    ]


def test_jobs_accept_csv_input_without_unused_columns(spark, small_dir, tmp_path):
    read_pandas_table(small_dir, "catalogue").drop(
        columns=["url", "brand_name"]
    ).to_csv(tmp_path / "catalogue.csv", index=False)
    for name in ("passengers_train", "passengers_test"):
        read_pandas_table(small_dir, name).to_csv(tmp_path / f"{name}.csv", index=False)
    assert_same_rows(
        material_components(spark, str(tmp_path)).toArrow(),
        run_sql(small_dir, catalogue_sql.MATERIAL_COMPONENTS),
    )
    assert_same_rows(
        passenger_features(spark, str(tmp_path)).toArrow(),
        run_sql(small_dir, PASSENGER_FEATURES),
    )


def test_rerun_overwrites_only_its_date_partition(spark, tmp_path):
    for run_date, num_rows in (("2025-03-01", 3), ("2025-03-02", 4), ("2025-03-01", 1)):
        RunFolder.dated(spark, str(tmp_path), "job", run_date).write(
            "report", spark.range(num_rows)
        )
    daily_counts_df = (
        spark.read.parquet(str(tmp_path / "job" / "report"))
        .groupBy(day("run_date"))
        .count()
    )
    assert dict(daily_counts_df.collect()) == {1: 1, 2: 4}
    with pytest.raises(ValueError):
        RunFolder.dated(spark, str(tmp_path), "job", "../elsewhere")


def test_explore_report_outputs_match_standalone_queries(spark, small_dir, tmp_path):
    catalogue_explore_report(spark, small_dir, str(tmp_path), "2025-03-01")
    report_paths = {
        path.parent.name: path
        for path in tmp_path.glob("catalogue_explore/*/run_date=2025-03-01")
    }
    assert {
        "column_roles",
        "price_densities",
        "top_names",
    } < report_paths.keys() and len(report_paths) == 8
    for name in (
        "category_price_profile",
        "category_gender_price_boxes",
        "price_by_material",
    ):
        actual = spark.read.parquet(str(report_paths[name])).toArrow()
        assert_same_rows(
            actual, run_sql(small_dir, getattr(catalogue_sql, name.upper()))
        )


def test_csv_output_round_trips_exactly(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [(' a, "b"\nc ', 0.1 + 0.2, True), (None, None, False)],
        "text string, x double, flag boolean",
    )
    assert set(
        RunFolder.dated(spark, str(tmp_path), "job").write_csv("out", df).collect()
    ) == set(df.collect())


def test_error_reports_are_partitioned_by_selected_run_date(
    spark, awkward_dir, tmp_path
):
    assert {
        row.model_name
        for row in passenger_error_report(
            spark, awkward_dir, str(tmp_path), run_no=1
        ).collect()
    } == {"one class"}
    assert len(list(tmp_path.glob("passenger_errors/*/run_date=2025-03-03"))) == 3
    with pytest.raises(ValueError, match="run 99 is not stored"):
        passenger_error_report(spark, awkward_dir, run_no=99)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 levels"):
        collect_bounded(spark.range(4), 3, "levels")
