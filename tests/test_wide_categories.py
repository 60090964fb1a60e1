"""Tests for jobs that encode each category level as a column, using synthetic high-cardinality data."""

from itertools import batched

import numpy as np
import pytest

from tabloom.features.encoding import MultiHotEncoder
from tabloom.plans.catalogue.feature_table import catalogue_training_matrix
from tabloom.session import create_local_dataframe
from tabloom.sources.flag_matrix import FlagMatrixLayout
from tabloom.sources.outputs import RunFolder
from tests.support import write_table, read_csv_output

NUM_LEVELS = 5000
NUM_MATERIALS = 20_000


def test_training_matrix_supports_twenty_thousand_materials(spark, tmp_path):
    base_product = {
        "product_id": "01",
        "main_cat_code": "men",
        "colors": "000000",
        "details": "A shirt",
    }
    material_batches = batched(
        (f"Shell:Fibre{number} 100%" for number in range(NUM_MATERIALS)), 20
    )
    products = [
        {
            **base_product,
            "row_no": index,
            "product_name": f"shirt {index}",
            "price": index % 9,
            "materials": "\n".join(materials),
        }
        for index, materials in enumerate(material_batches)
    ]
    write_table(tmp_path, "category_keywords", [{"keyword_no": 1, "keyword": "shirt"}])
    actual = (
        catalogue_training_matrix(spark, write_table(tmp_path, "catalogue", products))
        .toPandas()
        .set_index("feature")
    )
    assert len(actual) == NUM_MATERIALS
    assert actual.loc["Fibre70"].tolist()[:3] == pytest.approx(
        [1, len(products) - 1, np.log(4)]
    )


def test_multi_hot_encoding_stays_sparse_with_large_vocabulary(spark):
    train_df = spark.range(60_000).selectExpr(
        "id", "array(format_string('a%05d', id), format_string('b%05d', id)) flags"
    )
    model = MultiHotEncoder("flags").fit(train_df)
    test_df = create_local_dataframe(
        spark,
        [(0, ["b00007", "new", None, "a00003"]), (1, None)],
        "id int, flags array<string>",
    )
    populated_vector, empty_vector = (
        row.features for row in model.transform(test_df).orderBy("id").collect()
    )
    assert (
        populated_vector.size,
        populated_vector.indices.tolist(),
        empty_vector.numNonzeros(),
    ) == (120_000, [3, 60_007], 0)


def test_matrix_with_name_collisions_and_special_characters_round_trips_in_spark_and_pandas(
    spark, tmp_path
):
    feature_names_df = create_local_dataframe(
        spark,
        enumerate(["deck_F", "deck_f", 'a,"b"\nc', "NOTE"]),
        "slot int, feature string",
    )
    rows = [
        (1, ' two\nlines, "quoted" ', [0, 3]),
        (2, None, []),
        (3, "#1,1", [0, 1, 2, 3]),
        (4, "é", [1]),
    ]
    df = create_local_dataframe(
        spark, rows, "id int, note string, slots array<int>"
    ).repartition(2)
    run_folder = RunFolder.stamped(spark, str(tmp_path), "job")
    assert (
        sorted(
            run_folder.write_matrix(
                "matrix", FlagMatrixLayout.of(df, ["id", "note"], feature_names_df), df
            ).collect()
        )
        == rows
    )
    output_pdf = read_csv_output(tmp_path, "job/matrix").set_index("id").sort_index()
    assert (
        list(output_pdf) == ["note", "deck_F", "deck_f~2", 'a,"b"\nc', "NOTE~2"]
        and output_pdf.note[1] == rows[0][1]
    )
    assert output_pdf["deck_f~2"].tolist() == [0, 0, 1, 1]
