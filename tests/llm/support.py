"""Helpers for building small synthetic corpora and comparing results regardless of row order."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (-7, "naïve 😀 \u00a0 İstanbul \x00"),
]

# Column names that the operators use internally, included to detect name collisions.
PASSTHROUGH_COLUMNS = "digest text_hash node start end value kind block key row rank _key_0 _row count".split()


def random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, rows):
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_passthrough_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*PASSTHROUGH_COLUMNS, "dotted.name", *extra_columns)
        ),
    )


def passthrough_columns_unchanged(rows):
    return all(
        row[name] == "mine"
        for row in rows
        for name in (*PASSTHROUGH_COLUMNS, "dotted.name")
    )


def write_table(directory, name, rows, schema=DOCUMENTS_SCHEMA):
    """Write rows as a Parquet input table and return its directory. Requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(table, f"{directory}/{name}.parquet")
    return str(directory)


def to_multiset(rows, *columns):
    return Counter(
        tuple(row[name] for name in columns) if columns else tuple(row) for row in rows
    )


def run_sql(sql, directory, table):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{directory}/{table}.parquet'"
        )
        return to_multiset(connection.execute(sql).fetchall())


def uses_python_worker(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
