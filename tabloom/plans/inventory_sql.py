"""What the inventory jobs return, stated independently in DuckDB SQL. The tests compare the two."""

from tabloom.sources.schemas import TABLE_SCHEMAS

INPUTS = (
    "catalogue",
    "vehicles_train",
    "vehicles_test",
    "vehicles_extra",
    "passengers_train",
    "passengers_test",
)

COLUMN_ROLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS table_rows,
           count(DISTINCT {column}) AS distinct_values,
           CASE WHEN '{kind}' = 'string' THEN if(distinct_values > 20, 'high_cardinality', 'categorical')
                ELSE if(distinct_values < 10, 'numeric_as_category', 'numeric') END AS column_role
    FROM {table}
    """
    for table in ("catalogue", "vehicles_train", "passengers_train")
    for column, kind in TABLE_SCHEMAS[table].items()
)

MISSING_VALUE_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS table_rows,
           count(*) - count({column}) AS nulls, avg(({column} IS NULL)::INT) AS null_ratio,
           (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
    FROM {table}
    """ for table in INPUTS for column in TABLE_SCHEMAS[table])
