"""Schemas of all input tables, with columns in storage order."""

from __future__ import annotations

from collections.abc import Mapping

from tabloom.functions.sql_text import quoted

Schema = Mapping[str, str]

SPEND_COLUMNS = ("room_service", "food_court", "shopping_mall", "spa", "vr_deck")
BASE_MODELS = ("pred_svr", "pred_lgb1", "pred_lgb1_st", "pred_lgb5_st", "pred_nn")


def omit_columns(schema: Schema, *names: str) -> dict[str, str]:
    """Return a copy of the schema without the given columns."""
    return {name: dtype for name, dtype in schema.items() if name not in names}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


CATALOGUE_SCHEMA = {
    "row_no": "bigint",
    "product_id": "string",
    "product_name": "string",
    "brand_name": "string",
    "url": "string",
    "price": "double",
    "stock_state": "string",
    "coming_soon": "string",
    "color_name": "string",
    "is_online": "string",
    "colors": "string",
    "main_cat_code": "string",
    "details": "string",
    "materials": "string",
}

VEHICLES_SCHEMA = {
    "id": "bigint",
    "brand": "string",
    "model": "string",
    "model_year": "int",
    "milage": "bigint",
    "fuel_type": "string",
    "engine": "string",
    "transmission": "string",
    "ext_col": "string",
    "int_col": "string",
    "accident": "string",
    "clean_title": "string",
    "price": "bigint",
}

EXTRA_VEHICLES_SCHEMA = {
    **omit_columns(VEHICLES_SCHEMA, "id"),
    "milage": "string",
    "price": "string",
}

PASSENGERS_SCHEMA = {
    "passenger_id": "string",
    "home_planet": "string",
    "cryo_sleep": "boolean",
    "cabin": "string",
    "destination": "string",
    "age": "double",
    **dict.fromkeys(SPEND_COLUMNS, "double"),
    "passenger_name": "string",
    "transported": "boolean",
}

BASE_PREDICTIONS_SCHEMA = {
    "id": "bigint",
    "run_version": "int",
    "fold": "int",
    **dict.fromkeys(BASE_MODELS, "double"),
}

PASSENGER_RUNS_SCHEMA = {
    "passenger_id": "string",
    "run_no": "int",
    "run_date": "date",
    "model_name": "string",
    "true_transport": "boolean",
    "predicted_transport": "boolean",
    "score": "double",
}

DELIVERED_FILES_SCHEMA = {
    "file_id": "bigint",
    "dataset": "string",
    "exported_at": "timestamp",
    "landed_at": "timestamp",
    "body": "string",
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "catalogue": CATALOGUE_SCHEMA,
    "category_keywords": {"keyword_no": "bigint", "keyword": "string"},
    "vehicles_train": VEHICLES_SCHEMA,
    "vehicles_test": omit_columns(VEHICLES_SCHEMA, "price"),
    "vehicles_extra": EXTRA_VEHICLES_SCHEMA,
    "vehicles_intake": VEHICLES_SCHEMA,
    "base_oof": BASE_PREDICTIONS_SCHEMA,
    "base_test": omit_columns(BASE_PREDICTIONS_SCHEMA, "fold"),
    "passengers_train": PASSENGERS_SCHEMA,
    "passengers_test": omit_columns(PASSENGERS_SCHEMA, "transported"),
    "passenger_runs": PASSENGER_RUNS_SCHEMA,
    "csv_files": DELIVERED_FILES_SCHEMA,
}

# No job uses these columns in a computation, so inputs may omit them.
OPTIONAL_COLUMNS = (
    "brand_name",
    "url",
    "stock_state",
    "coming_soon",
    "color_name",
    "is_online",
    "passenger_name",
)
