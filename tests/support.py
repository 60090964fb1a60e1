"""Single-node reference implementations and assertion helpers for verifying Spark results."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tabloom.plans.vehicles.sql import VEHICLE_CLEAN_FEATURES
from tabloom.sources.schemas import SPEND_COLUMNS, TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(data_dir, name: str, rows: list[dict], part: int = 0) -> str:
    """Write a Parquet part file to an input table. Columns missing from a row are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part}.parquet"
    )
    return str(data_dir)


def records(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_pandas_table(data_dir, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_csv_output(output_dir, pattern: str) -> pd.DataFrame:
    """Read and concatenate all CSV part files under the directories matching the glob pattern."""
    parts = map(pd.read_csv, Path(output_dir).glob(f"{pattern}/**/part-*"))
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def run_jobs_concurrently(jobs: dict) -> dict[object, Future]:
    """Run jobs in a thread pool, since they mostly wait on small inputs. A failure is raised by that job's future."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def log1p(values):
    return np.log1p(values.where(values > -1))


def rmse(y_true, y_pred) -> float:
    return float(
        np.sqrt(np.mean((np.asarray(y_true, float) - np.asarray(y_pred, float)) ** 2))
    )


def r_squared(y_true, y_pred) -> float:
    return 1 - rmse(y_true, y_pred) ** 2 / np.var(np.asarray(y_true, float))


def auroc(y_true, y_score) -> float:
    is_positive = np.asarray(y_true, bool)
    ranks = pd.Series(np.asarray(y_score)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def add_intercept_column(x) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), np.asarray(x, float)])


def fit_reference_ridge(x, y, penalty: float = 1.0) -> np.ndarray:
    """Return the ridge regression intercept and weights, solved as least squares on an augmented design matrix."""
    design = add_intercept_column(x)
    penalty_rows = np.sqrt(penalty) * np.eye(design.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([design, penalty_rows]),
        np.append(y, np.zeros(len(penalty_rows))),
        rcond=1e-15,
    )[0]


def logistic_probabilities(x, y, x_test) -> np.ndarray:
    """Fit logistic regression with a unit L2 penalty by Newton's method and return probabilities for ``x_test``."""
    design = add_intercept_column(x)
    weights = np.zeros(design.shape[1])
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - np.asarray(y, float)) + penalty @ weights
        weights -= np.linalg.solve(
            (design.T * p * (1 - p)) @ design + penalty, gradient
        )
    return 1 / (1 + np.exp(-add_intercept_column(x_test) @ weights))


def load_passenger_table(data_dir) -> pd.DataFrame:
    """Load training and test passengers, indexed by origin and id, with log-transformed spend columns."""
    tables = {
        origin: read_pandas_table(data_dir, f"passengers_{origin}").set_index(
            "passenger_id"
        )
        for origin in ("train", "test")
    }
    combined = pd.concat(tables, names=["origin"])
    return combined.assign(**{name: log1p(combined[name]) for name in SPEND_COLUMNS})


def load_vehicle_table(data_dir) -> pd.DataFrame:
    """Load cleaned training and test listings, indexed by origin and id, with log-transformed mileage and horsepower."""
    listings = (
        run_sql(data_dir, VEHICLE_CLEAN_FEATURES)
        .to_pandas()
        .set_index(["origin", "id"])
        .sort_index()
    )
    return listings.assign(
        **{name: log1p(listings[name]) for name in ("milage", "engine_hp")}
    )


def load_core_features(data_dir) -> pd.DataFrame:
    features = load_passenger_table(data_dir)[
        ["age", *SPEND_COLUMNS, "cryo_sleep"]
    ].astype(float)
    return (
        (features - features.loc["train"].mean())
        / features.loc["train"].std(ddof=0).replace(0, np.inf)
    ).fillna(0)


def relative_optimality_gap(
    x, weights, lower, upper, cost: float, scale: float = 1.0
) -> float:
    """Return the relative gap between the linear SVM objective at ``weights`` and its minimum.

    A row's loss is the distance from its prediction to the interval [``lower``, ``upper``]. The minimum
    is computed with ADMM, where ``scale`` is the approximate magnitude of the predictions.
    """
    design = add_intercept_column(x)
    rho = cost / scale
    update_matrix = np.linalg.solve(
        np.diag([0.0] + [1.0] * x.shape[1]) + rho * design.T @ design, rho * design.T
    )
    z = dual = np.zeros(len(design))
    for _ in range(3000):
        optimal_weights = update_matrix @ (z - dual)
        prox_input = design @ optimal_weights + dual
        dual = (prox_input - prox_input.clip(lower, upper)).clip(-scale, scale)
        z = prox_input - dual

    def objective(w):
        return (
            w[1:] @ w[1:] / 2
            + cost * np.abs(design @ w - (design @ w).clip(lower, upper)).sum()
        )

    return abs(objective(weights) / objective(optimal_weights) - 1)
