"""Batch equivalents of the streaming aggregations in DuckDB SQL, used as reference queries in the tests."""

from tabloom.plans.catalogue.sql import PRODUCTS
from tabloom.plans.evaluation.sql import CALLS, CONFUSION

STREAM_CATEGORY_PRICES = f"""{PRODUCTS}
SELECT category, gender, count(*) AS products, avg(price) AS mean_price, min(price) AS min_price,
       max(price) AS max_price, avg(CASE WHEN price > -1 THEN ln(1 + price) END) AS mean_log_price
FROM products GROUP BY 1, 2
"""

STREAM_CONFUSION_COUNTS = f"{CALLS} SELECT run_date, run_no, model_name, {CONFUSION} FROM calls GROUP BY 1, 2, 3"

_LEVELS = """
SELECT column_name, level, count(*) AS n
FROM (UNPIVOT (SELECT * REPLACE (model_year::TEXT AS model_year) FROM {})
      ON brand, model, model_year, fuel_type, transmission, ext_col, int_col, accident
      INTO NAME column_name VALUE level)
GROUP BY 1, 2
"""

STREAM_LEVEL_DRIFT = f"""
SELECT column_name, level, arrived.n AS stream_rows, coalesce(known.n, 0) AS train_rows,
       stream_rows / (SELECT count(*) FROM vehicles_test) AS stream_share,
       train_rows / (SELECT nullif(count(*), 0) FROM vehicles_train) AS train_share, known.n IS NULL AS is_unseen
FROM ({_LEVELS.format("vehicles_test")}) arrived
LEFT JOIN ({_LEVELS.format("vehicles_train")}) known USING (column_name, level)
"""
