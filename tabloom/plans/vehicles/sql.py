"""What the vehicle jobs return, stated independently in DuckDB SQL. The tests compare the two."""

from collections.abc import Sequence

from tabloom.plans.chart_sql import bin_index, box_stats_sql, histograms, log1p
from tabloom.sources.schemas import VEHICLES_SCHEMA, omit_columns

RAW = tuple(omit_columns(VEHICLES_SCHEMA, "id", "price"))
WIDE = ("brand", "model", "engine", "transmission", "ext_col", "int_col", "model_year")
LEVELLED = (*WIDE, "fuel_type", "accident", "mileage")
ONE_HOT = ("brand", "model", "fuel_type", "ext_col", "int_col", "accident")
TARGET_CODED = (
    "accident",
    "brand",
    "model_year",
    "fuel_type",
    *WIDE[1:-1],
    "clean_title",
    "mileage",
    "horsepower",
)
NUMBERS = ("model_year", "milage", "mileage", "price", "engine_hp", "litres")


def _cells(table: str, columns: Sequence[str]) -> str:
    """One row per listing and column, with the cell as text ``level`` and, if it is numeric, as ``number``."""
    return " UNION ALL ".join(
        f"""SELECT origin, id, price, '{name}' AS column_name, {name}::TEXT AS level,
                   {name if name in NUMBERS else "NULL"}::DOUBLE AS number FROM {table}"""
        for name in columns
    )


def _pivot_columns_sql(value: str, columns: Sequence[str], suffix: str) -> str:
    return ", ".join(
        f"max({value}) FILTER (column_name = '{name}') AS {name}_{suffix}"
        for name in columns
    )


LISTINGS = r"""
WITH listings AS (
    SELECT *, floor(milage / 100)::BIGINT AS mileage,
        coalesce(try_cast(regexp_extract(engine, '(\d+(?:\.\d+)?)[\t-\r\x85\pZ]*HP', 1) AS DOUBLE), 0) AS engine_hp,
        coalesce(try_cast(regexp_extract(engine, '(\d+(?:\.\d+)?)[\t-\r\x85\pZ]*L', 1) AS DOUBLE), 0) AS litres,
        coalesce(try_cast(regexp_extract(engine, '(\d+\.?\d*)HP', 1) AS DOUBLE), -1) AS horsepower,
        coalesce(try_cast(regexp_extract(engine, '(\d+(\.\d+)?)L', 1) AS DOUBLE), -1) AS displacement
    FROM (
        SELECT 'train' AS origin, * FROM vehicles_train
        UNION ALL BY NAME SELECT 'test' AS origin, * FROM vehicles_test
        UNION ALL BY NAME SELECT 'extra' AS origin, * REPLACE (
            try_cast(regexp_replace(milage, '\D', '', 'g') AS BIGINT) AS milage,
            try_cast(regexp_replace(price, '\D', '', 'g') AS BIGINT) AS price) FROM vehicles_extra)
), own AS (
    SELECT * FROM listings WHERE origin != 'extra'
), train AS (
    SELECT * FROM listings WHERE origin = 'train'
), recoded AS (
    SELECT * REPLACE (if(fuel_type = '–', 'not supported', fuel_type) AS fuel_type,
                      if(clean_title = 'Yes', 1, 0) AS clean_title) FROM listings
), pooled AS (
    SELECT * REPLACE (coalesce(fuel_type, 'no_entry') AS fuel_type, coalesce(accident, 'no_entry') AS accident)
    FROM recoded
)
"""

_WORD = r"(?:^|[^\pL\pM\p{{Nd}}\p{{Pc}}–])({})(?:$|[^\pL\pM\p{{Nd}}\p{{Pc}}–])"

VEHICLE_CLEAN_FEATURES = rf"""{LISTINGS}
SELECT origin, id, brand, model, if(model_year BETWEEN 1000 AND 9999, model_year, NULL) AS model_year, milage,
       coalesce(fuel_type, 'U') AS fuel_type, ext_col, int_col, coalesce(accident, 'U') AS accident,
       CASE upper(regexp_extract(transmission, '{_WORD.format("A/T|M/T|automatic|manual")}', 1)[1])
            WHEN 'A' THEN 'Automatic' WHEN 'M' THEN 'Manual' ELSE 'U' END AS transmission_type,
       coalesce(nullif(regexp_extract(transmission, '(\d+)[\t-\r\x85\pZ]*-Speed', 1), ''), 'U') AS transmission_speed,
       litres AS displacement, engine_hp,
       coalesce(nullif(regexp_extract(engine, '{_WORD.format("GDI|PDI|Turbo")}', 1), ''), 'U') AS engine_gdi,
       coalesce(nullif(regexp_extract(engine, '(\d+)[\t-\r\x85\pZ]*Cyl', 1), ''), 'U') AS engine_cylinders, price
FROM recoded WHERE origin != 'extra'
"""

VEHICLE_POOLED_FEATURES = f"""{LISTINGS}
SELECT origin, id, brand, model, model_year, milage, mileage, fuel_type, engine, transmission, ext_col, int_col,
       accident, clean_title, horsepower, displacement, price
FROM pooled
"""

VEHICLE_LOW_PRICE_LABEL = f"""{LISTINGS}
SELECT origin, id, price,
       2.5 * quantile_cont(price, 0.75) OVER () - 1.5 * quantile_cont(price, 0.25) OVER () AS upper_fence,
       (price < upper_fence)::INT AS price_is_low
FROM listings WHERE price IS NOT NULL
"""

VEHICLE_FREQUENCY_PROFILE = f"""{LISTINGS}, counted AS (
    SELECT column_name, level, nullif(count(level), 0) AS n FROM ({_cells("train", (*RAW, "price"))}) GROUP BY 1, 2
)
SELECT column_name, count(n) AS levels, round_even(avg(n), 0)::BIGINT AS mean_frequency, min(n) AS min_frequency,
       max(n) AS max_frequency, row_number() OVER (ORDER BY count(n), column_name)::INT AS place
FROM counted GROUP BY 1
"""

VEHICLE_DATASET_OVERVIEW = f"""{LISTINGS}, cells AS (
    SELECT *, count(level) OVER (PARTITION BY origin, column_name, level) AS n
    FROM ({_cells("own", RAW)} UNION ALL {_cells("train", ["price"])})
)
SELECT origin, column_name, count(level) AS non_null, count(*) - count(level) AS nulls,
       count(DISTINCT level) AS distinct_values,
       first(level ORDER BY n DESC, level) FILTER (number IS NULL) AS top_value,
       nullif(max(n) FILTER (number IS NULL), 0) AS top_count,
       avg(number) AS mean, stddev_samp(number) AS std, min(number) AS min_value, quantile_cont(number, 0.25) AS q1,
       median(number) AS median, quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM cells GROUP BY 1, 2
"""

VEHICLE_UNSEEN_LEVELS = f"""{LISTINGS}, cells AS ({_cells("own", LEVELLED)})
SELECT column_name, level, count(*) AS test_rows,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS column_test_rows
FROM cells ANTI JOIN (SELECT * FROM cells WHERE origin = 'train') USING (column_name, level)
WHERE level IS NOT NULL GROUP BY 1, 2
"""

_CORRELATIONS = f"""{LISTINGS}, cells AS (
    SELECT * FROM ({_cells("train", (*RAW, "engine_hp", "litres"))}) WHERE level IS NOT NULL
), ranked AS (
    SELECT column_name,
        rank() OVER (PARTITION BY column_name ORDER BY number, level)
            + count(*) OVER (PARTITION BY column_name, level) / 2 AS x,
        rank() OVER (PARTITION BY column_name ORDER BY price) + count(*) OVER (PARTITION BY column_name, price) / 2 AS y
    FROM cells
), correlations AS (
    SELECT column_name, count(x) AS listings, nullif(corr(x, y), 'NaN') AS rho
    FROM (SELECT unnest({[*RAW, "engine_hp", "litres"]}) AS column_name) LEFT JOIN ranked USING (column_name) GROUP BY 1
)
"""

VEHICLE_PRICE_RANK_CORRELATION = f"""{_CORRELATIONS}
SELECT replace(column_name, 'litres', 'displacement') AS feature, listings, rho,
       coalesce(abs(rho) > 0.1, false) AS is_strong
FROM correlations
"""

VEHICLE_PRICE_BY_FEATURE = f"""{_CORRELATIONS}, grouped AS (
    SELECT column_name AS feature, price,
           if(column_name = 'milage', {bin_index("number", "PARTITION BY column_name")}::TEXT, level) AS level
    FROM cells JOIN correlations USING (column_name) WHERE abs(rho) > 0.1 AND column_name IN {RAW}
)
SELECT feature, level, count(*) AS listings, avg(price) AS mean_price, stddev_samp(price) AS std_price,
       quantile_cont(price, 0.25) AS q1, median(price) AS median, quantile_cont(price, 0.75) AS q3
FROM grouped GROUP BY 1, 2
"""

_LOG_PRICES = f"SELECT model_year, {log1p('price')} AS x FROM vehicles_train WHERE model_year IS NOT NULL"

VEHICLE_LOG_PRICE_BOXES = box_stats_sql(_LOG_PRICES, "model_year", "listings")

VEHICLE_EXPLORE_REPORT = f"""{LISTINGS}, cells AS ({_cells("train", ("price", "model_year", "milage", "engine_hp"))}),
measures AS (
    SELECT column_name AS measure, number AS x FROM cells
    UNION ALL SELECT 'log_' || column_name, {log1p("number")} FROM cells WHERE column_name != 'model_year'
)
{histograms("FROM measures", "listings")}
"""

VEHICLE_ANOMALY_SCORES = f"""{LISTINGS}, binned AS (
    SELECT * REPLACE ({bin_index("model_year")} AS model_year, {bin_index(log1p("milage"))} AS milage) FROM train
), terms AS (
    SELECT id, column_name,
           ln(count(*) OVER (PARTITION BY column_name) / count(*) OVER (PARTITION BY column_name, level)) AS term
    FROM ({_cells("binned", (*ONE_HOT, "model_year", "milage"))})
), scores AS (
    SELECT id, sum(term) AS score, first(column_name ORDER BY term DESC, column_name) AS main_feature
    FROM terms GROUP BY id
)
SELECT id, model_year, price, score, score > avg(score) OVER () + 3 * stddev_pop(score) OVER () AS is_anomaly,
       main_feature, if(row_number() OVER w <= 5, row_number() OVER w, NULL)::INT AS top_place
FROM scores JOIN train USING (id) WINDOW w AS (ORDER BY round(score, 9) DESC, id)
"""

VEHICLE_ANOMALY_MAP = f"""
SELECT model_year_bin, price_bin, count(*) AS listings, avg(score) AS mean_score, max(score) AS max_score
FROM (SELECT score, {bin_index("model_year")} AS model_year_bin, {bin_index("price")} AS price_bin
      FROM ({VEHICLE_ANOMALY_SCORES}))
WHERE model_year_bin IS NOT NULL GROUP BY ALL
"""

_Z = "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_samp({0}) OVER (), 0), 0) AS {0}_z"

VEHICLE_POOLED_STANDARDIZE = f"""{LISTINGS}
SELECT origin, id, {", ".join(map(_Z.format, ("milage", "horsepower", "displacement")))} FROM own
"""

VEHICLE_ONE_HOT_ALIGNED = f"""{LISTINGS}, cells AS ({_cells("own", ONE_HOT)}), slots AS (
    SELECT column_name, level,
           row_number() OVER (ORDER BY list_position({list(ONE_HOT)}, column_name), level)::INT - 1 AS slot
    FROM cells WHERE origin = 'train' AND level IS NOT NULL GROUP BY 1, 2
)
SELECT origin, id, {_pivot_columns_sql("slot", ONE_HOT, "slot")}, (SELECT count(*) FROM slots)::INT AS width
FROM cells LEFT JOIN slots USING (column_name, level) GROUP BY 1, 2
"""

VEHICLE_RARE_LEVEL_CODES = f"""{LISTINGS}
SELECT column_name, level, count(*) AS occurrences,
       if(count(*) < 5, 0, row_number() OVER (PARTITION BY column_name ORDER BY number, level))::INT AS code,
       count(*) OVER (PARTITION BY column_name)::INT + 1 AS vocabulary_size,
       ceil(sqrt(vocabulary_size))::INT AS embedding_width
FROM ({_cells("pooled", LEVELLED)}) WHERE level IS NOT NULL GROUP BY column_name, level, number
"""

VEHICLE_EMBEDDING_CODES = f"""{LISTINGS}, cells AS ({_cells("own", (*WIDE, "mileage"))}), codes AS (
    SELECT column_name, level,
           if(count(*) >= 20 AND bool_or(origin = 'train'),
              row_number() OVER (PARTITION BY column_name ORDER BY number, level), 0)::INT AS code
    FROM cells WHERE level IS NOT NULL GROUP BY column_name, level, number
)
SELECT origin, id, {_pivot_columns_sql("coalesce(code, 0)", (*WIDE, "mileage"), "code")}
FROM cells LEFT JOIN codes USING (column_name, level) GROUP BY 1, 2
"""

_SMOOTHED = """coalesce((count(price) * {0}(price) + 0.0001 * (SELECT {0}(price) FROM train)) / (count(price) + 0.0001),
    (SELECT {0}(price) FROM train))"""

VEHICLE_TARGET_ENCODE_STATS = f"""{LISTINGS}
SELECT column_name, level, count(price) AS train_rows, {_SMOOTHED.format("avg")} AS mean_code,
       {_SMOOTHED.format("median")} AS median_code, {_SMOOTHED.format("stddev_samp")} AS std_code
FROM ({_cells("own", LEVELLED)}) WHERE level IS NOT NULL GROUP BY 1, 2
"""

VEHICLE_TARGET_ENCODE_SIGMOID = f"""{LISTINGS}, codes AS (
    SELECT origin, id, column_name, avg(price) OVER (PARTITION BY column_name) AS prior,
           prior + coalesce((avg(price) OVER w - prior) / (1 + exp(-(count(price) OVER w - 2) / 10)), 0) AS code
    FROM ({_cells("recoded", TARGET_CODED)}) WHERE origin != 'extra' WINDOW w AS (PARTITION BY column_name, level)
)
SELECT origin, id, {_pivot_columns_sql("code", TARGET_CODED, "code")} FROM codes GROUP BY 1, 2
"""

VEHICLE_FOLD_TARGET_ENCODING = f"""{LISTINGS}, cells AS (
    SELECT *, ((id % 5 + 5) % 5)::INT AS fold FROM ({_cells("listings", WIDE)}) WHERE price IS NOT NULL
), training AS (
    SELECT column_name, level, price, fitted AS fold
    FROM (SELECT *, unnest(range(5)) AS fitted FROM (FROM cells UNION ALL FROM cells WHERE origin = 'extra'))
    WHERE fitted IS DISTINCT FROM fold
)
SELECT id, fold::INT AS fold, {_pivot_columns_sql("coalesce((n * s + 0.0001 * g) / (n + 0.0001), g)", WIDE, "code")}
FROM cells
LEFT JOIN (SELECT fold, median(price) AS g FROM training WHERE column_name = 'brand' GROUP BY 1) USING (fold)
LEFT JOIN (SELECT fold, column_name, level, count(*) AS n, median(price) AS s FROM training GROUP BY ALL)
    USING (fold, column_name, level)
WHERE origin = 'train' GROUP BY 1, 2
"""
