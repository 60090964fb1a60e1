"""What the passenger jobs return, stated independently in DuckDB SQL. The tests compare the two."""

from tabloom.plans.chart_sql import bin_index, box_stats_sql, histograms, log1p
from tabloom.sources.schemas import SPEND_COLUMNS

MEASURES = ("age", *SPEND_COLUMNS)
CATEGORIES = ("home_planet", "cryo_sleep", "destination", "deck", "deck_side")

PASSENGERS = f"""
WITH passengers AS (
    SELECT *,
        CASE WHEN string_split(passenger_id, '_')[2] SIMILAR TO '[0-9]{{1,9}}'
             THEN string_split(passenger_id, '_')[2]::INT END AS member_no,
        string_split(cabin, '/')[1] AS deck,
        CASE WHEN string_split(cabin, '/')[2] SIMILAR TO '[0-9]+'
             THEN string_split(cabin, '/')[2]::DOUBLE END AS deck_num,
        string_split(cabin, '/')[3] AS deck_side,
        {" + ".join(SPEND_COLUMNS)} AS total_spend
    FROM (SELECT 'train' AS origin, * FROM passengers_train
          UNION ALL BY NAME SELECT 'test' AS origin, * FROM passengers_test)
), train AS (
    SELECT * FROM passengers WHERE origin = 'train'
), logged AS (
    SELECT * REPLACE ({", ".join(f"{log1p(name)} AS {name}" for name in (*SPEND_COLUMNS, "total_spend"))}) FROM train
)
"""

PASSENGER_FEATURES = f"""{PASSENGERS}
SELECT origin, passenger_id, member_no, home_planet, cryo_sleep, destination, deck, deck_num, deck_side, age,
       total_spend,
       {", ".join(f"{log1p(name)} AS log_{name}" for name in (*SPEND_COLUMNS, "total_spend", "member_no", "deck_num"))},
       transported
FROM passengers
"""

_CELLS = (
    f"UNPIVOT logged ON {', '.join(MEASURES)}, total_spend INTO NAME measure VALUE x"
)

PASSENGER_BOXES_BY_OUTCOME = PASSENGERS + box_stats_sql(
    _CELLS, "measure, transported", "passengers"
)

_TOTALS = """
SELECT 'total_spend' AS measure, total_spend AS x FROM train UNION ALL SELECT 'log_total_spend', total_spend FROM logged
"""

PASSENGER_SPEND_HISTOGRAMS = PASSENGERS + histograms(_TOTALS, "passengers")

PASSENGER_PAIR_GRID = f"""{PASSENGERS}, binned AS (
    SELECT passenger_id, measure, list_position({list(MEASURES)}, measure) AS position,
           {bin_index("x", "PARTITION BY measure")} AS bin
    FROM ({_CELLS})
)
SELECT a.measure AS x_measure, b.measure AS y_measure, a.bin::INT AS x_bin, b.bin::INT AS y_bin, count(*) AS passengers
FROM binned a JOIN binned b ON a.passenger_id = b.passenger_id AND a.position < b.position GROUP BY ALL
"""

_CROSSED = " UNION ALL ".join(
    f"SELECT '{a}' AS row_column, '{b}' AS other_column, {a}::TEXT AS row_level, {b}::TEXT AS other_level FROM train"
    for a, b in (
        *((name, "transported") for name in CATEGORIES),
        ("home_planet", "cryo_sleep"),
    )
)

PASSENGER_EXPLORE_REPORT = f"""{PASSENGERS}, counted AS (
    SELECT *, count(*) AS n FROM ({_CROSSED}) WHERE row_level IS NOT NULL AND other_level IS NOT NULL GROUP BY ALL
)
SELECT row_column, other_column, row_level, other_level, coalesce(n, 0) AS passengers
FROM (SELECT DISTINCT row_column, other_column, row_level FROM counted)
JOIN (SELECT DISTINCT row_column, other_column, other_level FROM counted) USING (row_column, other_column)
LEFT JOIN counted USING (row_column, other_column, row_level, other_level)
"""

_FILLS = {name: f"(SELECT avg({name}) FROM train)" for name in MEASURES} | {
    name: f"(SELECT {name} FROM train WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    for name in CATEGORIES
}

PASSENGER_IMPUTE_SIMPLE = f"""{PASSENGERS}
SELECT origin, passenger_id, {", ".join(f"coalesce(p.{name}, {fill}) AS {name}" for name, fill in _FILLS.items())},
       transported,
       {" + ".join(f"(p.{name} IS NULL AND {fill} IS NOT NULL)::INT" for name, fill in _FILLS.items())} AS filled_cells
FROM passengers p
"""

_SCALED = "(p.{0} - (SELECT avg({0}) FROM train)) / (SELECT if(min({0}) < max({0}), stddev_pop({0}), 1) FROM train)"

PASSENGER_STANDARD_SCALE = f"""{PASSENGERS}
SELECT origin, passenger_id, {", ".join(f"{_SCALED.format(name)} AS {name}" for name in MEASURES)} FROM passengers p
"""

PASSENGER_ONE_HOT = f"""{PASSENGERS}, cells AS (
    UNPIVOT (SELECT origin, passenger_id, {", ".join(f"{name}::TEXT AS {name}" for name in CATEGORIES)} FROM passengers)
    ON {", ".join(CATEGORIES)} INTO NAME feature VALUE level
), dummies AS (
    SELECT feature, level FROM cells WHERE origin = 'train' GROUP BY feature, level
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY level) > 1
), ones AS (
    SELECT origin, passenger_id, feature || '_' || level AS flag FROM cells JOIN dummies USING (feature, level)
)
SELECT origin, passenger_id, coalesce(string_agg(flag, '|' ORDER BY flag), '') AS flags,
       (SELECT count(*) FROM dummies)::INT AS width
FROM passengers LEFT JOIN ones USING (origin, passenger_id) GROUP BY origin, passenger_id
"""
