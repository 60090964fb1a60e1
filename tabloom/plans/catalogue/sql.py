"""Independent DuckDB reference queries that the tests compare with the output of the catalogue jobs."""

from tabloom.plans.chart_sql import bin_index, box_stats_sql, histograms, log1p

PRODUCTS = r"""
WITH used AS (
    SELECT * FROM catalogue
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL AND colors IS NOT NULL
      AND main_cat_code IS NOT NULL AND details IS NOT NULL AND materials IS NOT NULL
), products AS (
    SELECT *,
        coalesce((SELECT arg_min(keyword, keyword_no) FROM category_keywords
                  WHERE contains(lower(product_name), keyword)), 'Other') AS category,
        CASE WHEN regexp_matches(lower(main_cat_code), 'women|ladies') THEN 'Women'
             WHEN contains(lower(main_cat_code), 'men') THEN 'Men' ELSE 'Other' END AS gender
    FROM used
), material_lines AS (
    SELECT row_no, lower(product_name) AS product_name, unnest(string_split(materials, chr(10))) AS line,
           generate_subscripts(string_split(materials, chr(10)), 1) AS line_no
    FROM used
), heads AS (
    SELECT *, regexp_replace(split_part(line, ',', 1), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS head
    FROM material_lines WHERE NOT regexp_matches(line, '[\t-\r\x85\pZ]:|:[\t-\r\x85\pZ]')
), components AS (
    SELECT row_no, line_no::INT AS line_no, product_name, split_part(head, ':', 1) AS component,
           regexp_replace(head[strpos(head, ':') + 1:], '[\t-\r\x85\pZ]+[0-9]+%$', '') AS material,
           regexp_extract(head, '[0-9]+%$') AS percentage
    FROM heads WHERE contains(head, ':') AND regexp_matches(head, ' [0-9]{1,3}%$')
)
"""

MATERIAL_COMPONENTS = f"{PRODUCTS} SELECT * FROM components"

PRODUCT_COLORS_AND_DESCRIPTIONS = f"""{PRODUCTS}
SELECT row_no, product_id, price,
       ('0x' || digits[1:2])::INT AS red, ('0x' || digits[3:4])::INT AS green, ('0x' || digits[5:6])::INT AS blue,
       split_part(details, chr(10), 1) AS description
FROM (SELECT *, nullif(regexp_extract(ltrim(colors, '#'), '^[0-9a-fA-F]{{6}}'), '') AS digits FROM used)
"""

CATEGORY_PRICE_PROFILE = f"""{PRODUCTS}
SELECT category, count(*) AS products, avg(price) AS mean_price, median(price) AS median_price,
       stddev_samp(price) AS std_price, avg(CASE WHEN price > -1 THEN ln(1 + price) END) AS mean_log_price,
       row_number() OVER (ORDER BY round(median(price), 6) DESC, category)::INT AS place
FROM products GROUP BY category
"""

_SHELVES = """
SELECT category, gender, price AS x FROM products WHERE gender != 'Other'
UNION ALL SELECT category, 'All', price FROM products
"""

CATEGORY_GENDER_PRICE_BOXES = PRODUCTS + box_stats_sql(
    _SHELVES, "category, gender", "products"
)

_PRICES = f"SELECT unnest(['price', 'log_price']) AS measure, unnest([price, {log1p('price')}]) AS x FROM used"

CATALOGUE_PRICE_HISTOGRAMS = PRODUCTS + histograms(_PRICES, "products")

CATALOGUE_PRICE_BY_COLOR = f"""
WITH colored AS (SELECT *, {bin_index("price")} AS y_bin FROM ({PRODUCT_COLORS_AND_DESCRIPTIONS}))
SELECT x_measure, 'price' AS y_measure, x_bin, y_bin, count(*) AS products
FROM (SELECT *, {bin_index("x", "PARTITION BY x_measure")} AS x_bin
      FROM (UNPIVOT colored ON red, green, blue INTO NAME x_measure VALUE x))
GROUP BY ALL
"""

PRICE_BY_MATERIAL = f"""{PRODUCTS}, namesakes AS (
    SELECT lower(product_name) AS product_name, count(*) AS n, sum(price) AS total FROM used GROUP BY 1
)
SELECT material, count(*) AS components, sum(n)::BIGINT AS pairs, sum(total) / sum(n) AS mean_price,
       row_number() OVER (ORDER BY round(sum(total) / sum(n), 6) DESC, material)::INT AS place
FROM components JOIN namesakes USING (product_name) GROUP BY material
"""

CATALOGUE_EXPLORE_REPORT = f"""{PRODUCTS}, per_name AS (
    SELECT product_name, count(*) AS products, avg(price) AS mean_price FROM used GROUP BY 1
)
SELECT 'commonest' AS ranking, row_number() OVER (ORDER BY products DESC, product_name)::INT AS place, *
FROM per_name QUALIFY place <= 20
UNION ALL
SELECT 'dearest', row_number() OVER (ORDER BY round(mean_price, 6) DESC, product_name)::INT AS place, *
FROM per_name QUALIFY place <= 20
"""

CATALOGUE_FEATURE_TABLE = f"""{PRODUCTS}, ones AS (
    SELECT row_no, 'productCategory_' || category AS flag FROM products
    WHERE category != (SELECT category FROM products GROUP BY 1 ORDER BY round(median(price), 6) DESC, 1 LIMIT 1)
    UNION SELECT row_no, 'gender_' || gender FROM products WHERE gender != (SELECT min(gender) FROM products)
    UNION SELECT row_no, material FROM products
    JOIN (SELECT DISTINCT product_name AS lowered, material FROM components) ON lowered = lower(product_name)
)
SELECT row_no, product_id, CASE WHEN price > -1 THEN ln(1 + price) END AS log_price,
       coalesce(string_agg(flag, '|' ORDER BY flag), '') AS flags
FROM products LEFT JOIN ones USING (row_no) WHERE category != 'Other' GROUP BY row_no, product_id, price
"""

COLOR_PREMIUM_WITHIN_PRODUCT = f"""
WITH colored AS (
    SELECT row_no, red, green, blue, catalogue.price, lower(product_name) AS name
    FROM ({PRODUCT_COLORS_AND_DESCRIPTIONS}) JOIN catalogue USING (row_no) WHERE red IS NOT NULL
), with_peers AS (
    SELECT own.row_no, own.red, own.green, own.blue, own.price, avg(other.price) AS peer
    FROM colored own LEFT JOIN colored other
      ON own.name = other.name AND [own.red, own.green, own.blue] != [other.red, other.green, other.blue]
    GROUP BY ALL
)
SELECT red, green, blue, count(*) AS products, avg(price) AS mean_price, count(peer) AS compared,
       avg(price) FILTER (peer IS NOT NULL) AS own_price, avg(peer) AS peer_price,
       CASE WHEN peer_price > 0 THEN own_price / peer_price END AS price_ratio
FROM with_peers GROUP BY red, green, blue
"""
