"""DuckDB SQL builders for binning, histograms and box plots, shared by the reference queries used in tests."""


def log1p(value: str) -> str:
    """Build an expression for ln(1+x) that is null for x <= -1."""
    return f"CASE WHEN {value} > -1 THEN ln(1 + {value}) END"


def bin_index(value: str, window: str = "") -> str:
    """Build an expression that assigns a value to one of 50 equal-width bins over its window."""
    low = f"min({value}) OVER ({window})"
    high = f"max({value}) OVER ({window})"
    raw_index = (
        f"coalesce(floor(50 * ({value} - {low}) / nullif({high} - {low}, 0)), 0)"
    )
    return f"CASE WHEN {value} IS NOT NULL THEN least({raw_index}, 49)::INT END"


def histograms(source_query: str, count_col: str) -> str:
    """Build a query for all 50 histogram bins per measure. The source must have columns ``measure`` and ``x``."""
    return f"""
    SELECT measure, bin, low + bin * span / 50 AS lower_edge, low + (bin + 1) * span / 50 AS upper_edge,
           count(x) AS {count_col}
    FROM (SELECT measure, min(x) AS low, max(x) - min(x) AS span, unnest(range(50))::INT AS bin
          FROM ({source_query}) WHERE x IS NOT NULL GROUP BY 1)
    LEFT JOIN (SELECT measure, x, {bin_index("x", "PARTITION BY measure")} AS bin FROM ({source_query})) USING (measure, bin)
    GROUP BY ALL
    """


def box_stats_sql(source_query: str, group_by: str, count_col: str) -> str:
    """Build a query for box plot statistics of the source's ``x`` column per group."""
    return f"""
    SELECT {group_by}, count(*) AS {count_col}, q1, median, q3, min(x) FILTER (inside) AS low_whisker,
           max(x) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT *, quantile_cont(x, 0.25) OVER w AS q1, median(x) OVER w AS median,
                 quantile_cont(x, 0.75) OVER w AS q3,
                 x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
          FROM ({source_query}) WHERE x IS NOT NULL WINDOW w AS (PARTITION BY {group_by}))
    GROUP BY ALL
    """
