"""Text categorisation using a priority-ordered keyword table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, min_by

from tabloom.functions.text import first_keyword
from tabloom.operators.lookup import attach

# Up to this many keywords are inlined as literals and matched during the scan, without a join.
INLINE_KEYWORDS = 1000

# A stream cannot be joined with its own distinct texts, so its keywords are always inlined.
MAX_STREAM_KEYWORDS = 100_000


def _match_keywords_by_join(
    rows: DataFrame, text: str, keywords_df: DataFrame, output_col: str
) -> DataFrame:
    """Join each distinct text's substrings to the keywords, so the cost per text is independent of keyword count."""
    min_length, max_length = keywords_df.agg(
        F.min(length("keyword")), F.max(length("keyword"))
    ).first()
    lowercased_df = rows.withColumn("_text", lower(text))
    substrings_df = (
        lowercased_df.select("_text")
        .distinct()
        .selectExpr("_text", f"explode(sequence({min_length}, {max_length})) AS size")
        .where("size <= length(_text)")
        .selectExpr(
            "_text",
            "explode(transform(sequence(0, length(_text) - size), i -> substr(_text, i + 1, size))) AS keyword",
        )
    )
    priorities_df = keywords_df.groupBy("keyword").agg(
        F.min("keyword_no").alias("keyword_no")
    )
    matches_df = attach(substrings_df, priorities_df, ["keyword"], "inner")
    best_match_df = matches_df.groupBy("_text").agg(
        min_by("keyword", "keyword_no").alias(output_col)
    )
    return attach(lowercased_df, best_match_df, ["_text"]).drop("_text")


def categorize(
    rows: DataFrame, text: str, keywords_df: DataFrame, output_col: str, default: str
) -> DataFrame:
    """Add ``output_col`` holding the matching ``keyword`` with the lowest ``keyword_no``, or ``default`` if none match.

    Keywords are matched as substrings of the lower-cased text, including within words. Priority follows list order,
    not position in the text.
    """
    limit = MAX_STREAM_KEYWORDS if rows.isStreaming else INLINE_KEYWORDS
    keywords = [
        row.keyword
        for row in keywords_df.orderBy("keyword_no").limit(limit + 1).collect()
    ]
    if len(keywords) <= limit:
        matched_df = rows.withColumn(output_col, first_keyword(col(text), keywords))
    elif rows.isStreaming:
        raise ValueError(f"a stream can be categorised by at most {limit:,} keywords")
    else:
        matched_df = _match_keywords_by_join(rows, text, keywords_df, output_col)
    return matched_df.fillna(default, output_col)
