"""What buyers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.missing import null_if_missing

# A letter of any script, then letters and combining marks.
WORD = r"\p{L}[\p{L}\p{M}]*"


def review_word_scores(raw_order_reviews: DataFrame) -> DataFrame:
    """Per word of review titles and messages: the reviews that use it, their mean score and the share scored 1 or 2.

    Repeated review rows count once, and so does a word repeated in a review.
    Words are compared in lower case. Each word is a partial count on every
    task before the shuffle, so words in most reviews are no burden.
    """
    words = lambda text: F.coalesce(F.regexp_extract_all(null_if_missing(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    found = F.concat(words("review_comment_title"), words("review_comment_message"))
    used = raw_order_reviews.distinct().select("review_score", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
    return used.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("review_score").alias("avg_score"),
        (F.count_if(F.col("review_score").isin(1, 2)) / F.count(F.lit(1))).alias("low_share"),
    )
