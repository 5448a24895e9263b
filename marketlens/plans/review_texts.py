"""What buyers write: the words of their reviews and the scores that go with them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A letter, and all letters and combining marks directly after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Lower case, with each accented letter as one character where there is one (NFC)."""
    return texts.str.lower().str.normalize("NFC")


def review_words(reviews: DataFrame) -> DataFrame:
    """(word, reviews, one_star_reviews, five_star_reviews, avg_review_score) of every word in titles and messages.

    A review counts once for each of its words, however often it has them.
    Spark has no function for composed characters, so texts pass through
    Python once; words are cut and counted by Spark. Counts are summed within
    each task first, so common words crowd none. Of rows that share review_id
    and order_id, one counts.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    once = reviews.groupBy("review_id", "order_id").agg(F.min(F.struct("review_score", text.alias("text"))).alias("r"))
    written = once.where("r.text != ''").select("r.review_score", composed("r.text").alias("text"))
    words = written.select("review_score", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    return words.groupBy("word").agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("review_score") == 1).alias("one_star_reviews"),
        F.count_if(F.col("review_score") == 5).alias("five_star_reviews"),
        F.avg("review_score").alias("avg_review_score"),
    )
