"""Service quality: a scorecard per seller, and the words that bad reviews use more than others."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import safe_ratio
from shoplens.functions.times import parse_time

BAD_SCORE = 2


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, cancelled ones, the share handed to the carrier late, reviews and their mean score.

    An order is late for a seller if its earliest handover comes after the latest shipping
    limit of this seller's lines in it.  All three tables are reduced to one row per order
    (and seller) before they meet, so a large seller is pre-aggregated in every task.
    """
    sold = items.groupBy("seller_id", "order_id").agg(F.max(parse_time("shipping_limit_date")).alias("_limit"))
    handed = orders.groupBy("order_id").agg(
        F.max(F.coalesce(F.col("order_status") == "canceled", F.lit(False))).alias("_canceled"),
        F.min(parse_time("order_delivered_carrier_date")).alias("_handover"),
    )
    scored = reviews.where(F.col("review_score").isNotNull()).groupBy("order_id")
    scored = scored.agg(F.count(F.lit(1)).alias("_reviews"), F.sum("review_score").alias("_scores"))
    joined = sold.join(handed, "order_id", "left").join(scored, "order_id", "left")
    late = F.col("_handover") > F.col("_limit")
    timed, reviewed = F.count(late), F.coalesce(F.sum("_reviews"), F.lit(0))
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_canceled")).alias("canceled_orders"),
        timed.alias("timed_orders"),
        safe_ratio(F.count_if(late), timed).alias("late_share"),
        reviewed.alias("reviews"),
        safe_ratio(F.sum("_scores"), reviewed).alias("avg_score"),
    )


def composed_lower(text: Column) -> Column:
    """Text in composed Unicode form (NFC) and lower case."""

    def convert(column: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize("NFC", t).lower() for t in column.to_pylist()], pa.string())

    return F.arrow_udf(convert, "string")(text)


def complaint_words(reviews: DataFrame, bad_score: int = BAD_SCORE) -> DataFrame:
    """Per word of review messages: reviews with it, bad ones among them, and the lift of its bad share over all reviews'.

    A word is a letter with the letters and combining marks that follow it.  It counts
    once per review.
    """
    rows = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    bad = F.col("review_score") <= bad_score
    overall = rows.agg(safe_ratio(F.count_if(bad), F.count(F.lit(1))).alias("_share"))
    found = F.regexp_extract_all("_text", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    texts = rows.select(bad.alias("_bad"), composed_lower(F.col("review_comment_message")).alias("_text"))
    words = texts.select("_bad", F.explode(F.array_distinct(found)).alias("word")).groupBy("word")
    counted = words.agg(F.count(F.lit(1)).alias("reviews"), F.count_if("_bad").alias("bad_reviews"))
    lift = safe_ratio(safe_ratio("bad_reviews", "reviews"), "_share")
    return counted.crossJoin(F.broadcast(overall)).select("word", "reviews", "bad_reviews", lift.alias("lift"))
