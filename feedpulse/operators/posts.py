"""Post performance metrics. Rows with a null ``post_id`` are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.measures import action_counts, ctr, totals
from feedpulse.operators.activity import feed_activity
from feedpulse.operators.ordering import get_top_n_per_group

TOP_POSTS_LIMIT = 50
TOP_POST_COLUMNS = ("post_id", "views", "likes")


def post_days(feed: DataFrame) -> DataFrame:
    """Count views and likes per date and post."""
    return (
        feed.filter("post_id IS NOT NULL")
        .groupBy("event_date", "post_id")
        .agg(*action_counts())
    )


def get_most_viewed_posts(
    daily_counts: DataFrame, limit: int = TOP_POSTS_LIMIT
) -> DataFrame:
    """Return the most viewed posts per date from :func:`post_days`, breaking ties by lowest ``post_id``."""
    top_posts = get_top_n_per_group(
        daily_counts, ["event_date"], [F.desc("views"), "post_id"], limit
    )
    return top_posts.select("event_date", "place", *TOP_POST_COLUMNS)


def compute_post_reach(feed: DataFrame) -> DataFrame:
    """Compute views, likes, CTR, distinct viewers and first-time viewers per date and post."""
    user_post_activity = feed_activity(
        feed.filter("post_id IS NOT NULL"), "event_date", "post_id"
    )
    cumulative_views = F.sum("views").over(
        Window.partitionBy("post_id", "user_id").orderBy("event_date")
    )
    has_views = F.col("views") > 0
    return (
        user_post_activity.withColumn(
            "is_first", has_views & (cumulative_views == F.col("views"))
        )
        .groupBy("event_date", "post_id")
        .agg(
            *totals("views", "likes"),
            F.count_if(has_views).alias("viewers"),
            F.count_if("is_first").alias("new_viewers"),
        )
        .select(
            "event_date",
            "post_id",
            "views",
            "likes",
            ctr().alias("ctr"),
            "viewers",
            "new_viewers",
        )
    )
