"""Audience analytics: author-weighted sentiment, sentiment transitions and channel overlap."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    posexplode,
    size,
    sort_array,
    struct,
)

from reelmood.functions.sentiment import (
    sentiment_bucket,
    count_labels,
    has_author,
    safe_ratio,
    sum_counts,
)
from reelmood.operators.summaries import (
    channel_counts,
    filter_countable_comments,
    with_channel,
)
from reelmood.runtime.scratch import materialize
from reelmood.skew.components import find_connected_components
from reelmood.skew.keyed import top_n_per_group, join_skewed
from reelmood.skew.ordered import order_within_groups

SPAM_CHANNELS = 50
MIN_SHARED_AUTHORS = 2
MIN_JACCARD_SIMILARITY = 0.01


def author_counts(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Count sentiment labels per channel and author."""
    authored = with_channel(
        filter_countable_comments(comments).filter(has_author()), videos
    )
    return authored.groupBy("channel_id", "author_name").agg(*count_labels())


def one_vote_per_author(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each channel's positive share by comment and by author, and its top author's share."""
    total = F.sum("total_comments")
    return (
        author_counts(comments, videos)
        .groupBy("channel_id")
        .agg(
            total.alias("total_comments"),
            count("*").alias("commenters"),
            (F.sum("pos_count") / total).alias("pos_pct"),
            avg(safe_ratio("pos_count")).alias("author_pos_pct"),
            (F.max("total_comments") / total).alias("top_author_share"),
        )
    )


def sentiment_transitions(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Count sentiment transitions per channel, from each comment to its author's next or "none"."""
    dated = filter_countable_comments(comments).filter(
        has_author() & col("published_at").isNotNull()
    )
    sentiments = dated.select(
        "video_id",
        "author_name",
        "published_at",
        "comment_id",
        sentiment_bucket().alias("from_bucket"),
    )
    events = materialize(with_channel(sentiments, videos).drop("video_id"))
    from_window = Window.partitionBy("channel_id", "from_bucket")
    return (
        order_within_groups(
            events, ["channel_id", "author_name"], ["published_at", "comment_id"]
        )
        .with_neighbors(1, _next_sentiment_columns)
        .rows.groupBy("channel_id", "from_bucket", "to_bucket")
        .agg(count("*").alias("transitions"))
        .withColumn(
            "transition_share",
            safe_ratio("transitions", F.sum("transitions").over(from_window)),
        )
    )


def audience_overlap(
    comments: DataFrame,
    videos: DataFrame,
    spam_channels: int = SPAM_CHANNELS,
    min_shared: int = MIN_SHARED_AUTHORS,
) -> DataFrame:
    """Return channel pairs that share authors, with those authors' positive share on each channel.

    Authors on more than ``spam_channels`` channels are excluded as spam. This also bounds the
    number of pairs that one author can generate, so the cost is linear in the number of authors.
    """
    authors = materialize(
        _channels_by_author(author_counts(comments, videos), spam_channels)
    )
    memberships = authors.select(explode("channels.channel_id").alias("channel"))
    audience_sizes = memberships.groupBy("channel").count()
    remaining_channels = F.slice("channels", col("place") + 2, size("channels"))
    pairs = (
        authors.select("channels", posexplode("channels").alias("place", "a"))
        .select("a", explode(remaining_channels).alias("b"))
        .groupBy(
            col("a.channel_id").alias("channel_a"),
            col("b.channel_id").alias("channel_b"),
        )
        .agg(
            count("*").alias("shared_authors"),
            (F.sum("a.pos_count") / F.sum("a.total_comments")).alias("pos_pct_a"),
            (F.sum("b.pos_count") / F.sum("b.total_comments")).alias("pos_pct_b"),
        )
        .filter(col("shared_authors") >= min_shared)
    )
    pairs = join_skewed(
        pairs, audience_sizes.toDF("channel_a", "size_a"), ["channel_a"]
    )
    pairs = join_skewed(
        pairs, audience_sizes.toDF("channel_b", "size_b"), ["channel_b"]
    )
    union_size = col("size_a") + col("size_b") - col("shared_authors")
    return pairs.withColumn("jaccard", safe_ratio("shared_authors", union_size)).select(
        "channel_a", "channel_b", "shared_authors", "jaccard", "pos_pct_a", "pos_pct_b"
    )


def audience_clusters(
    comments: DataFrame, videos: DataFrame, min_jaccard: float = MIN_JACCARD_SIMILARITY
) -> DataFrame:
    """Cluster channels by audience overlap and return channel and cluster positive shares."""
    edges = audience_overlap(comments, videos).filter(col("jaccard") >= min_jaccard)
    components = find_connected_components(
        edges.select("channel_a", "channel_b").toDF("low", "high")
    )
    channels = materialize(
        channel_counts(comments, videos)
        .join(components.withColumnRenamed("node", "channel_id"), "channel_id", "left")
        .withColumn("cluster_id", coalesce("root", "channel_id"))
    )
    clusters = (
        channels.groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_size"), *sum_counts("total_comments", "pos_count")
        )
        .select(
            "cluster_id",
            "cluster_size",
            safe_ratio("pos_count").alias("cluster_pos_pct"),
        )
    )
    return (
        join_skewed(channels, clusters, ["cluster_id"])
        .withColumn("pos_pct", safe_ratio("pos_count"))
        .select(
            "channel_id", "cluster_id", "cluster_size", "pos_pct", "cluster_pos_pct"
        )
    )


def _next_sentiment_columns(window: WindowSpec) -> dict[str, Column]:
    return {"to_bucket": lead("from_bucket", 1, "none").over(window)}


def _channels_by_author(counts: DataFrame, spam_channels: int) -> DataFrame:
    """Return one row per non-spam author, with a sorted array of their per-channel counts."""
    # One channel over the threshold identifies a spammer, so their other rows are never shuffled.
    capped_counts = top_n_per_group(
        counts, ["author_name"], ["channel_id"], spam_channels + 1
    )
    channel_stats = struct("channel_id", "total_comments", "pos_count")
    return (
        capped_counts.groupBy("author_name")
        .agg(sort_array(collect_list(channel_stats)).alias("channels"))
        .filter(size("channels") <= spam_channels)
        .select("channels")
    )
