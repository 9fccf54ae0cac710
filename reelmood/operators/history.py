"""Change history that upserts would lose: edits, removals and past summaries across fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from reelmood.functions.sentiment import (
    BINARY_COUNT_COLUMNS,
    is_valid,
    safe_ratio,
    signed_counts,
)
from reelmood.functions.text import clean_text
from reelmood.operators.fetches import Fetches
from reelmood.operators.records import get_latest_records
from reelmood.runtime.scratch import materialize
from reelmood.schemas import FETCH_KEY
from reelmood.scoring.scorer import Scorer, with_sentiment
from reelmood.skew.keyed import join_skewed, latest_per_key
from reelmood.skew.ordered import order_within_groups, order_globally

BEFORE_ALL_RUNS = -(2**63)


def score_changes(records: DataFrame, comments: DataFrame, scorer: Scorer) -> DataFrame:
    """Compare fetched and stored comments, and score only the new, edited or unscored ones."""
    fetched = get_latest_records(records, "comment_id", "comment_text")
    stored = comments.select(
        "comment_id",
        col("comment_text").alias("stored_text"),
        col("sentiment_label").alias("stored_label"),
        col("sentiment_score").alias("stored_score"),
    )
    text = col("comment_text")
    is_unscored = col("stored_label").isNull() | col("stored_score").isNull()
    change_kind = (
        when(col("stored_text").isNull(), "new")
        .when(text != col("stored_text"), "edited")
        .when((text != "") & is_unscored, "unscored")
        .otherwise("unchanged")
    )
    compared = (
        fetched.withColumn("comment_text", clean_text(text))
        .join(stored, "comment_id", "left")
        .withColumn("change_kind", change_kind)
    )

    def replace_if_unchanged(name: str, replacement: Column) -> Column:
        return (
            when(col("change_kind") == "unchanged", replacement)
            .otherwise(col(name))
            .alias(name)
        )

    # Scorers skip empty text, so blanking unchanged comments avoids inference without a second join.
    masked = compared.withColumn(
        "comment_text", replace_if_unchanged("comment_text", lit(""))
    )
    return scorer.score(masked).select(
        "comment_id",
        "change_kind",
        replace_if_unchanged("sentiment_label", col("stored_label")),
        replace_if_unchanged("sentiment_score", col("stored_score")),
    )


def edit_history(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per comment version (SCD Type 2).

    A version spans consecutive fetches with the same cleaned text.
    """
    keyed_records = records.filter(col("comment_id").isNotNull())
    snapshots = keyed_records.select(
        "comment_id",
        "record_id",
        clean_text("comment_text").alias("comment_text"),
        "fetched_at",
    ).distinct()

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_new": ~lag("comment_text").over(window).eqNullSafe(col("comment_text")),
            "next_fetched_at": lead("fetched_at").over(window),
        }

    new_version_flag = col("is_new").cast("int")
    versions = (
        order_within_groups(
            snapshots, ["comment_id"], ["record_id"], sized_by=keyed_records
        )
        .with_neighbors(1, build_lag_lead_columns)
        .with_totals_before(earlier_versions=new_version_flag)
        .rows.withColumn(
            "version_no", (col("earlier_versions") + new_version_flag).cast("int")
        )
        .groupBy("comment_id", "version_no", "comment_text")
        .agg(
            count("*").alias("times_seen"),
            min_by("fetched_at", "record_id").alias("valid_from"),
            max_by("next_fetched_at", "record_id").alias("valid_to"),
        )
    )
    return scorer.score(versions).select(
        "comment_id",
        "version_no",
        "comment_text",
        "sentiment_label",
        "times_seen",
        "valid_from",
        "valid_to",
    )


def channel_history(
    comments: DataFrame,
    videos: DataFrame,
    comment_records: DataFrame,
    video_records: DataFrame,
    scorer: Scorer,
) -> DataFrame:
    """Return each channel's counts after every run, using the stored tables as the baseline.

    Uses signed deltas instead of rebuilding state per run. A comment version increments its video's
    counts in the run that introduces it and decrements them in the run that supersedes it. A video
    that changes channel transfers its counts to the new channel. Running totals of these deltas
    then give the counts for all runs at once.
    """
    run_ids = (
        comment_records.select("run_id")
        .union(video_records.select("run_id"))
        .distinct()
    )
    runs = materialize(order_globally(run_ids, ["run_id"]).numbered("run_no").rows)
    scored_records = with_sentiment(comment_records, scorer)
    tracked_columns = ["video_id", "sentiment_label", "is_valid"]
    comment_versions = _versions(
        comments, scored_records, "comment_id", tracked_columns
    )
    video_deltas = (
        comment_versions.filter(is_valid())
        .select("video_id", "sentiment_label", _signed_delta_rows(col("since")))
        .groupBy("video_id", "run_id")
        .agg(*signed_counts())
        .dropna(subset=["run_id"])
    )
    run_id = col("run_id")
    end_run_id = col("until")
    channel_deltas = (
        video_deltas.join(
            _versions(videos, video_records, "video_id", ["channel_id"]), "video_id"
        )
        .filter(end_run_id.isNull() | (run_id < end_run_id))
        .select(
            "channel_id",
            *BINARY_COUNT_COLUMNS,
            _signed_delta_rows(greatest(run_id, "since"))
        )
        .dropna(subset=["channel_id", "run_id"])
        .groupBy("channel_id", "run_id")
        .agg(
            *(
                F.sum(col("sign") * col(name)).alias(name)
                for name in BINARY_COUNT_COLUMNS
            )
        )
    )
    # The stored tables precede all runs, so they get run number 0.
    numbered_deltas = join_skewed(channel_deltas, runs, ["run_id"], "left").fillna(
        0, ["run_no"]
    )
    window = Window.partitionBy("channel_id").orderBy("run_no")
    running_totals = {name: F.sum(name).over(window) for name in BINARY_COUNT_COLUMNS}
    last_run_no = lead("run_no", default=runs.count() + 1).over(window) - 1
    forward_filled = (
        numbered_deltas.withColumns({**running_totals, "last": last_run_no})
        .filter(col("total_comments") > 0)
        .select(
            explode(sequence("run_no", "last")).alias("run_no"),
            "channel_id",
            *running_totals
        )
    )
    return join_skewed(forward_filled, runs, ["run_no"]).select(
        "run_id",
        "channel_id",
        *BINARY_COUNT_COLUMNS,
        safe_ratio("pos_count").alias("pos_pct")
    )


def removed_comments(thread_fetches: Fetches, scorer: Scorer) -> DataFrame:
    """Return comments found in an earlier successful fetch of a video but not in its latest one.

    ``thread_fetches`` must be read without a limit, or a comment pushed beyond the limit would
    appear removed. Each comment is returned with its last seen values.
    """
    run_id = col("run_id")
    # A video has one fetch per run, so window partitions stay small regardless of comment count.
    next_run_id = lead(run_id).over(Window.partitionBy("request_key").orderBy(run_id))
    superseded_fetches = (
        thread_fetches.outcomes()
        .filter(col("cause").isNull())
        .select(*FETCH_KEY, next_run_id.alias("missing_since_run_id"))
        .dropna()
    )
    snapshots = thread_fetches.items().drop("author_name", "published_at")
    last_seen = latest_per_key(
        snapshots, ["request_key", "comment_id"], ["run_id", "item_no"]
    )
    return with_sentiment(
        join_skewed(last_seen, superseded_fetches, FETCH_KEY), scorer
    ).select(
        col("request_key").alias("video_id"),
        "comment_id",
        run_id.alias("last_seen_run_id"),
        "missing_since_run_id",
        "comment_text",
        "like_count",
        "sentiment_label",
    )


def _versions(
    stored: DataFrame, records: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each key's versions of ``tracked_columns``, valid for runs in [``since``, ``until``).

    Records are deduplicated to one row per key and run before the window is applied.
    """
    keyed_records = records.filter(col(key).isNotNull()).select(
        key, "run_id", "record_id", *tracked_columns
    )
    latest_per_run = latest_per_key(keyed_records, [key, "run_id"], ["record_id"]).drop(
        "record_id"
    )
    baseline = stored.select(
        key, lit(BEFORE_ALL_RUNS).alias("run_id"), *tracked_columns
    )
    window = Window.partitionBy(key).orderBy("since")
    state = struct(*tracked_columns)
    return (
        baseline.unionByName(latest_per_run)
        .withColumnRenamed("run_id", "since")
        .withColumn("repeats", lag(state).over(window).eqNullSafe(state))
        .filter(~col("repeats"))
        .select(
            key, *tracked_columns, "since", lead("since").over(window).alias("until")
        )
    )


def _signed_delta_rows(start_run_id: Column) -> Column:
    """Generate two (``run_id``, ``sign``) rows: +1 at ``start_run_id`` and -1 at ``until``."""
    deltas = [(start_run_id, 1), (col("until"), -1)]
    return inline(
        array(
            *(
                struct(run_id.alias("run_id"), lit(sign).alias("sign"))
                for run_id, sign in deltas
            )
        )
    )
