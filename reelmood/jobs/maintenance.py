"""Maintenance jobs that load flat records into a store and rescore comments after a model change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmood import schemas
from reelmood.operators.records import (
    to_comment_rows,
    get_null_key_records,
    get_latest_records,
    to_video_rows,
)
from reelmood.operators.summaries import adjust_totals, to_summary_rows, video_totals
from reelmood.runtime.scratch import scratch_scope, materialize
from reelmood.runtime.session import run_concurrently
from reelmood.scoring.scorer import Scorer, with_sentiment
from reelmood.settings import HOST
from reelmood.sources.store import Store


def load_video_records(store: Store, records: DataFrame, host: str = HOST) -> None:
    """Upsert the latest record per video and quarantine records with a null ID."""
    run_concurrently(
        store.spark,
        lambda: store.videos.upsert(
            to_video_rows(get_latest_records(records, "video_id"), host)
        ),
        lambda: store.table(schemas.REJECTED_VIDEOS).upsert(
            get_null_key_records(records, "video_id")
        ),
    )


def load_comment_records(store: Store, records: DataFrame, scorer: Scorer) -> None:
    """Score and upsert the latest record per comment and quarantine records with a null ID."""
    rejected_df = get_null_key_records(records, "comment_id")
    run_concurrently(
        store.spark,
        lambda: store.comments.upsert(
            to_comment_rows(get_latest_records(records, "comment_id"), scorer)
        ),
        lambda: store.table(schemas.REJECTED_COMMENTS).upsert(rejected_df),
    )


def load_and_summarize(store: Store, records: DataFrame, scorer: Scorer) -> None:
    """Load comment records as ``load_comment_records`` does, and also update the summary."""
    comments_df = to_comment_rows(get_latest_records(records, "comment_id"), scorer)
    rejected_df = get_null_key_records(records, "comment_id")
    run_concurrently(
        store.spark,
        lambda: upsert_and_summarize(store, comments_df),
        lambda: store.table(schemas.REJECTED_COMMENTS).upsert(rejected_df),
    )


@scratch_scope()
def upsert_and_summarize(store: Store, comments: DataFrame) -> None:
    """Upsert comments and incrementally update the summary, which must already be up to date.

    New rows are added to the per-video totals and replaced rows are subtracted, so no other
    comments are read and the cost scales with the batch size. Affected videos are marked stale
    before any other write. If an interrupted run left stale markers behind, the totals of all
    marked videos are recomputed from scratch instead.
    """
    added_df = materialize(comments)
    summary_input_cols = ["video_id", "sentiment_label", "sentiment_score", "is_valid"]
    replaced_df = materialize(
        store.comments.read(only=added_df.select("comment_id")).select(
            *summary_input_cols
        )
    )
    stale_table = store.table(schemas.STALE_SUMMARIES)
    is_summary_current = (
        bool(store.summary.versions.last_number()) and stale_table.read().isEmpty()
    )
    affected_ids_df = added_df.select("video_id").union(replaced_df.select("video_id"))
    stale_table.replace(affected_ids_df.union(stale_table.read()).dropna().distinct())
    stale_ids_df = stale_table.read()

    def upsert_summary(totals_df: DataFrame) -> None:
        summary_df = to_summary_rows(totals_df, store.videos.read(only=stale_ids_df))
        has_no_comments = col("total_comments").isNull()
        store.summary.upsert(
            stale_ids_df.join(summary_df, "video_id", "left"), remove=has_no_comments
        )

    if is_summary_current:
        totals_df = adjust_totals(
            store.summary.read_for_upkeep(only=stale_ids_df), added_df, replaced_df
        )
        run_concurrently(
            store.spark,
            lambda: store.comments.upsert(added_df),
            lambda: upsert_summary(totals_df),
        )
    else:
        store.comments.upsert(added_df)
        upsert_summary(video_totals(store.comments.read(only=stale_ids_df)))
    stale_table.replace(stale_ids_df.limit(0))


def rescore_comments(store: Store, scorer: Scorer) -> None:
    """Recompute each stored comment's label, score and validity flag, then refresh the summary."""
    stored_df = store.comments.read()
    rescored_df = with_sentiment(
        stored_df.withColumn("stored_text", stored_df["comment_text"]), scorer
    )
    store.comments.replace(
        rescored_df.withColumn("comment_text", rescored_df["stored_text"])
    )
    store.refresh_summary()
