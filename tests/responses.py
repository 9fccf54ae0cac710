"""Builders for video service API responses. All ids, titles and comments are synthetic."""

import json
from datetime import datetime, timezone

FETCHED_AT = datetime(2025, 4, 1, 12, 0, 0, 120000, tzinfo=timezone.utc)


def page(
    resource: str,
    key: str,
    items: list,
    page_no: int = 1,
    more: bool = False,
    **overrides,
) -> dict:
    """Build a raw API page row, including a next-page token if ``more`` is true."""
    body = {"items": items} | ({"nextPageToken": f"page{page_no + 1}"} if more else {})
    return {
        "run_id": 1,
        "resource": resource,
        "request_key": key,
        "page_no": page_no,
        "body": json.dumps(body),
        "fetched_at": FETCHED_AT,
    } | overrides


def make_channel_pages(
    channel_id: str, title: str, video_ids: list[str], **overrides
) -> list[dict]:
    """Build a channel details page and a single page for its uploads playlist."""
    playlists = {"relatedPlaylists": {"uploads": title}}
    details = {"snippet": {"title": title}, "contentDetails": playlists}
    uploads = [
        {"snippet": {"title": video_id}, "contentDetails": {"videoId": video_id}}
        for video_id in video_ids
    ]
    return [
        page("channels", channel_id, [details], **overrides),
        page("playlistItems", title, uploads, **overrides),
    ]


def make_comment_thread(comment_id: str, text: str | None = "good") -> dict:
    """Build a comment thread item with one top-level comment."""
    return {
        "snippet": {
            "topLevelComment": {"id": comment_id, "snippet": {"textDisplay": text}}
        }
    }


def make_comment_page(
    video_id: str, texts_by_id: dict[str, str | None], **options
) -> dict:
    """Build a page of comment threads from a mapping of comment id to text."""
    return page(
        "commentThreads",
        video_id,
        [make_comment_thread(*comment) for comment in texts_by_id.items()],
        **options,
    )


def make_requests(*channel_inputs: str | None, run_id: int = 1) -> list[dict]:
    """Build one request row per channel input."""
    return [
        {"request_id": 100 * run_id + i, "run_id": run_id, "channel_input": text}
        for i, text in enumerate(channel_inputs)
    ]
