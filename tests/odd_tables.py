"""Small edge-case input tables with hot keys, ties, duplicates and faults at limit boundaries.

All names, ids, comments and corrupted responses are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmood.sources.inputs import INPUT_SCHEMAS

START = datetime(2025, 2, 24, tzinfo=timezone.utc)
LEXICON = {"good": 2, "love": 3, "ok": 1, "bad": -2, "awful": -3, "slow": -1}
PIECES = {
    "go": 300,
    "good": 900,
    "##od": 40,
    "##s": -5,
    "bad": -800,
    "lo": 7,
    "##ve": 500,
    "o": 1,
}

CHANNELS = [f"UCchannel{i:03d}" for i in range(54)]
CHANNELS += ["#UC,quoted", "UC～wide--", "UC😀smile--"]
VIDEOS = [f"v{i}" for i in range(130)] + ["9z", "Zz", "_z", "é", "～", "😀", '#"v"']
HOT_CHANNEL = CHANNELS[0]
HOT_VIDEO = VIDEOS[0]
HOT_AUTHOR = "@regular"
HOT_COMMENT = "c0"

TEXTS = [
    None,
    "",
    " \n\t",
    "\xa0\x1f\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "NULL",
    "  GOOD\nwork \n",
    "bad\r\nslow",
    'say "good", ok\\',
    "o\N{KELVIN SIGN} İbad badé",
    "goods gooda love2love",
    "😞😞",
    "плохо",
    "a " * 511 + "bad love",
    "a " * 511 + "bad",
    "a " * 512 + "o",
    "goods " * 300 + "awful " * 300,
]
TITLES = [
    None,
    "",
    " padded ",
    'The "last", part 2',
    "Café’s\\",
    "two\nlines",
    "cr\rhere",
    "100%s",
]
LABELS = (
    ["POSITIVE"] * 6 + ["NEGATIVE"] * 6 + ["MIXED", "positive", " NEGATIVE", "", None]
)
TIMESTAMP_STRINGS = [
    "2025-03-01T09:05:00Z",
    "2025-03-01T09:05:00.1234567Z",
    "2025-03-01T00:30:00+02:00",
    "2025-02-30T09:05:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T09:05:00",
    "2025-03-01 09:05:00Z",
    "2025-03-01T09:05:00Z\n",
    "",
    None,
]
CORRUPTED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "<p>",
    '{"items":[',
    "{} x",
    "{}{}",
    "{'a':1}",
]
FAULTS = ["absent", "error", "corrupted", "no_token", "first_item", "last_item"]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            as_arrow(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, shuffling the rows of every table except ``retry_pages``."""
    rng = random.Random(seed)
    tables = {
        "channel_requests": _requests(),
        "api_pages": _with_duplicates(rng, _pages(rng)),
        "raw_videos": _with_duplicates(rng, _make_video_records(rng)),
        "raw_comments": _with_duplicates(rng, _make_comment_records(rng)),
        "stored_channels": _make_channels(rng),
        "stored_videos": [
            _make_video(rng, video_id) | {"video_url": f"url/{video_id}"}
            for video_id in VIDEOS
        ],
        "stored_comments": _make_comments(rng),
        "comment_labels": _make_human_labels(rng),
        "sentiment_lexicon": [
            {"token": token, "weight": weight} for token, weight in LEXICON.items()
        ],
        "model_pieces": [
            {"piece": piece, "weight": weight} for piece, weight in PIECES.items()
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    thread_pages = [
        page for page in _pages(rng) if page["resource"] == "commentThreads"
    ]
    retry_pages = [
        page | {"run_id": page["run_id"] + 3}
        for page in thread_pages
        if page["run_id"] < 3
    ]
    tables["retry_pages"] = _with_duplicates(rng, retry_pages)
    return tables


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[-1]] * 40


def _skewed_choice(rng: random.Random, hot_key: str, keys: list) -> str | None:
    return hot_key if rng.random() < 1 / 3 else rng.choice(keys)


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Sample a nullable timestamp, mostly from a coarse grid so ties and boundary values are common."""
    minutes = rng.choice([0, 1, 5, 7, 8, 13]) * 1440 + rng.choice(
        [0, 30, 60, 120, 390, 1410]
    )
    jitter = rng.choice([0, 0, 0, 0, -1, 1, 120_000])
    return (
        None
        if rng.random() < 0.05
        else START + timedelta(minutes=minutes, microseconds=jitter)
    )


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(TEXTS)
    return " ".join(rng.choices([*LEXICON, "bad", "video"], k=rng.randint(1, 2)))


def _make_channels(rng: random.Random) -> list[dict]:
    return [
        {
            "channel_id": channel_id,
            "channel_title": rng.choice(TITLES),
            "channel_url": f"url/{channel_id}",
            "retrieved_at": _random_timestamp(rng) or START,
        }
        for channel_id in CHANNELS
        if channel_id not in CHANNELS[3:6]
    ]


def _make_video(rng: random.Random, video_id: str | None) -> dict:
    has_own_channel = video_id in VIDEOS[: len(CHANNELS)]
    shared_channel_id = _skewed_choice(
        rng, HOT_CHANNEL, [*CHANNELS[:4], "UCnot-stored", None]
    )
    return {
        "video_id": video_id,
        "channel_id": (
            CHANNELS[VIDEOS.index(video_id)] if has_own_channel else shared_channel_id
        ),
        "video_title": rng.choice(TITLES),
        "published_at": _random_timestamp(rng),
        "like_count": rng.choice([None, 0, 12]),
        "comment_count": rng.choice([None, 0, 3]),
    }


def _make_comment(rng: random.Random, comment_id: str | None) -> dict:
    return {
        "comment_id": comment_id,
        "video_id": _skewed_choice(rng, HOT_VIDEO, [*VIDEOS, "not-stored", None]),
        "author_name": _skewed_choice(
            rng, HOT_AUTHOR, [None, "", *(f"@a{n}" for n in range(250))]
        ),
        "comment_text": _random_text(rng),
        "like_count": rng.choice([None, -4, 0, 0, 7, 2**40]),
        "published_at": _random_timestamp(rng),
    }


def _make_comments(rng: random.Random) -> list[dict]:
    rows = [_make_comment(rng, f"c{i}") for i in range(1500)]
    for row in rows:
        row["comment_text"] = row["comment_text"] or ""
        row["sentiment_label"] = rng.choice(LABELS)
        row["sentiment_score"] = rng.choice(
            [None, 0.5, 1.0, 0.0005, *[rng.uniform(0.5, 1)] * 6]
        )
        row["is_valid"] = rng.choice([1] * 10 + [0, 2])
    # Add one author exactly at the spam threshold and one just above it.
    for n_channels in (50, 51):
        for video_id in VIDEOS[:n_channels]:
            overrides = {
                "comment_id": f"t{n_channels}{video_id}",
                "author_name": f"@on{n_channels}",
            }
            rows.append(rows[0] | overrides | {"video_id": video_id, "is_valid": 1})
    return rows


def _make_human_labels(rng: random.Random) -> list[dict]:
    return [
        {
            "comment_id": f"c{i}",
            "human_label": rng.choice(LABELS),
            "labeled_at": START + timedelta(days=rng.randint(40, 65)),
        }
        for i in range(900, 1600)
    ]


def _as_records(rng: random.Random, rows: list[dict], run_ids: list[int]) -> list[dict]:
    """Add record ids, run ids and fetch timestamps with deliberately conflicting sort orders."""
    return [
        dict(
            row,
            record_id=7 * i,
            run_id=rng.choice(run_ids),
            fetched_at=_random_timestamp(rng) or START,
        )
        for i, row in enumerate(rows)
    ]


def _make_video_records(rng: random.Random) -> list[dict]:
    video_ids = rng.choices([*VIDEOS[20:], HOT_VIDEO, "not-stored", None], k=300)
    hot_key_row = _make_video(rng, HOT_VIDEO) | {
        "channel_id": "UCits-own",
        "published_at": START,
    }
    return _as_records(
        rng,
        [*(_make_video(rng, video_id) for video_id in video_ids), hot_key_row],
        [11, 12, 14],
    )


def _make_comment_records(rng: random.Random) -> list[dict]:
    comment_ids = [None] * 20 + [f"c{i}" for i in range(800, 4000)]
    rows = [
        _make_comment(rng, _skewed_choice(rng, HOT_COMMENT, comment_ids))
        for _ in range(4500)
    ]
    refetched = [
        row | {"like_count": 1} for row in rows for _ in range(rng.choice([1, 1, 1, 3]))
    ]
    # Keep the last run small so that it leaves most videos unchanged.
    return _as_records(rng, refetched, [11, 12, 13] * 60 + [15])


def _requests() -> list[dict]:
    base_url = "https://www.video.example"
    channel_inputs = [
        None,
        "",
        " @",
        "UC1234567",
        "UCLA Athletics",
        "video.example",
        f"{base_url}/channel/",
    ]
    for i, channel_id in enumerate(CHANNELS[:22]):
        channel_inputs += [
            f"\xa0{channel_id}\n",
            f"{base_url}/channel/{channel_id}/videos?x=1",
            f"@name{i}",
        ]
        channel_inputs += [
            f"{base_url}/@x/@name{i}",
            f"{base_url}/c/name{i}",
            HOT_CHANNEL,
            HOT_CHANNEL,
        ]
    return [
        {
            "request_id": request_id,
            "run_id": run_id,
            "channel_input": text,
            "requested_at": START,
        }
        for request_id, (run_id, text) in enumerate(
            (run_id, text) for run_id in (1, 2) for text in channel_inputs
        )
    ]


def _pages(rng: random.Random) -> list[dict]:
    def make_search_item(_: int) -> dict:
        return {"snippet": {"channelId": rng.choice(CHANNELS[:24])}}

    def make_channel_item(_: int) -> dict:
        playlists = {"relatedPlaylists": {"uploads": f"UU{rng.randrange(21)}"}}
        return {
            "snippet": {"title": rng.choice(TITLES[1:])},
            "contentDetails": playlists,
        }

    def make_playlist_item(index: int) -> dict:
        video_id = rng.choice(VIDEOS[:8] if index < 4 else VIDEOS[:40])
        details = {
            "videoId": video_id,
            "videoPublishedAt": rng.choice(TIMESTAMP_STRINGS),
        }
        return {"snippet": {"title": rng.choice(TITLES[1:])}, "contentDetails": details}

    def make_thread_item(_: int) -> dict:
        fields = {
            "authorDisplayName": rng.choice([None, "", "@a1"]),
            "textDisplay": _random_text(rng),
            "likeCount": rng.choice([None, 3]),
            "publishedAt": rng.choice(TIMESTAMP_STRINGS),
        }
        comment = {
            "id": f"c{rng.randrange(3000)}",
            "snippet": rng.choice([{}, *[fields] * 9]),
        }
        return {
            "snippet": {"videoId": "other", "topLevelComment": comment},
            "replies": {"n": 1},
        }

    small_layouts = [[0], [3], [4, 0, 2], [2, 2, 2], [0, 5]]
    # Cover faults just before, at and after the item limits, plus a fetch with many pages.
    thread_scenarios = [
        ([70, 0, 100, 100, 100, 100, 100, 9, 9, 9, 9, 9], None, 0),
        ([250, 250], "last_item", 2),
        ([250, 251], "last_item", 2),
        ([250, 250, 5], "error", 3),
        ([250, 249, 5], "absent", 3),
    ]
    playlist_scenarios = [
        ([10, 3], "corrupted", 2),
        ([6, 5], "last_item", 2),
        ([6, 4], "last_item", 2),
    ]
    resource_specs = [
        (
            "search",
            ["", *(f"name{n}" for n in range(21))],
            make_search_item,
            [[0], [1], [2], [2], [0, 1]],
            [],
        ),
        (
            "channels",
            CHANNELS[:24],
            make_channel_item,
            [[0], [1], [1], [1], [2], [2], [1, 1]],
            [],
        ),
        (
            "playlistItems",
            [f"UU{n}" for n in range(20)],
            make_playlist_item,
            [*small_layouts, [8, 8]],
            playlist_scenarios,
        ),
        (
            "commentThreads",
            VIDEOS[:36],
            make_thread_item,
            small_layouts,
            thread_scenarios,
        ),
    ]
    rows = []
    for run_id in (1, 2, 3):
        for resource, keys, make_item, layouts, fixed_scenarios in resource_specs:
            for i, key in enumerate(keys):
                page_sizes = rng.choice(layouts)
                fault = rng.choice(FAULTS) if rng.random() < 0.3 else None
                random_scenario = page_sizes, fault, rng.randint(1, 2)
                scenario = (
                    fixed_scenarios[i] if i < len(fixed_scenarios) else random_scenario
                )
                fetch_key = {"run_id": run_id, "resource": resource, "request_key": key}
                rows += [
                    fetch_key | page
                    for page in _make_fetch_pages(rng, make_item, *scenario)
                ]
    return rows


def _make_fetch_pages(
    rng, make_item, page_sizes: list[int], fault: str | None, faulty_page: int
) -> list[dict]:
    pages = []
    for page_no, size in enumerate(page_sizes, 1):
        page_fault = fault if page_no == faulty_page else None
        items = [make_item(i) for i in range(size)]
        if items and page_fault in ("first_item", "last_item"):
            items[0 if page_fault == "first_item" else -1] = rng.choice(
                [None, {}, {"snippet": None}]
            )
        body = (
            {"items": items}
            if items
            else rng.choice([{}, {"items": None}, {"items": []}])
        )
        has_token = page_no < len(page_sizes) and page_fault != "no_token"
        body_json = json.dumps(
            body | {"nextPageToken": f"page{page_no + 1}" if has_token else None}
        )
        if page_fault != "absent":
            pages.append(
                {
                    "page_no": page_no,
                    "body": (
                        rng.choice(CORRUPTED_BODIES)
                        if page_fault == "corrupted"
                        else body_json
                    ),
                    "error": (
                        rng.choice(["503 unavailable", ""])
                        if page_fault == "error"
                        else None
                    ),
                    "fetched_at": _random_timestamp(rng) or START,
                }
            )
    return pages
