"""Tests for CSV export and import, including compatibility with external readers."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from reelmood import schemas
from reelmood.jobs.csv_import import import_exports
from tests.odd_tables import TEXTS, TITLES
from tests.responses import FETCHED_AT


def read_files(export):
    """Return the records of each exported CSV file, ordered by file name."""
    records_by_file = []
    for path in sorted(Path(export.path).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == export.spec.schema.names
        records_by_file.append(records)
    return records_by_file


def test_special_characters_round_trip(store, table):
    texts = [
        text
        for text in [*TEXTS, *TITLES, '"', '""', "\\", '\\"', "a\r", "#", ","]
        if text
    ]
    rows = [{"comment_id": text, "comment_text": text, "is_valid": 1} for text in texts]
    export = store.export(schemas.COMMENTS)
    export.write(table("stored_comments", rows))
    expected = sorted((text, text) for text in texts)
    records = [record for file in read_files(export) for record in file]
    assert sorted((record[0], record[3]) for record in records) == expected
    assert (
        sorted((row.comment_id, row.comment_text) for row in export.read().collect())
        == expected
    )
    assert sorted(row.row_key for row in export.read_records().collect()) == sorted(
        texts
    )


def test_fields_are_quoted_only_when_required(store, table):
    whole_second = FETCHED_AT.replace(microsecond=0)
    rows = [
        dict(
            channel_id="#1",
            channel_title=" a\\ ",
            channel_url="",
            retrieved_at=FETCHED_AT,
        ),
        dict(channel_id="2", channel_title='say "hi", ok', retrieved_at=whole_second),
        dict(channel_id=""),
    ]
    export = store.export(schemas.CHANNELS)
    export.write(table("stored_channels", rows))
    assert dict(export.read_records().collect()) == {
        "": ",,,",
        "#1": "#1, a\\ ,,2025-04-01T12:00:00.120000",
        "2": '2,"say ""hi"", ok",,2025-04-01T12:00:00',
    }


def test_sort_order_and_record_numbers_are_preserved_across_files(
    store, table, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [f"{prefix}{number}" for prefix in "aZ9_é～😀" for number in range(9)]
    export = store.export(schemas.VIDEOS)
    videos = table(
        "stored_videos",
        [{"video_id": video_id, "video_title": "a\nb"} for video_id in ids],
    )
    export.write(videos, ordered=True, records_per_file=3)
    files = read_files(export)
    assert len(files) > 20
    assert [record[0] for file in files for record in file] == sorted(ids)
    numbered = sorted(
        (row.record_no, row.video_id) for row in export.read_numbered().collect()
    )
    assert numbered == list(enumerate(sorted(ids), 1))


def test_write_overwrites_previous_export(store, table):
    export = store.export(schemas.VIDEOS)
    with pytest.raises(FileNotFoundError):
        export.read()
    export.write(table("stored_videos", [{"video_id": "old"}]))
    export.write(table("stored_videos", []))
    assert read_files(export) == [[]]
    assert export.read().isEmpty()


def test_manifest_lists_only_latest_successful_export(store, table):
    export = store.export(schemas.VIDEOS)
    manifest = Path(store.path) / "exports" / "videos" / "CURRENT"

    def read_exported_ids():
        files = [manifest.parent / name for name in manifest.read_text().splitlines()]
        return sorted(
            line[:3] for file in files for line in file.read_text().splitlines()[1:]
        )

    export.write(table("stored_videos", [{"video_id": "old"}]))
    assert read_exported_ids() == ["old"]
    new_videos = table("stored_videos", [{"video_id": "one"}, {"video_id": "two"}])
    export.write(new_videos, records_per_file=1)
    with pytest.raises(Exception, match="disk full"):
        export.write(
            new_videos.withColumn("video_id", raise_error("disk full").cast("string"))
        )
    assert read_exported_ids() == ["one", "two"]


def test_publish_rewrites_only_stale_exports(store, table):
    videos = store.export(schemas.VIDEOS)
    comments = store.export(schemas.COMMENTS)
    store.seed(comments=table("stored_comments", [{"comment_id": "kept"}]))
    store.publish()
    initial_path = comments.path

    store.comments.upsert(table("stored_comments", []))
    store.videos.upsert(table("stored_videos", [{"video_id": "new"}]))
    store.videos.upsert(table("stored_videos", []))
    store.publish()
    assert comments.path == initial_path
    assert [row.video_id for row in videos.read().collect()] == ["new"]

    comments.write(table("stored_comments", [{"comment_id": "not stored"}]))
    store.videos.upsert(store.videos.read(), remove=lit(True))
    store.publish()
    assert [row.comment_id for row in comments.read().collect()] == ["kept"]
    assert videos.read().isEmpty()


def test_export_is_rewritten_after_manifest_write_failure(store, table, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    export = store.export(schemas.VIDEOS)
    export.update(store.videos)
    store.videos.upsert(table("stored_videos", [{"video_id": "new"}]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr("reelmood.runtime.folders.Folder.publish_text", raise_disk_full)
        export.update(store.videos)
    export.update(store.videos)
    manifest = Path(export.listing_path)
    files = [manifest.parent / name for name in manifest.read_text().splitlines()]
    assert [line for file in files for line in file.read_text().splitlines()[1:]] == [
        "new,,,,,,"
    ]


def test_import_preserves_text_and_quarantines_malformed_records(
    spark, store, tmp_path
):
    # The malformed records are synthetic test data.
    records = {
        schemas.CHANNELS: [
            "UC1,Old,,",
            "UC1, New ,,2025-04-01T12:00:00.120000",
            "UC2,,,noon",
        ],
        schemas.VIDEOS: [
            "v,UC1,NULL,,9007199254740993.0,,",
            "w,UC1,,,3.5,,",
            "too,few",
        ],
        schemas.COMMENTS: [
            'c,v,,"a\\""\r\nb",3.0,,odd,0.75,,1',
            ",v,,,,,,,,0",
            "d,v,,,,,,,,1,1",
        ],
    }
    for spec, lines in records.items():
        text = "\n".join([",".join(spec.schema.names), *lines, ""])
        (tmp_path / spec.name).write_bytes(text.encode())
    for _ in range(2):
        import_exports(
            spark, store.path, *(str(tmp_path / spec.name) for spec in records)
        )

    assert store.channels.read().toArrow().to_pylist() == [
        dict(
            channel_id="UC1",
            channel_title=" New ",
            channel_url=None,
            retrieved_at=FETCHED_AT,
        )
    ]
    assert store.videos.read().collect() == [
        ("v", "UC1", "NULL", None, 2**53 + 1, None, None)
    ]
    assert sorted(store.comments.read().collect()) == [
        ("", "v", None, "", None, None, None, None, None, 0),
        ("c", "v", None, 'a\\"\r\nb', 3, None, "odd", 0.75, None, 1),
    ]
    assert store.summary.read().first()[:6] == ("v", 1, 0, 0, 1, 0.75)
    rejected = store.table(schemas.REJECTED_IMPORTS).read().collect()
    assert sorted(row.table_name for row in rejected) == [
        "channels",
        "comments",
        *["videos"] * 2,
    ]
