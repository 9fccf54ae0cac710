"""Tests for the CLI, from running the pipeline to querying its store with SQL."""

import pyarrow.parquet as pq
import pytest

from reelmood.cli import API_KEY_ENV_VAR, main
from tests.odd_tables import write_tables
from tests.responses import make_channel_pages, make_comment_page

pytestmark = pytest.mark.usefixtures("spark")


def test_run_retry_poll_and_sql_commands_end_to_end(tmp_path, capsys, monkeypatch):
    pages = [
        *make_channel_pages("UCcooks-0001", "Cooks", ["soup"]),
        make_comment_page("soup", {"a": "meh"}),
    ]
    bodies = {page["resource"]: page["body"] for page in pages}
    monkeypatch.setattr(
        "reelmood.cli.HttpClient", lambda *_: lambda resource, *_: bodies[resource]
    )
    # Dummy API key for this test.
    monkeypatch.setenv(API_KEY_ENV_VAR, "not-a-real-key")
    data_dir = write_tables(
        tmp_path, sentiment_lexicon=[{"token": "meh", "weight": -1}]
    )
    store_arg = f"--store={tmp_path}/store"
    lexicon_arg = f"--lexicon={data_dir}/sentiment_lexicon.parquet"
    service_args = [f"--pages={tmp_path}/pages", "--api-url=https://api.video.example"]

    main(
        [
            "run",
            "--channel=UCcooks-0001",
            "--videos=all",
            store_arg,
            lexicon_arg,
            *service_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert "Total comments: 1, Positive: 0.0%, Negative: 100.0%" in stdout
    assert f"{tmp_path}/store/exports/comments/CURRENT" in stdout
    main(["retry", store_arg, lexicon_arg, *service_args])
    assert "recovered_run_id" in capsys.readouterr().out
    bodies["playlistItems"] = make_channel_pages(
        "UCcooks-0001", "Cooks", ["stew", "soup"]
    )[1]["body"]
    main(["poll", store_arg, f"--run-id={10**15}", *service_args])
    assert "[stew]" in capsys.readouterr().out
    main(
        [
            "sql",
            store_arg,
            "SELECT video_url FROM comments JOIN videos USING (video_id)",
        ]
    )
    assert "https://www.video.example/watch?v=soup" in capsys.readouterr().out


def test_query_writes_all_result_rows(odd_dir, tmp_path):
    main(
        [
            "query",
            "key_integrity",
            f"--data-dir={odd_dir}",
            f"--output={tmp_path}/result",
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 5


def test_error_message_names_missing_setting(odd_dir, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_ENV_VAR):
        main(["collect", "--channel=@cooks", "--pages=unused", "--api-url=unused"])
    with pytest.raises(SystemExit, match="model_dir"):
        main(["query", "score_comments_pretrained", f"--data-dir={odd_dir}"])
