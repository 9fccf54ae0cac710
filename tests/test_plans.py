"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from reelmood.plans.catalog import all_queries
from tests.effort import measured


@pytest.fixture
def plan(spark, odd_dir, configure, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(name):
        all_queries()[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_nodes(plan_text):
    """Return the plan's node names, leaves first."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_summary_pushes_down_filter_prunes_text_and_aggregates_before_shuffle(plan):
    text = plan("channel_sentiment_summary")
    assert "EqualTo(is_valid,1)" in text
    assert "comment_text" not in text
    assert parse_plan_nodes(text).index("HashAggregate") < parse_plan_nodes(text).index(
        "Exchange"
    )


@pytest.fixture
def effort(spark, odd_dir, configure, tmp_path):
    """Return a function that profiles a query, including staging, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def profile_query(name):
        with measured(spark, tmp_path) as metrics:
            all_queries()[name](spark, odd_dir).collect()
        return metrics

    return profile_query


@pytest.mark.parametrize("name", ["flatten_comment_pages", "capped_video_comments"])
def test_json_is_parsed_once_and_resource_filter_is_pushed_down(effort, name):
    text = "".join(effort(name).plan_texts)
    assert text.count("from_json(") == 1
    assert "EqualTo(resource,commentThreads)" in text


@pytest.mark.parametrize("name", ["capped_video_comments", "fetch_error_rates"])
def test_raw_response_body_is_not_shuffled(effort, name):
    text = "".join(effort(name).plan_texts)
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", text, re.MULTILINE)
    assert shuffle_inputs
    assert not any("body#" in columns for columns in shuffle_inputs)


def test_cached_author_links_are_joined_without_shuffle_or_sort(effort):
    def find_cache_paths(node, ancestors):
        name = node["nodeName"]
        if name == "InMemoryTableScan":
            yield ancestors
        else:
            for child in node["children"]:
                yield from find_cache_paths(
                    child, [name] if "Join" in name else [*ancestors, name]
                )

    plans = effort("author_adjusted_sentiment").plans
    join_paths = [
        path
        for plan in plans
        for path in find_cache_paths(plan, [])
        if "Join" in path[0]
    ]
    assert len(join_paths) > 4
    assert not any("Exchange" in path or "Sort" in path for path in join_paths)


@pytest.mark.parametrize(
    "name",
    [
        "score_comments",
        "score_changed_comments",
        "latest_uploads_sentiment",
        "sampled_sentiment_estimate",
        "channel_sentiment_by_run",
        "scorer_blind_spots",
    ],
)
def test_lexicon_tokenizes_once_without_python_udfs(plan, name):
    text = plan(name)
    assert text.count("regexp_extract_all(") == 1
    assert "Python" not in text


@pytest.mark.parametrize(
    "name",
    ["resolve_channels", "sql_comment_details", "sentiment_rollup", "audience_overlap"],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_single_partition(plan, name):
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan(name))
