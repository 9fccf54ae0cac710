"""Parsing user-supplied channel identifiers and building channel and video URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from reelmood.functions.text import strip

# Rules for matching a channel ID, either bare or embedded in a URL.
ID_PREFIX = "UC"
MIN_ID_LENGTH = 10
CHANNEL_URL_PATTERN = "/channel/([^/?]+)"


def extract_channel_id(channel_input: Column | str, host: str) -> Column:
    """Extract the channel ID from a bare ID or channel URL; null if there is none."""
    text = strip(channel_input)
    id_from_url = nullif(regexp_extract(text, CHANNEL_URL_PATTERN, 1), lit(""))
    looks_like_id = text.startswith(ID_PREFIX) & (length(text) >= MIN_ID_LENGTH)
    return when(looks_like_id, text).when(text.contains(host), id_from_url)


def search_term(channel_input: Column | str, host: str) -> Column:
    """Return the search term for input with no ID: a handle, the last URL segment, or the text."""
    text = strip(channel_input)
    is_url = text.contains(host)
    return (
        when(is_url & text.contains("/@"), substring_index(text, "/@", -1))
        .when(is_url, substring_index(text, "/", -1))
        .otherwise(regexp_replace(text, r"\A@", ""))
    )


def channel_url(channel_id: Column | str, host: str) -> Column:
    """Build the URL of a channel page."""
    return concat(lit(f"https://www.{host}/channel/"), channel_id)


def video_url(video_id: Column | str, host: str) -> Column:
    """Build the URL of a video page."""
    return concat(lit(f"https://www.{host}/watch?v="), video_id)
