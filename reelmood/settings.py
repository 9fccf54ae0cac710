"""Run settings: fetch limits, the token limit and the video service host."""

from dataclasses import dataclass

MAX_VIDEOS = 10
MAX_COMMENTS = 500
MAX_TOKENS = 512
HOST = "video.example"


@dataclass(frozen=True)
class Limits:
    """Maximum videos per channel and comments per video in one run; ``None`` means unlimited."""

    videos: int | None = MAX_VIDEOS
    comments: int | None = MAX_COMMENTS

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 0 for limit in (self.videos, self.comments)
        ):
            raise ValueError(f"limits cannot be negative: {self}")


DEFAULT_LIMITS = Limits()
NO_LIMITS = Limits(videos=None, comments=None)
