"""Audience sentiment for video channels, computed on Apache Spark."""

from reelmood.jobs.channel_run import RunResult, run_channels
from reelmood.jobs.collector import Collector
from reelmood.jobs.csv_import import import_exports
from reelmood.jobs.polling import poll_uploads
from reelmood.jobs.retry import CommentRetries
from reelmood.runtime.session import build_session
from reelmood.scoring.batch_model import BatchModelScorer
from reelmood.scoring.lexicon import Lexicon
from reelmood.scoring.scorer import Scorer, with_sentiment
from reelmood.scoring.trained import TrainedScorer
from reelmood.scoring.transformer import transformer_scorer
from reelmood.settings import NO_LIMITS, Limits
from reelmood.sources.store import Store

__all__ = [
    "NO_LIMITS",
    "BatchModelScorer",
    "Collector",
    "CommentRetries",
    "Lexicon",
    "Limits",
    "RunResult",
    "Scorer",
    "Store",
    "TrainedScorer",
    "build_session",
    "import_exports",
    "poll_uploads",
    "run_channels",
    "transformer_scorer",
    "with_sentiment",
]
