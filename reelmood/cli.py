"""The command line: collect pages, run the main job, and query the results."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from reelmood import schemas
from reelmood.analytics.quality import error_rates
from reelmood.jobs.channel_run import run_channels
from reelmood.jobs.collector import Collector
from reelmood.jobs.csv_import import import_exports
from reelmood.jobs.polling import poll_uploads
from reelmood.jobs.retry import CommentRetries
from reelmood.operators.records import run_range_filter
from reelmood.plans.catalog import all_queries
from reelmood.runtime.session import build_session, get_shuffle_parallelism
from reelmood.scoring.lexicon import Lexicon
from reelmood.scoring.scorer import Scorer
from reelmood.scoring.trained import TrainedScorer
from reelmood.scoring.transformer import transformer_scorer
from reelmood.settings import HOST, MAX_COMMENTS, MAX_VIDEOS, Limits
from reelmood.skew.keyed import latest_per_key
from reelmood.sources.landing import LandingTable
from reelmood.sources.service import HttpClient, LiveService
from reelmood.sources.store import Store

API_KEY_ENV_VAR = "REELMOOD_API_KEY"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then write its result to ``--output`` or print its first rows."""
    options = _build_parser().parse_args(argv)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _collect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch the pages that the requested channels need, and report the error rates."""
    requests = _requests(spark, options)
    limits = Limits(options.videos, options.comments)
    _build_collector(spark, options).collect_channels(requests, limits, options.host)
    rates = error_rates(
        LandingTable(spark, options.pages).read().filter(run_range_filter(requests))
    )
    return rates.join(requests.select("run_id").distinct(), "run_id", "left_semi")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store, score, summarize and export the requested channels, and report on each."""
    requests = _requests(spark, options)
    limits = Limits(options.videos, options.comments)
    if options.api_url:
        _build_collector(spark, options).collect_channels(
            requests, limits, options.host
        )
    pages = spark.read.schema(schemas.PAGES).parquet(options.pages)
    scorer = _scorer(spark, options)
    result = run_channels(requests, pages, options.store, scorer, limits, options.host)
    _print_export_manifests(result.exports)
    return result.reports


def _retry(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch and store the comments of the videos whose latest fetch failed, in a later run."""
    store = Store(spark, options.store)
    retries = CommentRetries(store)
    scorer = _scorer(spark, options)
    retries.run(
        options.run_id, _build_collector(spark, options), scorer, options.comments
    )
    _print_export_manifests(store.publish())
    return retries.report()


def _poll(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the latest uploads that are not stored yet, for every channel that a run has found."""
    store = Store(spark, options.store)
    resolved = (
        store.table(schemas.RESOLUTIONS).read().dropna(subset=["uploads_playlist_id"])
    )
    channels = latest_per_key(resolved, ["channel_id"], ["run_id"])
    videos = store.videos.read()
    collector = _build_collector(spark, options)
    return poll_uploads(collector, options.run_id, channels, videos, options.videos)


def _import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fill a store from CSV exports, and list the records that do not fit."""
    store = import_exports(
        spark, options.store, options.channels, options.videos, options.comments
    )
    return store.table(schemas.REJECTED_IMPORTS).read()


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL over a store's channels, videos, comments and sentiment_summary."""
    Store(spark, options.store).register_views()
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a data folder."""
    query = all_queries()[options.name]
    optional_args = {"output_dir": options.store, "model_dir": options.model_dir}
    kwargs = {name: value for name, value in optional_args.items() if value}
    try:
        inspect.signature(query).bind(spark, options.data_dir, **kwargs)
    except TypeError as exc:
        raise SystemExit(f"{options.name}: {exc}") from None
    return query(spark, options.data_dir, **kwargs)


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the old table versions and exports that a store no longer needs."""
    paths = Store(spark, options.store).superseded_paths()
    return spark.createDataFrame([(path,) for path in paths], "path STRING")


def _build_collector(spark: SparkSession, options: argparse.Namespace) -> Collector:
    api_key = os.environ.get(API_KEY_ENV_VAR)
    if not api_key:
        raise SystemExit(f"set {API_KEY_ENV_VAR} to your key for the video service")
    service = LiveService(
        partial(HttpClient, options.api_url, api_key), options.connections
    )
    return Collector(service, LandingTable(spark, options.pages))


def _print_export_manifests(exports: dict[str, str]) -> None:
    for name, manifest_path in exports.items():
        print(f"The current CSV files of {name} are listed in {manifest_path}")


def _requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.requests:
        return spark.read.schema(schemas.REQUESTS).parquet(options.requests)
    request_rows = [(options.run_id, text) for text in dict.fromkeys(options.channel)]
    requests = spark.createDataFrame(
        request_rows, "run_id BIGINT, channel_input STRING"
    )
    return requests.withColumn("request_id", xxhash64("run_id", "channel_input"))


def _scorer(spark: SparkSession, options: argparse.Namespace) -> Scorer:
    if options.transformer:
        return transformer_scorer(
            options.transformer, partitions=get_shuffle_parallelism(spark)
        )
    if options.trained:
        return TrainedScorer.load(options.trained)
    return Lexicon(spark.read.schema(schemas.LEXICON).parquet(options.lexicon))


def _limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmood", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", help="new Parquet folder for the whole result"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
        return subparser

    collect = add_command("collect", _collect)
    run = add_command("run", _run)
    retry = add_command("retry", _retry)
    poll = add_command("poll", _poll)
    now = datetime.now(timezone.utc)
    daily_run_id = int(f"{now:%Y%m%d}000000")
    timestamp_run_id = int(f"{now:%Y%m%d%H%M%S}")
    for job in (collect, run):
        input_group = job.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--channel", action="append", help="id, link, @handle or name"
        )
        input_group.add_argument("--requests", help="Parquet table of channel requests")
        job.add_argument(
            "--run-id",
            type=int,
            default=daily_run_id,
            help="for --channel: %(default)s",
        )
        job.add_argument(
            "--host", default=HOST, help="host name in links to the video site"
        )
    for job in (retry, poll):
        job.add_argument(
            "--run-id",
            type=int,
            default=timestamp_run_id,
            help="by default %(default)s",
        )
    for job in (collect, run, retry, poll):
        job.add_argument("--pages", required=True, help="Parquet table of landed pages")
        job.add_argument(
            "--api-url", required=job is not run, help="service to collect pages from"
        )
        job.add_argument(
            "--connections", type=int, default=8, help="requests in flight at once"
        )
    for job in (collect, run, poll):
        job.add_argument(
            "--videos", type=_limit, default=MAX_VIDEOS, help="per channel, or all"
        )
    for job in (collect, run, retry):
        job.add_argument(
            "--comments", type=_limit, default=MAX_COMMENTS, help="per video, or all"
        )
    for job in (run, retry):
        scorer_group = job.add_mutually_exclusive_group(required=True)
        scorer_group.add_argument(
            "--lexicon", help="Parquet table of tokens and weights"
        )
        scorer_group.add_argument(
            "--trained", help="folder of a model that a training query saved"
        )
        scorer_group.add_argument(
            "--transformer", help="folder of an ONNX model and its tokenizer"
        )

    load = add_command("import", _import)
    for table in ("channels", "videos", "comments"):
        load.add_argument(
            f"--{table}", required=True, help=f"CSV file or folder of {table}"
        )

    sql = add_command("sql", _sql)
    superseded = add_command("superseded", _list_superseded)
    sql.add_argument("statement")
    for job in (run, retry, poll, load, sql, superseded):
        job.add_argument("--store", required=True, help="folder of the store")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--data-dir", required=True, help="folder of the input tables")
    query.add_argument(
        "--store", help="folder for the tables or model that the query writes"
    )
    query.add_argument("--model-dir", help="folder of the model that the query loads")
    return parser
