"""Command-line interface: run with ``python -m wikisift COMMAND`` or through ``spark-submit``."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from wikisift.analytics.pages import PARSE_MODES
from wikisift.analytics.responses import RESPONSE_KINDS
from wikisift.jobs import crawl, dumps, insights, labelling, topic_dumps
from wikisift.plans.catalog import all_queries
from wikisift.schemas import PAGE_HISTORY_SCHEMA
from wikisift.session import build_session
from wikisift.settings import (
    DEFAULT_LABELS,
    REPORT_SCOPE,
    Endpoints,
    TopListKey,
    ViewScope,
)
from wikisift.sources.dumps import MissingDumpError, stream_dump
from wikisift.sources.scratch import store
from wikisift.sources.service import FetchPolicy, HttpTransport
from wikisift.sources.tables import read_parquet_table, stream_table
from wikisift.sources.title_lists import read_title_list
from wikisift.streaming.crawl import FetchHealthMonitor, TitleInsights
from wikisift.streaming.edits import EditSessions, PageEditCounts
from wikisift.streaming.exposure import EditExposure
from wikisift.streaming.titles import DumpTitles, NewPageTopics
from wikisift.streaming.traffic import HourlyViews, LiveTopTitles
from wikisift.topics.entailment import EntailmentModel, OnnxLoader, TransformersLoader
from wikisift.topics.models import TokenModel, TopicModel, read_vector_model

# Maps each streaming job name to its class and the inputs passed to its start() method.
_STREAMING_JOBS = {
    "dump-titles": (DumpTitles, ["dump"]),
    "new-page-topics": (NewPageTopics, ["revisions", "model"]),
    "title-insights": (TitleInsights, ["title_responses"]),
    "fetch-health": (FetchHealthMonitor, ["title_responses"]),
    "hourly-views": (HourlyViews, ["pageviews"]),
    "top-titles": (LiveTopTitles, ["pageviews", "titles"]),
    "edit-counts": (PageEditCounts, ["revisions"]),
    "edit-sessions": (EditSessions, ["revisions"]),
    "edit-exposure": (EditExposure, ["revisions", "pageviews"]),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wikisift").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(), options)
    except (MissingDumpError, FileExistsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _titles(spark: SparkSession, options: Namespace) -> None:
    """Export the title list of a dump (a directory of chunks, a file or a glob)."""
    dumps.export_titles(spark, options.dump, options.output)


def _run_pages(spark: SparkSession, options: Namespace) -> None:
    """Convert dump chunks into a Parquet table of pages."""
    dumps.export_pages(spark, options.dump, options.output)


def _run_records(spark: SparkSession, options: Namespace) -> None:
    """Convert dump chunks into the dump_records table used by the built-in queries."""
    dumps.export_records(spark, options.dump, options.output)


def _run_preview(spark: SparkSession, options: Namespace) -> None:
    """Show the first pages of a dump without loading the rest."""
    dumps.preview_dump(spark, options.dump, options.rows).show(
        options.rows, truncate=60
    )


def _run_edit_log(spark: SparkSession, options: Namespace) -> None:
    """Convert a dump into a table with one row per revision."""
    dumps.export_edit_log(
        spark, options.dump, options.output, options.schema, options.mode
    )


def _run_split(spark: SparkSession, options: Namespace) -> None:
    """Split a dump into one smaller dump per topic."""
    model = _model(spark, options)
    topic_dumps.split_dump_by_topic(
        spark, options.dump, options.output, model, options.max_file_bytes
    )


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load page summaries from unprocessed dump chunks."""
    dumps.DumpLoad(spark, options.output).run(options.dump)


def _run_insights(spark: SparkSession, options: Namespace) -> None:
    """Write a dump's title list and title reports."""
    responses = {
        name: read_parquet_table(spark, path, name)
        for name in ("title_responses", "top_responses")
        if (path := getattr(options, name))
    }
    top_list_key = TopListKey(options.project, options.access, options.day)
    insights_by_table = {
        "title_responses": RESPONSE_KINDS,
        "top_responses": ["trending"],
    }
    selected_insights = options.only or [
        insight for name in responses for insight in insights_by_table[name]
    ]
    report_kwargs = {
        "insights": selected_insights,
        "top_list": top_list_key,
        "exact": not options.spaces,
    }
    insights.write_dump_insights(
        spark, options.dump, options.output, **responses, **report_kwargs
    )


def _run_categorize(spark: SparkSession, options: Namespace) -> None:
    """Assign a topic to each line of a title list and write the result as CSV."""
    model = _model(spark, options)
    labelling.categorize_title_list(
        spark, options.titles, options.output, model, options.lossless
    )


def _run_topics(spark: SparkSession, options: Namespace) -> None:
    """Write a dump's title list, categorize it, and show the topic distribution."""
    model = _model(spark, options)
    topic_distribution = labelling.categorize_dump(
        spark, options.dump, options.output, model, options.resume
    )
    topic_distribution.orderBy("titles", ascending=False).show(len(model.labels) + 1)


def _run_crawl(spark: SparkSession, options: Namespace) -> None:
    """Fetch API responses for a title list and append them to a response log."""
    titles = read_title_list(spark, options.titles)
    scope = ViewScope(
        options.project, options.access, start=options.start, end=options.end
    )
    crawl.crawl_titles(
        titles,
        options.log,
        kinds=options.kinds,
        scope=scope,
        **_build_service_kwargs(options),
    )


def _run_crawl_top(spark: SparkSession, options: Namespace) -> None:
    """Fetch daily top lists from the API and append them to a response log."""
    top_list_keys = crawl.build_top_list_keys(
        spark, options.project, options.access, options.start, options.end
    )
    crawl.crawl_top_lists(top_list_keys, options.log, **_build_service_kwargs(options))


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Fetch API responses for a title list and one day's top list, then write all four reports."""
    titles = read_title_list(spark, options.titles)
    scope = ViewScope(
        options.project, options.access, start=options.start, end=options.end
    )
    top_list_key = TopListKey(options.top_project, options.access, options.day)
    report_kwargs = {
        "scope": scope,
        "top_list": top_list_key,
        "exact": not options.spaces,
    }
    insights.crawl_and_report(
        titles, options.output, **report_kwargs, **_build_service_kwargs(options)
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query over a directory of the standard tables."""
    query_kwargs = {
        name: (
            replace(
                default,
                **{
                    field.name: getattr(options, field.name)
                    for field in fields(default)
                },
            )
            if is_dataclass(default)
            else getattr(options, name)
        )
        for name, default in _get_optional_parameters(options.query).items()
    }
    result = options.query(spark, options.data_dir, **query_kwargs)
    if options.output:
        store(result, options.output)
    else:
        result.show(options.rows, truncate=60)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as new files arrive."""

    def resolve_input(name: str):
        if name == "model":
            return _model(spark, options)
        if name == "titles":
            return read_title_list(spark, options.titles)
        if name == "dump":
            return stream_dump(spark, options.dump)
        return stream_table(spark, getattr(options, name), name)

    job_cls, inputs = _STREAMING_JOBS[options.job]
    job_cls(spark, options.output).start(
        *map(resolve_input, inputs), every=options.every
    ).awaitTermination()


def _model(spark: SparkSession, options: Namespace) -> TopicModel:
    if options.vectors:
        return read_vector_model(spark, options.vectors)
    if options.trained:
        return TokenModel.load(spark, options.trained)
    if options.onnx:
        return EntailmentModel(
            OnnxLoader(*options.onnx, options.entailment_index), options.labels
        )
    return EntailmentModel(TransformersLoader(options.transformers), options.labels)


def _build_service_kwargs(options: Namespace) -> dict:
    policy = FetchPolicy(
        options.user_agent,
        options.timeout,
        requests_per_second=options.rate,
        connections=options.connections,
    )
    endpoints = Endpoints(options.metrics_url, options.api_url)
    return {"transport": HttpTransport(), "policy": policy, "endpoints": endpoints}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wikisift", description="Analytics for wiki dumps, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = _add_subcommand(subparsers, name, handler, *path_args)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("titles", _titles, "dump", "output")
    add_command("pages", _run_pages, "dump", "output")
    add_command("records", _run_records, "dump", "output")
    add_command("ingest", _run_ingest, "dump", "output")
    add_command("preview", _run_preview, "dump").add_argument(
        "--rows", type=int, default=10
    )

    edit_log_parser = add_command("edit-log", _run_edit_log, "dump", "output")
    edit_log_parser.add_argument(
        "--schema", default=PAGE_HISTORY_SCHEMA, help="of a page, in Spark's notation"
    )
    edit_log_parser.add_argument(
        "--mode",
        choices=PARSE_MODES,
        default=PARSE_MODES[0],
        help="for malformed records",
    )

    split_parser = add_command("split", _run_split, "dump", "output")
    split_parser.add_argument(
        "--max-file-bytes", type=int, default=64 << 20, help="before compression"
    )
    _add_model_options(split_parser)

    insights_parser = add_command("insights", _run_insights, "dump", "output")
    insights_parser.add_argument("--title-responses", metavar="LOG")
    insights_parser.add_argument("--top-responses", metavar="LOG")
    insights_parser.add_argument(
        "--only",
        nargs="+",
        choices=insights.INSIGHT_KINDS,
        help="default: all with responses",
    )
    _add_trending_options(insights_parser)
    _add_project_options(insights_parser, TopListKey.project)

    categorize_parser = add_command("categorize", _run_categorize, "titles", "output")
    categorize_parser.add_argument(
        "--lossless", action="store_true", help="quote every field"
    )
    _add_model_options(categorize_parser)

    topics_parser = add_command("topics", _run_topics, "dump", "output")
    topics_parser.add_argument(
        "--resume", action="store_true", help="reuse a finished title list"
    )
    _add_model_options(topics_parser)

    crawl_parser = add_command("crawl", _run_crawl, "titles", "log")
    crawl_parser.add_argument(
        "--kinds", nargs="+", choices=RESPONSE_KINDS, default=RESPONSE_KINDS
    )
    _add_service_options(crawl_parser, REPORT_SCOPE.project)
    _add_service_options(
        add_command("crawl-top", _run_crawl_top, "log"), TopListKey.project
    )

    report_parser = add_command("report", _run_report, "titles", "output")
    report_parser.add_argument("--top-project", default=TopListKey.project)
    _add_trending_options(report_parser)
    _add_service_options(report_parser, REPORT_SCOPE.project)

    _add_query_subcommands(add_command("query", _run_query))
    _add_stream_subcommands(add_command("stream", _run_stream))
    return parser


def _add_subcommand(
    subparsers, name: str, doc_source: object, *path_args: str
) -> ArgumentParser:
    summary = inspect.getdoc(doc_source).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    for path_arg in path_args:
        parser.add_argument(path_arg)
    return parser


def _add_query_subcommands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in all_queries().items():
        subparser = _add_subcommand(subparsers, name, query, "data_dir")
        subparser.set_defaults(query=query)
        subparser.add_argument("--output", help="write the result here as Parquet")
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
        for parameter, default in _get_optional_parameters(query).items():
            if parameter == "output_dir":
                subparser.add_argument(
                    "--keep-in", dest=parameter, help="folder for what the query stores"
                )
                continue
            for option, value in (
                vars(default) if is_dataclass(default) else {parameter: default}
            ).items():
                arg_type = str if isinstance(value, str) else date.fromisoformat
                subparser.add_argument(
                    f"--{option}",
                    type=arg_type,
                    default=value,
                    help="default: %(default)s",
                )


def _get_optional_parameters(query: Callable) -> dict:
    """Return a built-in query's parameter defaults, excluding the session and data directory."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _add_trending_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--day", type=date.fromisoformat, default=TopListKey.day, help="of the top list"
    )
    parser.add_argument(
        "--spaces",
        action="store_true",
        help="match trending articles with _ as a space",
    )


def _add_stream_subcommands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB", dest="job")
    for name, (job_cls, inputs) in _STREAMING_JOBS.items():
        subparser = _add_subcommand(
            subparsers, name, job_cls, *(i for i in inputs if i != "model"), "output"
        )
        subparser.add_argument(
            "--every", help='keep running at an interval such as "1 minute"'
        )
        if "model" in inputs:
            _add_model_options(subparser)


def _add_project_options(parser: ArgumentParser, project: str) -> None:
    parser.add_argument("--project", default=project)
    parser.add_argument("--access", default=TopListKey.access)


def _add_service_options(parser: ArgumentParser, project: str) -> None:
    parser.add_argument(
        "--user-agent", required=True, help="who is asking, and how to reach them"
    )
    parser.add_argument("--metrics-url", default=Endpoints.metrics)
    parser.add_argument("--api-url", default=Endpoints.api)
    parser.add_argument("--start", type=date.fromisoformat, default=REPORT_SCOPE.start)
    parser.add_argument("--end", type=date.fromisoformat, default=REPORT_SCOPE.end)
    parser.add_argument("--timeout", type=float, default=FetchPolicy.timeout)
    parser.add_argument("--connections", type=int, default=FetchPolicy.connections)
    parser.add_argument(
        "--rate",
        type=float,
        default=FetchPolicy.requests_per_second,
        help="requests per second, for the whole cluster",
    )
    _add_project_options(parser, project)


def _add_model_options(parser: ArgumentParser) -> None:
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--vectors", metavar="FOLDER", help="holds token_vectors and topic_labels"
    )
    model_group.add_argument("--trained", metavar="FOLDER", help="a saved classifier")
    model_group.add_argument("--onnx", nargs=2, metavar=("MODEL", "TOKENIZER"))
    model_group.add_argument(
        "--transformers", metavar="MODEL", help="name or folder of a model"
    )
    parser.add_argument(
        "--labels", nargs="+", default=DEFAULT_LABELS, help="for entailment models"
    )
    parser.add_argument(
        "--entailment-index", type=int, default=-1, help="of an ONNX model's output"
    )
