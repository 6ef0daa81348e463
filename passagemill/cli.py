"""Command-line interface. Each command runs one job and prints its counts or rows as JSON Lines."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from passagemill.defaults import CATEGORY, DIMENSION, EMBED_BATCH, TOP_K
from passagemill.jobs import (
    configured,
    evaluation,
    indexes,
    ingest,
    loading,
    maintenance,
)
from passagemill.jobs.configured import get_configured_encoder, configured_models
from passagemill.jobs.retriever import Retriever
from passagemill.operators import results
from passagemill.operators.cells import DEFAULT_RECALL, Cells
from passagemill.operators.clustering import train_cells
from passagemill.operators.points import describe_points, vector_dimension
from passagemill.operators.relevance import mean_measures, score_hits
from passagemill.operators.topics import distinct_texts
from passagemill.queries.catalog import all_queries, batch_queries, stream_queries
from passagemill.session import build_session
from passagemill.sources import reports
from passagemill.sources.cell_index import CellIndex
from passagemill.sources.collection import Collection
from passagemill.sources.jsonl import (
    to_json_lines,
    read_encoder_name,
    read_chunks,
    read_embedded,
    write_jsonl,
)
from passagemill.sources.tables import write_table
from passagemill.streaming.runner import StreamRun

Handler = Callable[[SparkSession, Namespace], dict | DataFrame]

# CLI options that map directly to Spark session config keys.
_MODEL_SETTINGS = {
    "encoder": configured.ENCODER,
    "chat_url": configured.CHAT_URL,
    "answer_model": configured.ANSWER_MODEL,
    "judge_model": configured.JUDGE_MODEL,
    "calls_per_minute": configured.CALLS_PER_MINUTE,
    "pause": configured.PAUSE,
    "concurrency": configured.CONCURRENCY,
    "retry_failed": configured.RETRY_FAILED,
}
_ARGUMENTS = {
    "source": {"help": "JSON Lines input"},
    "papers": {"help": "a JSON Lines dump, or with --parquet a table of papers"},
    "points": {"help": "a Parquet table of points"},
    "report": {"help": "the folder that an evaluation wrote"},
    "writes": {"help": "a Parquet table of point writes"},
    "earlier": {"help": "the folder that an earlier evaluation wrote"},
    "reports": {
        "help": "files that each hold one JSON array of results, or report folders"
    },
    "hits": {"help": "a Parquet table with question_id, point_id and rank"},
    "relevant": {
        "help": "a Parquet table with the question_id and point_id of each right answer"
    },
    "collection": {"help": "the folder of a collection"},
    "index": {"help": "the folder of a cell index"},
    "tables": {"help": "a folder of Parquet tables, each named TABLE.parquet"},
    "output": {"help": "the folder to write"},
    "query": {
        "choices": batch_queries(),
        "metavar": "query",
        "help": "see the command 'list'",
    },
    "stream": {"choices": stream_queries(), "metavar": "stream", "help": "%(choices)s"},
    "--category": {
        "default": CATEGORY,
        "help": "a substring of categories (%(default)s)",
    },
    "--only": {"metavar": "CATEGORY", "help": "keep only this category's papers"},
    "--schema": {
        "help": "the columns, as in 'id string, title string'; by default inferred"
    },
    "--folders": {
        "action": "store_true",
        "help": "the pattern names evaluations' own folders",
    },
    "--parquet": {"action": "store_true", "help": "the papers are a Parquet table"},
    "--interval": {
        "help": "keep running and look for files this often, as in '1 minute'"
    },
    "--max-lateness": {
        "help": "bound the state by dropping later verdicts, as in '7 days'"
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the output of an earlier export",
    },
    "--rejects": {"help": "save bad records here instead of stopping at the first"},
    "--batch-size": {"type": int, "default": EMBED_BATCH},
    "--encoder": {
        "help": "onnx:FOLDER, sentence-transformers[:MODEL], fitted:PATH or hashing"
    },
    "--chat-url": {
        "help": "base URL of a chat-completions endpoint; without it, stand-ins run"
    },
    "--answer-model": {"help": "the endpoint's name for the model that answers"},
    "--judge-model": {"help": "the endpoint's name for the model that judges"},
    "--calls-per-minute": {
        "help": "the endpoint's rate limit, kept by the whole cluster"
    },
    "--pause": {"help": "without a rate limit, the seconds to wait per question"},
    "--concurrency": {"help": "how many calls may be under way at once"},
    "--retry-failed": {
        "action": "store_true",
        "help": "repeat an earlier run's failed calls",
    },
    "--question": {"action": "append", "help": "a question; may be given many times"},
    "--questions": {"help": "a Parquet table with question_id and question"},
    "--index": {"help": "search through this cell index instead of exactly"},
    "--recall": {
        "type": float,
        "default": DEFAULT_RECALL,
        "help": "share of true hits to aim for",
    },
    "-k": {"type": int, "default": TOP_K, "help": "passages per question"},
    "--cells": {
        "type": int,
        "help": "by default the square root of the number of points",
    },
    "--seed": {"type": int, "default": 0},
}
_SEARCH_ARGS = ("--encoder", "-k", "--index", "--recall")
_RATE_LIMIT_ARGS = ("--calls-per-minute", "--pause", "--concurrency", "--retry-failed")
_CHAT_ARGS = ("--chat-url", "--answer-model", "--judge-model", *_RATE_LIMIT_ARGS)
_QUESTION_ARGS = ("--question", "--questions")
_PAPER_ARGS = ("--parquet", "--category", "--encoder")
_TRIGGER_ARGS = ("--interval", "--max-lateness")
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.handler is _list_queries:
        _list_queries()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    settings = dict(setting.split("=", 1) for setting in args.conf)
    for option, setting in _MODEL_SETTINGS.items():
        if value := getattr(args, option, None):
            settings[setting] = str(value)
    result = args.handler(build_session(settings), args)
    if isinstance(result, dict):
        print(json.dumps(result))
    else:
        for row in to_json_lines(result).toLocalIterator():
            print(row.line)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="passagemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(
        handler=_list_queries
    )
    for name, (handler, arguments) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        command.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("filter", "source", "output", "--category", "--schema")
def _filter(spark: SparkSession, args: Namespace) -> dict:
    """Filter a dump by category and write the matching papers."""
    return ingest.filter_dump(
        spark, args.source, args.output, args.category, args.schema
    )


@_register_command("convert", "source", "output", "--only", "--schema")
def _convert(spark: SparkSession, args: Namespace) -> dict:
    """Convert a dump to a Parquet table, quarantining lines that do not match the schema."""
    return ingest.convert_dump(spark, args.source, args.output, args.only, args.schema)


@_register_command("chunk", "source", "output")
def _chunk(spark: SparkSession, args: Namespace) -> dict:
    """Split a dump's abstracts into passages."""
    return ingest.chunk_dump(spark, args.source, args.output)


@_register_command("embed", "source", "output", "--encoder", "--batch-size")
def _embed(spark: SparkSession, args: Namespace) -> dict:
    """Compute an embedding for each passage."""
    encoder = get_configured_encoder(spark)
    return ingest.embed_chunk_files(
        spark, args.source, args.output, encoder, args.batch_size
    )


@_register_command("load", "source", "collection", "--rejects", "--encoder")
def _load(spark: SparkSession, args: Namespace) -> dict:
    """Append each embedded record to a collection as a new point."""
    encoder_name = _get_declared_encoder_name(spark, args)
    return loading.load_collection(
        spark, args.source, args.collection, args.rejects, encoder_name
    )


@_register_command("reload", "source", "collection")
def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load only the embedded passages that are not already in a collection."""
    collection = Collection.open(spark, args.collection)
    collection.require_space(
        collection.settings.dim, read_encoder_name(spark, args.source)
    )
    plan = loading.reload_collection(collection, read_embedded(spark, args.source))
    return plan.groupBy("action").count()


@_register_command("index", "papers", "collection", *_PAPER_ARGS)
def _index(spark: SparkSession, args: Namespace) -> dict:
    """Filter, chunk, embed and load papers in one idempotent job."""
    papers = _load_papers(spark, args)
    encoder = get_configured_encoder(spark)
    return loading.index_corpus(spark, papers, args.collection, encoder, args.category)


@_register_command("restore", "points", "collection", "--encoder")
def _restore(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite a collection with a table of points, preserving their ids."""
    points = spark.read.parquet(args.points)
    dim = vector_dimension(points) or DIMENSION
    encoder = _get_declared_encoder_name(spark, args)
    return {"points": loading.copy_points(points, args.collection, dim, encoder).size()}


@_register_command("describe", "collection")
def _describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a collection's size and data quality metrics."""
    return describe_points(Collection.open(spark, args.collection).points())


@_register_command("upsert", "writes", "collection", "--index")
def _upsert(spark: SparkSession, args: Namespace) -> dict:
    """Upsert points into a collection, and into its cell index if one is given."""
    writes = spark.read.parquet(args.writes)
    collection = Collection.open(spark, args.collection)
    index = CellIndex.open(spark, args.index) if args.index else None
    was_in_sync = index and index.known_to_match(collection)
    counts = maintenance.upsert_points(collection, writes)
    if index:
        indexes.update_ann_index(index, writes)
    if was_in_sync:
        index.note_match(collection)
    return counts


@_register_command("compact", "collection")
def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Remove duplicate points left by repeated loads."""
    collection = Collection.open(spark, args.collection)
    return {
        "removed": maintenance.compact_collection(
            collection.points(), collection
        ).count()
    }


@_register_command("unused", "collection")
def _list_unused(spark: SparkSession, args: Namespace) -> dict:
    """List a collection's superseded directories, which can be deleted once nothing reads them."""
    return {"folders": Collection.open(spark, args.collection).table.unused_folders()}


@_register_command("export", "collection", "output", "--replace")
def _export(spark: SparkSession, args: Namespace) -> dict:
    """Export a collection as embedded records."""
    collection = Collection.open(spark, args.collection)
    points = collection.points()
    encoder_name = collection.settings.encoder
    return maintenance.export_collection(
        points, args.output, args.replace, encoder_name
    )


@_register_command("reembed", "collection", "output", "--encoder")
def _reembed(spark: SparkSession, args: Namespace) -> dict:
    """Re-embed a collection's passages into a new collection."""
    points = Collection.open(spark, args.collection).points()
    encoder = get_configured_encoder(spark)
    new_collection = loading.reembed_collection(points, args.output, encoder)
    return {
        "points": new_collection.size(),
        "failed": new_collection.failed_points().count(),
    }


@_register_command("train-index", "collection", "output", "--cells", "--seed")
def _train_index(spark: SparkSession, args: Namespace) -> dict:
    """Train and save a cell index for approximate nearest neighbor search over a collection."""
    collection = Collection.open(spark, args.collection)
    points = collection.points()
    dim = collection.settings.dim
    cells = Cells(
        train_cells(points, args.cells, args.seed, dim, exact=False), dim, exact=False
    )
    counts = indexes.build_ann_index(points, cells, args.output)
    CellIndex.open(spark, args.output).note_match(collection)
    return counts


@_register_command("sync-index", "collection", "index")
def _sync_index(spark: SparkSession, args: Namespace) -> dict:
    """Sync a cell index with its collection after loads or a compaction."""
    collection = Collection.open(spark, args.collection)
    index = CellIndex.open(spark, args.index)
    outcomes = indexes.sync_ann_index(index, collection.points())
    index.note_match(collection)
    return dict(outcomes.groupBy("action").count().collect())


@_register_command("fit-encoder", "source", "output", "--seed")
def _fit_encoder(spark: SparkSession, args: Namespace) -> dict:
    """Fit a text encoder on passages and save it."""
    texts = distinct_texts(read_chunks(spark, args.source))
    return {"encoder": indexes.fit_text_encoder(texts, args.output, args.seed).name}


@_register_command("search", "collection", "question", *_SEARCH_ARGS)
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the top-k passages most similar to a question."""
    retrieved_df = _build_retriever(spark, args).retrieve(
        reports.load_questions(spark, args.question)
    )
    return retrieved_df.selectExpr("inline(passages)")


@_register_command("ask", "collection", "question", *_SEARCH_ARGS, *_CHAT_ARGS)
def _ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer one question with and without context, compare judge scores and list citations."""
    return evaluation.ask(
        spark, args.question, _build_retriever(spark, args), configured_models(spark)
    )


@_register_command(
    "evaluate", "collection", "output", *_QUESTION_ARGS, *_SEARCH_ARGS, *_CHAT_ARGS
)
def _evaluate(spark: SparkSession, args: Namespace) -> dict:
    """Generate and judge answers for a question set, and write the report."""
    questions = _load_questions(spark, args)
    retriever = _build_retriever(spark, args)
    models = configured_models(spark)
    report = evaluation.evaluate_batch(spark, questions, retriever, models, args.output)
    return {"results": report.count()}


@_register_command(
    "evaluate-corpus", "papers", "output", *_PAPER_ARGS, *_QUESTION_ARGS, *_CHAT_ARGS
)
def _evaluate_corpus(spark: SparkSession, args: Namespace) -> DataFrame:
    """Index papers, evaluate questions against them and show the mean scores per arm."""
    inputs = (_load_papers(spark, args), _load_questions(spark, args))
    encoder = get_configured_encoder(spark)
    models = configured_models(spark)
    evaluation.evaluate_corpus(
        spark, *inputs, args.output, encoder, models, args.category
    )
    return spark.read.parquet(f"{args.output}/mean_scores")


@_register_command("scores", "report", "output")
def _scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write an evaluation's per-question scores and show the mean scores per arm."""
    report = reports.read_report(spark, args.report)
    write_jsonl(results.question_scores(report), args.output, replace=True)
    return results.mean_scores(report)


@_register_command("compare", "earlier", "report", "output")
def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each answer's score change between two evaluations and count the outcomes."""
    changes = write_table(
        evaluation.compare_runs(spark, args.earlier, args.report), args.output
    )
    return changes.groupBy("arm", "outcome").count()


@_register_command("summarize", "reports", "output", "--folders")
def _summarize(spark: SparkSession, args: Namespace) -> dict:
    """Write the scores from multiple reports, along with a list of unreadable files."""
    if args.folders:
        scores = results.summarize_reports(
            reports.read_report_folders(spark, args.reports)
        )
    else:
        files = reports.read_report_files(spark, args.reports)
        scores = evaluation.summarize_report_files(files, f"{args.output}/unreadable")
    return {"scores": write_jsonl(scores, f"{args.output}/scores", replace=True)}


@_register_command("regressions", "reports", "output", "--folders")
def _regressions(spark: SparkSession, args: Namespace) -> dict:
    """Write the questions whose with-context answer scored lower than in the previous report."""
    if args.folders:
        results_df = reports.read_report_folders(spark, args.reports)
    else:
        files = reports.read_report_files(spark, args.reports)
        results_df = results.explode_results(results.parse_reports(files))
    return {
        "drops": write_jsonl(
            results.find_regressions(results_df), args.output, replace=True
        )
    }


@_register_command("score-hits", "hits", "relevant", "output", "-k")
def _score_hits(spark: SparkSession, args: Namespace) -> dict:
    """Write per-question recall, reciprocal rank and nDCG, and show their means."""
    hits = spark.read.parquet(args.hits)
    relevant = spark.read.parquet(args.relevant)
    return mean_measures(write_table(score_hits(hits, relevant, k=args.k), args.output))


@_register_command("query", "query", "tables", "output", "--encoder", *_CHAT_ARGS)
def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a named query and write its result. Model calls are checkpointed in OUTPUT.run."""
    query, options = batch_queries()[args.query], {}
    if "run_dir" in inspect.signature(query).parameters:
        options["run_dir"] = f"{args.output.rstrip('/')}.run"
    return {
        "rows": write_table(query(spark, args.tables, **options), args.output).count()
    }


@_register_command(
    "stream", "stream", "tables", "output", *_TRIGGER_ARGS, "--encoder", *_CHAT_ARGS
)
def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally update OUTPUT/table from new files, resuming from the last checkpoint."""
    run = StreamRun(args.output, args.interval, args.max_lateness)
    return {"rows": stream_queries()[args.stream](spark, args.tables, run).count()}


def _list_queries() -> None:
    """List all batch and streaming queries with their descriptions."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _get_declared_encoder_name(spark: SparkSession, args: Namespace) -> str | None:
    """Return the name of the encoder that ``--encoder`` declares for the input vectors, if any."""
    return get_configured_encoder(spark).name if args.encoder else None


def _load_papers(spark: SparkSession, args: Namespace) -> DataFrame | str:
    return spark.read.parquet(args.papers) if args.parquet else args.papers


def _load_questions(spark: SparkSession, args: Namespace) -> DataFrame | list[str]:
    if bool(args.question) == bool(args.questions):
        raise SystemExit("Give either --question or --questions")
    return args.question or spark.read.parquet(args.questions)


def _build_retriever(spark: SparkSession, args: Namespace) -> Retriever:
    collection = Collection.open(spark, args.collection)
    index = CellIndex.open(spark, args.index) if args.index else None
    return Retriever(
        collection, get_configured_encoder(spark), args.k, index, args.recall
    )
