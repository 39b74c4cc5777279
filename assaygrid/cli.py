"""Command-line interface. Each command runs one job and prints its report as JSON."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaygrid.catalog import COOKING_METHODS, GLYCATION_CATALOG, SUMMARY_FIELDS
from assaygrid.operators.embedding import EmbeddingModel
from assaygrid.plans.corrections.table import MergeOnReadTable
from assaygrid.plans.documents.editions import merge_editions
from assaygrid.plans.documents.ingestion import ingest_with_checkpoints
from assaygrid.plans.documents.intake import IntakeConfig
from assaygrid.plans.documents.publishing import (
    publish,
    publish_distinct,
    publish_separately,
)
from assaygrid.plans.embeddings.cache import EmbeddingCache, fill_cache_from_service
from assaygrid.plans.releases.records import import_records
from assaygrid.queries import get_all_queries
from assaygrid.reporting import DataQualityError
from assaygrid.session import build_session
from assaygrid.sources.hosted import HostedEncoder
from assaygrid.sources.json_records import read_exports
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import SCHEMAS
from assaygrid.sources.word import read_documents
from assaygrid.streaming.documents import publish_arriving_documents
from assaygrid.streaming.measurements import (
    maintain_monthly_summary,
    maintain_summary,
    maintain_top_items,
)
from assaygrid.streaming.runner import read_parquet_stream
from assaygrid.workspace import spread

Command = Callable[[SparkSession, argparse.Namespace], dict]

# Streaming jobs whose only input is their stream, as (source table, job function) pairs.
_STREAMING_JOBS = {
    "documents": (
        "study_files",
        partial(publish_arriving_documents, vocabulary=COOKING_METHODS),
    ),
    "summary": ("measurements", partial(maintain_summary, vocabulary=COOKING_METHODS)),
    "months": (
        "measurements",
        partial(maintain_monthly_summary, vocabulary=COOKING_METHODS),
    ),
    "top-items": ("measurements", maintain_top_items),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = build_session(f"assaygrid {options.command}")
    try:
        report = options.run(spark, options)
    except DataQualityError as exc:
        raise SystemExit(str(exc)) from exc
    output = VersionedOutput(spark, options.output)
    paths = {name: output.paths(name) for name in output.tables}
    print(json.dumps({"report": report, "tables": paths}, indent=2))


def _publish(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Publish the item table and cooking-method summary from Word studies."""
    pooled_job = publish_distinct if options.distinct else publish
    job = publish_separately if options.separately else pooled_job
    return job(
        _read_documents(spark, options),
        options.output,
        options.methods,
        _build_ingest_config(options),
    ).report


def _ingest(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Incrementally load new Word studies into a typed table."""
    documents_df = _read_documents(spark, options)
    config = _build_ingest_config(options)
    return ingest_with_checkpoints(
        documents_df, options.output, config, options.instalments
    ).report


def _revise(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Merge a batch of Word studies into the table of current editions."""
    return merge_editions(
        _read_documents(spark, options), options.output, _build_ingest_config(options)
    ).report


def _correct(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Merge corrections into a stored copy of the measurements."""
    table = MergeOnReadTable(
        _read_parquet(spark, options.measurements, "measurements"), options.output
    )
    report = table.merge(_read_parquet(spark, options.changes, "measurement_changes"))
    if options.compact:
        table.compact()
    return report


def _import_json(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Read a folder of published JSON files into one typed table."""
    fields = SUMMARY_FIELDS if options.summaries else GLYCATION_CATALOG.item_fields
    files_df = read_exports(spark, options.folder)
    return import_records(files_df, options.output, fields, options.strict).report


def _embed(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Populate an embedding cache for all item names using a hosted model."""
    initial_entries_df = options.start_from and _read_parquet(
        spark, options.start_from, "embedding_cache"
    )
    return fill_cache_from_service(
        _read_parquet(spark, options.measurements, "measurements"),
        EmbeddingCache(spark, options.output, initial_entries_df),
        EmbeddingModel(options.model, options.dimensions),
        HostedEncoder(options.url, options.model, options.token_variable),
        options.connections,
    ).report


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Incrementally update a summary or the top items as Parquet files arrive in a folder."""
    table, job = _STREAMING_JOBS[options.job]
    stream_df = read_parquet_stream(
        spark, options.inbox, table, options.files_per_batch
    )
    job(
        stream_df, output_folder=options.output, interval=options.interval
    ).awaitTermination()
    return VersionedOutput(spark, options.output).report


def _query(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run one of the listed queries over a folder of input tables and write the result."""
    with VersionedOutput(spark, options.output).new_version() as version:
        version.replace(
            options.name, get_all_queries()[options.name](spark, options.tables)
        )
    return version.report


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _read_documents(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.folder:
        return read_documents(spark, options.folder)
    return spread(_read_parquet(spark, options.table, "study_files"), "file_id")


def _build_ingest_config(options: argparse.Namespace) -> IntakeConfig:
    return IntakeConfig(table_index=options.table_index, strict=options.strict)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("assaygrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show every query and what it returns.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("--output", required=True, help="the job's output folder")
        command.set_defaults(run=handler)
        return command

    command = _add_document_options(add_command("publish", _publish))
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--separately", action="store_true", help="score each study on its own"
    )
    mode_group.add_argument(
        "--distinct", action="store_true", help="leave out old editions and copies"
    )
    command.add_argument(
        "--methods", nargs="+", default=COOKING_METHODS, help="the vocabulary"
    )

    command = _add_document_options(add_command("ingest", _ingest))
    command.add_argument(
        "--instalments", type=int, default=1, help="how often to save progress"
    )

    _add_document_options(add_command("revise", _revise))

    command = add_command("correct", _correct)
    command.add_argument(
        "--measurements", required=True, help="the rows for a new output folder"
    )
    command.add_argument("--changes", required=True, help="a Parquet table of changes")
    command.add_argument(
        "--compact", action="store_true", help="rewrite the table without patches"
    )

    command = add_command("collect", _import_json)
    command.add_argument("--folder", required=True, help="a folder of .json files")
    command.add_argument(
        "--summaries", action="store_true", help="the files are summaries"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on an unreadable file"
    )

    command = add_command("embed", _embed)
    command.add_argument(
        "--measurements", required=True, help="a Parquet table of measurements"
    )
    command.add_argument(
        "--start-from", help="cache entries to copy into a new output folder"
    )
    command.add_argument(
        "--url", required=True, help="the address of the embedding service"
    )
    command.add_argument("--model", required=True)
    command.add_argument("--dimensions", type=int, required=True)
    command.add_argument(
        "--token-variable", help="the executors' variable that holds the token"
    )
    command.add_argument(
        "--connections", type=int, default=8, help="requests at the same time"
    )

    command = add_command("follow", _run_stream)
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    command.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    command.add_argument("--files-per-batch", type=int)

    command = add_command("query", _query)
    command.add_argument("name", choices=sorted(get_all_queries()), metavar="NAME")
    command.add_argument("--tables", required=True, help="the folder of input tables")
    return parser


def _add_document_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="a folder of .docx files")
    source_group.add_argument("--table", help="a Parquet table of documents")
    command.add_argument(
        "--table-index", type=int, default=0, help="which table of each document"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on a faulty document"
    )
    return command
