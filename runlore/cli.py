"""The command line: each command runs one job on a workspace, or one ready-made query."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlore import queries, schemas
from runlore.errors import RunloreError
from runlore.frames import create_local_dataframe
from runlore.operators import retrieval
from runlore.operators.answering import answer_requests
from runlore.operators.chunking import Chunking
from runlore.operators.embedding import WORD_COUNTS, Embedder
from runlore.operators.onnx_model import load_onnx_embedder
from runlore.operators.playbook import answer_by_rules
from runlore.operators.readonly_sql import ReadOnlySql
from runlore.operators.word_pieces import build_word_piece_embedder
from runlore.plans import ingest, knowledge_base
from runlore.plans.workspace import Workspace
from runlore.session import build_session
from runlore.sources.documents import Export
from runlore.sources.tables import open_table, read_table, stream_table
from runlore.streaming import monitors
from runlore.streaming import tables as streams

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]
STREAMS = ("runs", "chunks", "index", "job-stats", "alerts", "hourly-requests")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("runlore").setLevel(logging.INFO)
    try:
        args.run(args)
    except RunloreError as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Query]:
    """The public functions of the modules in ``runlore.queries``, by name."""
    found = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [
        import_module(info.name) for info in found if not info.name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _setup(args: argparse.Namespace) -> None:
    """Create the schema, document folder and chunk table if they are absent."""
    knowledge_base.set_up_workspace(_open_workspace(args))


def _load_jobs(args: argparse.Namespace) -> None:
    """Replace the job table."""
    workspace = _open_workspace(args)
    ingest.load_jobs(workspace, open_table(workspace.spark, args.source, schemas.JOBS))


def _import_runs(args: argparse.Namespace) -> None:
    """Replace the run table by an existing, typed history."""
    workspace = _open_workspace(args)
    ingest.import_runs(
        workspace, open_table(workspace.spark, args.source, schemas.JOB_RUNS)
    )


def _load_runs(args: argparse.Namespace) -> None:
    """Replace the run table from raw records, and quarantine the invalid ones."""
    workspace = _open_workspace(args)
    records = open_table(workspace.spark, args.source, schemas.RUN_RECORDS)
    ingest.load_runs(workspace, records, workspace.jobs.read())
    ingest.quarantine_records(workspace, records, workspace.jobs.read())


def _merge_runs(args: argparse.Namespace) -> None:
    """Merge new and corrected raw records into the run history."""
    workspace = _open_workspace(args)
    records = open_table(workspace.spark, args.source, schemas.RUN_RECORDS)
    ingest.get_or_create_history(workspace).merge(records, workspace.jobs.read())


def _publish(args: argparse.Namespace) -> None:
    """Write one report per job; ends with an error that lists those that failed."""
    workspace = _open_workspace(args)
    jobs = workspace.jobs.read()
    runs = ingest.read_current_runs(workspace)
    export = knowledge_base.publish_reports(workspace, jobs, runs, args.as_of)
    knowledge_base.save_file_listing(workspace)
    _report_failures(export)


def _report_failures(export: Export) -> None:
    for name, error in export.failures().toLocalIterator() if export.failed else ():
        log.error("%r was not written: %s", name, error)
    export.raise_on_failure()


def _index(args: argparse.Namespace) -> None:
    """Chunk the document folder and bring the vector index up to date."""
    knowledge_base.index_folder(_open_workspace(args))


def _refresh(args: argparse.Namespace) -> None:
    """Publish and index in one go; reports that fail do not hold up the others."""
    workspace = _open_workspace(args)
    jobs = workspace.jobs.read()
    runs = ingest.read_current_runs(workspace)
    _report_failures(knowledge_base.refresh(workspace, jobs, runs, args.as_of))


def _sync(args: argparse.Namespace) -> None:
    """Merge the chunk table's own change feed, or a given one, into the vector index."""
    workspace = _open_workspace(args)
    if args.source:
        feed = open_table(workspace.spark, args.source, schemas.CHUNK_FEED)
        workspace.index.build_if_absent(workspace.chunks.read())
    else:
        feed = workspace.chunks.feed(args.since)
    workspace.index.sync_from_feed(feed)


def _search(args: argparse.Namespace) -> None:
    """Print the passages of the knowledge base that best match a text."""
    workspace = _open_workspace(args)
    columns = "search_id bigint, query_text string, num_results int"
    search = create_local_dataframe(
        workspace.spark, [(1, args.text, args.hits)], columns
    )
    cells = workspace.index.searchable()
    index = cells.entries if args.exact else cells
    print(
        retrieval.search_contexts(index, search, "search_id", workspace.embedder)
        .first()
        .context
    )


def _sql(args: argparse.Namespace) -> None:
    """Run one SELECT over jobs and job_runs, and print up to 50 rows."""
    workspace = _open_workspace(args)
    result = ReadOnlySql(workspace.spark, partial(_job_tables, workspace)).run(
        args.statement
    )
    if result.outcome != "ok":
        raise RunloreError(result.reply)
    print(result.reply)


def _ask(args: argparse.Namespace) -> None:
    """Answer one question from the knowledge base and the job tables."""
    workspace = _open_workspace(args)
    jobs = workspace.jobs.read()
    runs = ingest.read_current_runs(workspace)
    columns = "request_id bigint, messages array<struct<role: string, content: string>>"
    request = create_local_dataframe(
        workspace.spark, [(1, [("user", args.question)])], columns
    )
    assistant = partial(answer_by_rules, jobs=jobs, runs=runs, as_of=args.as_of)
    answered = answer_requests(
        request, workspace.index.searchable(), assistant, workspace.embedder
    )
    print(answered.first().answer)


def _job_tables(workspace: Workspace, session: SparkSession) -> dict[str, DataFrame]:
    own = workspace.seen_from(session)
    return {"jobs": own.jobs.read(), "job_runs": ingest.read_current_runs(own)}


def _follow(args: argparse.Namespace) -> None:
    """Keep one stored table current from a stream."""
    _start_stream(
        _open_workspace(args), args.table, args.data, args.every
    ).awaitTermination()


def _start_stream(
    workspace: Workspace, table: str, data: str, every: str | None
) -> StreamingQuery:
    spark = workspace.spark
    path = workspace.path(f"live/{table}")
    match table:
        case "runs":
            records = stream_table(spark, data, "run_records")
            jobs = workspace.jobs.read()
            return streams.start_run_records_stream(
                ingest.get_or_create_history(workspace), records, jobs, every
            )
        case "chunks":
            chunks = knowledge_base.PageChunks(spark, path, workspace.chunking)
            chunks.start_from(read_table(spark, data, "kb_files"))
            edits = stream_table(spark, data, "kb_file_edits")
            return streams.start_file_edits_stream(
                chunks, edits, workspace.index, every
            )
        case "index":
            workspace.index.build_if_absent(workspace.chunks.read())
            feed = stream_table(spark, data, "chunk_feed")
            return streams.start_chunk_feed_stream(workspace.index, feed, every)
        case "job-stats":
            runs = stream_table(spark, data, "job_runs")
            return monitors.StreamingJobStats(spark, path).follow(runs, every)
        case "alerts":
            runs = stream_table(spark, data, "job_runs")
            jobs = workspace.jobs.read()
            return monitors.FailureAlerts(spark, path).follow(runs, jobs, every)
        case _:
            requests = stream_table(spark, data, "request_log")
            return monitors.StreamingHourlyRequests(spark, path).follow(requests, every)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query; show its first rows, or store all of them."""
    result = discover_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _open_workspace(args: argparse.Namespace) -> Workspace:
    try:
        chunking = Chunking(args.chunk_size, args.chunk_overlap)
    except ValueError as error:
        raise RunloreError(str(error)) from error
    spark = build_session()
    workspace = Workspace(
        spark,
        args.root,
        schema=args.schema,
        jobs_table=args.jobs_table,
        runs_table=args.runs_table,
        chunk_table=args.chunk_table,
        document_folder=args.documents,
        chunking=chunking,
        embedder=_create_embedder(spark, args),
    )
    workspace.attach()
    return workspace


def _create_embedder(spark: SparkSession, args: argparse.Namespace) -> Embedder:
    if args.word_pieces:
        pieces = open_table(
            spark, args.word_pieces, schemas.TABLE_SCHEMAS["text_model"]
        )
        return build_word_piece_embedder(pieces)
    return load_onnx_embedder(spark, args.model) if args.model else WORD_COUNTS


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_workspace_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    option = parser.add_argument_group("workspace").add_argument
    option("--root", required=True, help="shared folder that holds the workspace")
    option("--schema", default=Workspace.schema, help="catalog schema (%(default)s)")
    option("--jobs-table", default=Workspace.jobs_table, help="(%(default)s)")
    option("--runs-table", default=Workspace.runs_table, help="(%(default)s)")
    option("--chunk-table", default=Workspace.chunk_table, help="(%(default)s)")
    option("--documents", help="folder of Markdown pages (<root>/documents)")
    option("--chunk-size", type=int, default=Chunking.size, help="(%(default)s)")
    option("--chunk-overlap", type=int, default=Chunking.overlap, help="(%(default)s)")
    option(
        "--model", help="folder with model.onnx and tokenizer.json (hashed word counts)"
    )
    option(
        "--word-pieces",
        help="table of word pieces and their vectors, in place of --model",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "runlore", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, workspace: bool = True
    ) -> Callable[..., argparse.Action]:
        name = run.__name__.lstrip("_").replace("_", "-")
        parents = [_build_workspace_parser()] if workspace else []
        own = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        own.set_defaults(run=run)
        return own.add_argument

    for run in (_setup, _index):
        command(run)
    for run in (_load_jobs, _import_runs, _load_runs, _merge_runs):
        command(run)("source", help="Parquet path (with a slash) or catalog table")
    as_of = {
        "type": _utc_time,
        "default": datetime.now(UTC),
        "help": "the present time (now)",
    }
    for run in (_publish, _refresh):
        command(run)("--as-of", **as_of)
    command(_sql)("statement")

    option = command(_sync)
    option(
        "source",
        nargs="?",
        help="Parquet path or catalog table (the chunk table's own feed)",
    )
    option(
        "--since",
        type=int,
        default=1,
        help="first version of the own feed (%(default)s)",
    )

    option = command(_search)
    option("text")
    option(
        "--exact",
        action="store_true",
        help="compare with all chunks, not the nearest cells",
    )
    option("--hits", type=int, choices=range(1, retrieval.MAX_HITS + 1))

    option = command(_ask)
    option("question")
    option("--as-of", **as_of)

    option = command(_follow)
    option("table", choices=STREAMS)
    option("--data", required=True, help="folder of <table>.parquet inputs")
    option("--every", help="such as '1 minute'; by default, stop once caught up")

    command(_list, workspace=False)
    option = command(_query, workspace=False)
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the list command",
    )
    option("--data", required=True, help="folder of <table>.parquet inputs")
    option("--output", help="new folder for the result as Parquet")
    option("--rows", type=int, default=20, help="rows to show (%(default)s)")
    return parser
