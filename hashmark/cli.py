"""Player-tracking analytics on Spark. Every location can be any path that Spark can reach."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from hashmark.conventions import TRAJECTORY
from hashmark.jobs import features, loading, scoring, study, updates
from hashmark.plans import views
from hashmark.plans.models import GEOMETRY_MODELS
from hashmark.queries import audits, models, passing, receivers, rushing, tracking
from hashmark.queries import loading as loading_queries
from hashmark.session import build_session
from hashmark.sources.catalog import Database
from hashmark.sources.delivery import ArchivedDelivery, Delivery, FileDelivery
from hashmark.sources.incremental import AppendTable, KeyedTable, PlayArchive
from hashmark.sources.specs import read_specs
from hashmark.sources.tables import RawTables
from hashmark.streaming import aggregates, derived, ingest

MAX_DISPLAY_ROWS = 40

OPTIONS = {
    "--input": {
        "required": True,
        "help": "base location of the CSV files; without --manifest, an archived delivery",
    },
    "--manifest": {
        "help": "CSV or Parquet table (file_name, table_name) of the files to load; needs --specs"
    },
    "--specs": {"help": "CSV or Parquet table of the declared columns"},
    "--tables": {
        "required": True,
        "help": "folder of raw <table>.parquet, or catalog:<database>",
    },
    "--database": {
        "default": "hashmark",
        "help": "the database to write to (default: %(default)s)",
    },
    "--output": {
        "help": "where that database keeps its tables (default: the session's warehouse)"
    },
    "--tracking-buckets": {
        "type": int,
        "default": 0,
        "help": "store tracking in this many buckets by play",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "keep every delivered column, type it by its values, profile it",
    },
    "--save-as": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--model-path": {"required": True, "help": "folder of the saved model"},
    "--table": {"required": True, "help": "folder of one incrementally updated table"},
    "--store": {"required": True, "help": "folder of the incrementally updated tables"},
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or a new one."""
    options = _build_parser().parse_args(arguments)
    with nullcontext(spark) if spark else build_session() as session:
        result = options.run(session, options)
        if result is not None and getattr(options, "save_as", None):
            result.write.parquet(options.save_as)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of `hashmark.queries`, by name."""
    return {
        name: function
        for module in (
            audits,
            loading_queries,
            models,
            passing,
            receivers,
            rushing,
            tracking,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_tables(spark: SparkSession, options: Namespace) -> None:
    """Create each missing raw table empty from its declared schema."""
    specs = read_specs(_read_listing(spark, options.specs, "--specs"))
    created = loading.create_tables(
        _get_database(spark, options), specs, options.tracking_buckets
    )
    print("Created:", ", ".join(created) or "nothing")


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the five raw tables with a delivery, and report the rows with null required fields."""
    delivery = _get_delivery(spark, options)
    database = _get_database(spark, options)
    if options.infer_types:
        loading.create_tables(database, delivery.specs, options.tracking_buckets)
        return loading.load_inferred(delivery, database)
    return loading.build_load_report(
        delivery, loading.load_all(delivery, database, options.tracking_buckets)
    )


def _features(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a delivery, write the six feature tables, and report the rows set aside for null keys."""
    return features.files_to_features(
        _get_delivery(spark, options),
        _get_database(spark, options),
        options.tracking_buckets,
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer SQL over the raw tables and the views passes_enhanced and runs_enhanced."""
    return views.run_sql(_read_tables(spark, options), options.statement)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    return get_named_queries()[options.name](spark, options.folder)


def _study(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the receiver study: geometry, the numbers behind its charts, and five evaluated classifiers."""
    return study.run_study(_read_tables(spark, options), _get_database(spark, options))


def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit a completion classifier on all plays and save it to a new folder."""
    if not scoring.train_model(
        _read_tables(spark, options), options.model_path, options.model
    ):
        raise SystemExit(
            "No model was saved: training needs both completed and incomplete passes."
        )


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a saved classifier's chance of completion for every pass."""
    return scoring.score_plays(
        _read_tables(spark, options), options.model_path, _get_database(spark, options)
    )


def _fill_store(spark: SparkSession, options: Namespace) -> None:
    """Start a store of raw tables and completion features that deliveries can then be merged into."""
    updates.PlayStore(spark, options.store).fill(_read_tables(spark, options))


def _update_store(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a delivery into a store, recomputing only the affected plays, and report the rows set aside."""
    loaded = loading.unpack(_get_delivery(spark, options), all_columns=True)
    updates.PlayStore(spark, options.store).apply(loading.drop_null_keys(loaded))
    return loading.build_null_key_report(loaded)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Fold the changes of an upserted table into a new snapshot, and list the folders that are then superseded."""
    print(*KeyedTable(spark, options.table).compact(), sep="\n")


def _stream_files(spark: SparkSession, options: Namespace) -> None:
    """Append the tracking CSV files that land below a location to a table, each exactly once."""
    manifest = _read_listing(spark, options.manifest, "--manifest")
    spec = read_specs(_read_listing(spark, options.specs, "--specs"))["tracking"]
    table = AppendTable(spark, options.table)
    stream = ingest.ingest_csv_files(
        options.landing, manifest, spec, table, options.files_per_batch, options.every
    )
    stream.awaitTermination()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the Parquet files of readings that land below a location."""
    readings = ingest.tracking_stream(spark, options.landing, options.files_per_batch)
    path = options.table
    if options.job == "distinct-readings":
        stream = ingest.deduplicate_readings(
            readings, PlayArchive(spark, path), options.every
        )
    elif options.job == "kinematics":
        stream = derived.maintain_kinematics(
            readings, KeyedTable(spark, path, TRAJECTORY), options.every
        )
    elif options.job == "event-snapshots":
        table = KeyedTable(spark, path, aggregates.SNAPSHOT_KEYS)
        stream = aggregates.maintain_event_snapshots(readings, table, options.every)
    elif options.job == "player-load":
        table = KeyedTable(spark, path, aggregates.PLAYER_LOAD_KEYS)
        stream = aggregates.maintain_player_load(readings, table, options.every)
    else:
        table = updates.completion_table(spark, path)
        stream = derived.maintain_expected_completion(
            readings, _read_tables(spark, options), table, options.every
        )
    stream.awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hashmark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *options: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(option, **OPTIONS[option])
        return added

    delivery = ("--input", "--manifest", "--specs")
    target = ("--database", "--output")
    command(_create_tables, "--specs", *target, "--tracking-buckets")
    command(_load, *delivery, *target, "--tracking-buckets", "--infer-types")
    command(_features, *delivery, *target, "--tracking-buckets")
    command(_sql, "--tables", "--save-as").add_argument("statement")
    query = command(_query, "--save-as")
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument("folder")
    command(_study, "--tables", *target)
    command(_train, "--tables", "--model-path").add_argument(
        "--model", choices=GEOMETRY_MODELS, default="logistic"
    )
    command(_score, "--tables", "--model-path", *target)
    command(_fill_store, "--tables", "--store")
    command(_update_store, *delivery, "--store")
    command(_compact, "--table")

    stream = command(_stream, "--table")
    jobs = [
        "distinct-readings",
        "kinematics",
        "event-snapshots",
        "player-load",
        "expected-completion",
    ]
    stream.add_argument("job", choices=jobs)
    stream.add_argument(
        "--tables", help="the other raw tables, which only expected-completion needs"
    )
    for streaming in (
        stream,
        command(_stream_files, "--table", "--manifest", "--specs"),
    ):
        streaming.add_argument("--landing", required=True, help="the folder to watch")
        streaming.add_argument(
            "--files-per-batch", type=int, default=ingest.FILES_PER_BATCH
        )
        streaming.add_argument(
            "--every", help='such as "5 minutes"; without it, stop once caught up'
        )
    return parser


def _get_database(spark: SparkSession, options: Namespace) -> Database:
    return Database(spark, options.database, options.output)


def _get_delivery(spark: SparkSession, options: Namespace) -> Delivery:
    if not options.manifest:
        return ArchivedDelivery.in_folder(spark, options.input)
    specs = read_specs(_read_listing(spark, options.specs, "--specs"))
    return FileDelivery(
        options.input, _read_listing(spark, options.manifest, "--manifest"), specs
    )


def _read_tables(spark: SparkSession, options: Namespace) -> RawTables:
    if not options.tables:
        raise SystemExit("This needs --tables.")
    scheme, _, database = options.tables.partition(":")
    if scheme == "catalog":
        return loading.drop_null_keys(RawTables.in_database(spark, database))
    return loading.drop_null_keys(
        RawTables.in_folder(spark, options.tables, all_columns=True)
    )


def _read_listing(spark: SparkSession, path: str | None, option: str) -> DataFrame:
    if not path:
        raise SystemExit(f"This needs {option}.")
    return (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
