"""Run the jobs, checks and analyses of a film lakehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from reelstrata import registry
from reelstrata.plans import (
    bronze,
    changes,
    gold,
    history,
    lineage,
    normalise,
    periods,
    refresh,
    silver,
    sync,
)
from reelstrata.plans.reports import REPORTS, run_report
from reelstrata.quality import audit, landing, values
from reelstrata.session import build_session
from reelstrata.sources.archive import restore_files
from reelstrata.sources.datasets import CREDITS, DATASETS, MERGED, TITLES
from reelstrata.sources.exports import SCHEMAS, read_export
from reelstrata.sources.landing import SPLIT_THRESHOLD_BYTES, LandedFiles
from reelstrata.sources.listing import list_files
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.lakehouse import Lakehouse, Namespaces
from reelstrata.storage.tables import MissingTableError
from reelstrata.streaming import jobs
from reelstrata.streaming.inbox import read_inbox

Arguments = argparse.Namespace

_LANDING_CHECKS = {
    "files": lambda spark, root: landing.build_csv_inventory(list_files(spark, root)),
    "names": lambda spark, root: landing.map_header_names(
        LandedFiles.find(spark, root).headers()
    ),
    "headers": lambda spark, root: landing.detect_header_drift(
        LandedFiles.find(spark, root).headers()
    ),
    "types": lambda spark, root: landing.infer_field_types(
        LandedFiles.find(spark, root).records()
    ),
    "records": lambda spark, root: landing.find_ragged_records(
        LandedFiles.find(spark, root).records()
    ),
}
_DATASETS = {dataset.name: dataset for dataset in DATASETS}


def _init(args: Arguments) -> None:
    """Create the bronze, silver and gold namespaces if they do not exist."""
    _open_lakehouse(args)


def _bronze(args: Arguments) -> DataFrame:
    """Overwrite the five bronze tables from a landing folder."""
    lake = _open_lakehouse(args)
    bronze.run_bronze(lake, _require_non_empty_landing(_landing_from_args(args)))
    return bronze.bronze_inventory(lake).orderBy("dataset", "fileYear")


def _silver(args: Arguments) -> DataFrame:
    """Overwrite the three silver tables from bronze."""
    lake = _open_lakehouse(args)
    silver.run_silver(lake, args.years)
    return silver.reconcile_silver_counts(lake, args.years)


def _gold(args: Arguments) -> DataFrame | None:
    """Overwrite the gold table from silver."""
    if args.differences:
        return changes.rebuild_gold_with_diff(_open_lakehouse(args)).read()
    gold.run_gold(_open_lakehouse(args))
    return None


def _refresh(args: Arguments) -> DataFrame:
    """Run bronze, silver, gold and the three reports."""
    lake = _open_lakehouse(args)
    refresh.refresh_from_landing(
        lake,
        _require_non_empty_landing(_landing_from_args(args)),
        args.years,
        args.run_id,
    )
    return refresh.count_table_rows(lake)


def _sync(args: Arguments) -> None:
    """Sync all layers and reports with added, replaced and deleted landing files."""
    lake = _open_lakehouse(args)
    sync.sync_landing(
        lake,
        _require_non_empty_landing(bronze.LandingConfig(args.landing)).root,
        args.years,
    )


def _lineage(args: Arguments) -> DataFrame:
    """Store the source file and record of each gold film, after a sync or a load with --keep-origin."""
    return lineage.write_lineage(_open_lakehouse(args), args.years).read()


def _periods(args: Arguments) -> None:
    """Store the history of gold as validity periods, built from the bronze titles and their full change log."""
    lake = _open_lakehouse(args)
    titles = silver.clean_titles(bronze.bronze_table(lake, TITLES).read())
    all_changes = _read_changes(lake, args.changes)
    periods.get_periods_table(lake).overwrite(
        periods.movie_periods(
            titles, all_changes, lake.ratings.read(), lake.credits.read()
        )
    )


def _as_of(args: Arguments) -> DataFrame:
    """Show gold, or one of its reports, at a point in time, using the stored validity periods."""
    movies = periods.read_movies_as_of(_open_lakehouse(args), args.moment)
    return run_report(movies, args.report) if args.report else movies


def _report(args: Arguments) -> DataFrame:
    """Run a report, check or analysis on the stored tables."""
    return registry.LAKE_REPORTS[args.name](_open_lakehouse(args))


def _sql(args: Arguments) -> DataFrame:
    """Run an SQL statement; each table's current rows are available under its unqualified name, such as movies."""
    lake = _open_lakehouse(args)
    for name, table in registry.list_stored_tables(lake).items():
        table.read().createOrReplaceTempView(name)
    return lake.spark.sql(args.statement)


def _audit(args: Arguments) -> DataFrame:
    """Validate gold, failing on any constraint violation, and report row counts per stage."""
    lake = _open_lakehouse(args)
    audit.validate_gold(lake, args.years)
    return audit.count_rows_by_stage(lake)


def _normalise(args: Arguments) -> None:
    """Overwrite the silver tables of measures, genres, countries, people and their roles."""
    lake = _open_lakehouse(args)
    normalise.write_rating_measures(lake, lake.ratings.read())
    normalise.write_bridge_tables(lake, lake.titles.read())
    normalise.write_person_tables(lake, lake.credits.read())


def _restore(args: Arguments) -> None:
    """Unpack the export of landed files into a landing folder."""
    restore_files(
        read_export(build_session(), args.exports, "landing_files"), args.landing
    )


def _check_landing(args: Arguments) -> DataFrame:
    """Inspect the files, header names, header drift, column types or ragged records of a landing folder."""
    return _LANDING_CHECKS[args.check](build_session(), args.landing)


def _quarantine_records(args: Arguments) -> DataFrame:
    """Quarantine landed records that have too few or too many fields."""
    lake = _open_lakehouse(args)
    return landing.quarantine_ragged_records(
        lake, LandedFiles.find(lake.spark, args.landing).records()
    ).read()


def _quarantine_values(args: Arguments) -> DataFrame:
    """Quarantine bronze rows with numbers or links that silver cannot parse, and count each invalid value."""
    lake = _open_lakehouse(args)
    datasets_to_validate = [
        dataset for dataset in DATASETS if dataset.table in values.COLUMN_VALIDATORS
    ]
    sources = {
        dataset.table: bronze.bronze_table(lake, dataset).read()
        for dataset in datasets_to_validate
    }
    return values.count_unparseable_values(
        values.quarantine_unparseable_rows(lake, sources).read()
    )


def _reload_years(args: Arguments) -> DataFrame:
    """Overwrite the silver ratings for the file years in a landing folder, and update gold if it exists."""
    lake = _open_lakehouse(args)
    source = _landing_from_args(args)
    files = source.find_files(lake.spark).of(MERGED)
    if not (file_years := files.file_years()):
        raise SystemExit(
            f"reelstrata: {args.landing} has no year with files that end in {MERGED.path_ending}"
        )
    reload = (
        changes.apply_ratings if lake.movies.exists() else silver.reload_rating_years
    )
    reload(lake, source.rows(files, MERGED), args.years, file_years)
    return silver.summarise_ratings_by_file_year(lake.ratings.read()).orderBy(
        "fileYear"
    )


def _apply_changes(args: Arguments) -> None:
    """Apply a batch of catalogue changes to the silver titles, their history and gold."""
    lake = _open_lakehouse(args)
    batch = _read_changes(lake, args.delivery)
    changes.apply_changes(lake, batch)
    history.update_history(lake, batch)


def _compact(args: Arguments) -> None:
    """Compact all applied changes into their base tables. Do not run while any job is active or awaiting a retry."""
    for table in registry.list_stored_tables(_open_lakehouse(args)).values():
        if isinstance(table, KeyedTable):
            table.compact()


def _follow_landing(args: Arguments) -> None:
    """Append a dataset's CSV files to bronze as they land."""
    jobs.follow_landing(
        _open_lakehouse(args), args.landing, _DATASETS[args.dataset], args.every
    ).awaitTermination()


def _follow_bronze(args: Arguments) -> None:
    """Clean the merged ratings that follow-landing loads into silver."""
    jobs.start_landed_ratings_stream(
        _open_lakehouse(args), args.every
    ).awaitTermination()


def _follow(args: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    lake = _open_lakehouse(args)
    export, start_stream = registry.STREAMS[args.job]
    start_stream(
        lake, read_inbox(lake.spark, args.inbox, export), args.every
    ).awaitTermination()


def _query(args: Arguments) -> DataFrame:
    """Run a query on a folder of Parquet exports, without accessing a lakehouse."""
    spark = build_session(settings={"spark.sql.catalogImplementation": "in-memory"})
    return registry.all_queries()[args.name](spark, args.exports)


def _queries(args: Arguments) -> None:
    """List the queries."""
    for name, query in registry.all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _open_lakehouse(args: Arguments) -> Lakehouse:
    return Lakehouse.open(
        build_session(), args.root, Namespaces(*args.namespaces), args.format
    )


def _read_changes(lake: Lakehouse, path: str) -> DataFrame:
    return changes.clean_changes(
        lake.spark.read.schema(SCHEMAS["title_changes"]).parquet(path)
    )


def _landing_from_args(args: Arguments) -> bronze.LandingConfig:
    return bronze.LandingConfig(
        args.landing, args.by_name, args.infer_types, args.split_above, args.keep_origin
    )


def _require_non_empty_landing(source: bronze.LandingConfig) -> bronze.LandingConfig:
    """Return `source`, or exit if a required dataset has no records, so a mistyped path cannot empty the tables."""
    files = source.find_files(build_session())
    missing = [
        dataset.path_ending
        for dataset in (MERGED, TITLES, CREDITS)
        if not files.has_records(dataset)
    ]
    if missing:
        raise SystemExit(
            f"reelstrata: {source.root} has no records in files that end in {', '.join(missing)}"
        )
    return source


def _parse_year_range(text: str) -> silver.YearRange:
    match text.split("-"):
        case [first, last] if (
            first.isdecimal() and last.isdecimal() and int(first) <= int(last) <= 9999
        ):
            return silver.YearRange(int(first), int(last))
    raise argparse.ArgumentTypeError(
        f"{text!r} is not a range of years such as 2010-2025"
    )


def _build_parser() -> argparse.ArgumentParser:
    lake, folder, load, exports, years, result, trigger = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("--root", required=True, help="the folder that holds the tables")
    lake.add_argument(
        "--namespaces",
        nargs=3,
        default=Namespaces(),
        metavar=("BRONZE", "SILVER", "GOLD"),
    )
    lake.add_argument(
        "--format", default="parquet", help="any format that Spark can write tables in"
    )
    folder.add_argument(
        "--landing", required=True, help="the folder that holds the providers' folders"
    )
    load.add_argument(
        "--by-name",
        action="store_true",
        help="fill columns by each file's header, not by position",
    )
    load.add_argument(
        "--infer-types",
        action="store_true",
        help="fit the column types to the values, in a second pass",
    )
    load.add_argument(
        "--split-above",
        type=int,
        default=SPLIT_THRESHOLD_BYTES,
        metavar="BYTES",
        help="share larger files out",
    )
    load.add_argument(
        "--keep-origin",
        action="store_true",
        help="store each record's file and number in bronze",
    )
    exports.add_argument(
        "--exports", required=True, help="the folder of Parquet exports"
    )
    years.add_argument(
        "--years",
        type=_parse_year_range,
        default=silver.RATING_YEARS,
        help="the file years whose ratings count",
    )
    result.add_argument("--where", help="an SQL condition on the result")
    result.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    result.add_argument("--rows", type=int, default=100, help="how many rows to show")
    trigger.add_argument(
        "--every", help="go on at this interval, such as '1 minute', once caught up"
    )

    parser = argparse.ArgumentParser(prog="reelstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", _init, lake)
    add_command("bronze", _bronze, lake, folder, load, result)
    add_command("silver", _silver, lake, years, result)
    add_command("gold", _gold, lake, result).add_argument(
        "--differences",
        action="store_true",
        help="also store and show how the films differ from the previous gold",
    )
    add_command("refresh", _refresh, lake, folder, load, years, result).add_argument(
        "--run-id",
        help="started again with the same id, a refresh skips the tables it had finished",
    )
    add_command("sync", _sync, lake, folder, years)
    add_command("lineage", _lineage, lake, years, result)
    add_command("periods", _periods, lake).add_argument(
        "changes", help="a Parquet file or folder of all changes"
    )
    as_of = add_command("as-of", _as_of, lake, result)
    as_of.add_argument(
        "moment", type=datetime.fromisoformat, help="in UTC, such as 2026-02-01T12:00"
    )
    as_of.add_argument("--report", choices=REPORTS)
    add_command("report", _report, lake, result).add_argument(
        "name", choices=registry.LAKE_REPORTS, metavar="NAME", help="one of %(choices)s"
    )
    add_command("sql", _sql, lake, result).add_argument("statement")
    add_command("audit", _audit, lake, years, result)
    add_command("normalise", _normalise, lake)
    add_command("restore", _restore, exports, folder)
    add_command("check-landing", _check_landing, folder, result).add_argument(
        "check", choices=_LANDING_CHECKS
    )
    add_command("quarantine-records", _quarantine_records, lake, folder, result)
    add_command("quarantine-values", _quarantine_values, lake, result)
    add_command("reload-years", _reload_years, lake, folder, load, years, result)
    add_command("apply-changes", _apply_changes, lake).add_argument(
        "delivery", help="a Parquet file or folder of changes"
    )
    add_command("compact", _compact, lake)
    add_command("follow-landing", _follow_landing, lake, folder, trigger).add_argument(
        "dataset", choices=_DATASETS
    )
    add_command("follow-bronze", _follow_bronze, lake, trigger)
    follow = add_command("follow", _follow, lake, trigger)
    follow.add_argument("job", choices=registry.STREAMS)
    follow.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    add_command("query", _query, exports, result).add_argument(
        "name",
        choices=registry.all_queries(),
        metavar="NAME",
        help="see the command 'queries'",
    )
    add_command("queries", _queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelstrata").setLevel(logging.INFO)
    try:
        df = args.run(args)
    except (audit.AuditError, MissingTableError) as error:
        raise SystemExit(f"reelstrata: {error}") from error
    if df is None:
        return
    if args.where:
        df = df.filter(args.where)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)
