"""Streaming jobs. Each produces the same final table regardless of input batching, ordering or redelivery.

No watermark is used, because late data must never be dropped. State holds one small entry per distinct event rather
than a list per key, so a hot title or day is distributed across all partitions.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelstrata.operators.joins import anti_join, filter_not_null
from reelstrata.operators.ranking import first_per_key
from reelstrata.plans import gold, lookups
from reelstrata.plans.bronze import from_export
from reelstrata.plans.changes import (
    clean_changes,
    get_latest_changes,
    get_affected_films,
)
from reelstrata.plans.silver import clean_credits, clean_ratings
from reelstrata.sources.datasets import DATASETS, MERGED, Dataset
from reelstrata.sources.landing import SPLIT_THRESHOLD_BYTES, LandedFiles
from reelstrata.storage.keyed import DELETED_COLUMN, KeyedTable
from reelstrata.storage.lakehouse import CHANGE_ORDER, FILM_KEY, Lakehouse
from reelstrata.storage.scratch import (
    materialize,
    release_materialized,
    make_rolling_materializer,
)
from reelstrata.storage.tables import Table
from reelstrata.streaming.inbox import build_file_stream_reader, read_trigger_stream
from reelstrata.streaming.sinks import append_stream, for_each_batch, upsert_stream

LATENESS_THRESHOLD = "24 hours"
_ENRICHED_CHANGE_SCHEMA = "changeId bigint, id string, title string, movieLink string, imdbScore double, imdbVotes int, director string"


def get_landed_table(lake: Lakehouse, dataset: Dataset) -> Table:
    """Return the bronze table that `follow_landing` appends to, partitioned by `batch`."""
    return lake.table("bronze", f"{dataset.table}_live", partition_by=("batch",))


def follow_landing(
    lake: Lakehouse,
    landing_dir: str,
    dataset: Dataset,
    every: str | None = None,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> StreamingQuery:
    """Incrementally ingest a dataset's CSV files into bronze, tagging each record with its source `path`.

    Each micro-batch lists the directory as a full load does, and ingests the files missing from a table of loaded
    paths. Spark's file source would skip directories starting with `_` or `.`, and keep every seen path in memory.
    """
    bronze_table = get_landed_table(lake, dataset)
    file_log = lake.table(
        "bronze", f"{dataset.table}_live_files", partition_by=("batch",)
    )
    columns = [*dataset.columns, *(["fileYear"] if dataset.yearly else []), "path"]
    bronze_table.create_if_absent(
        StructType.fromDDL(f"{' string, '.join(columns)} string, batch int")
    )
    file_log.create_if_absent(StructType.fromDDL("path string, batch int"))

    def ingest_new_files(_: DataFrame, batch_id: int) -> None:
        landed = LandedFiles.find(lake.spark, landing_dir, split_above)
        loaded_files = file_log.read().filter(col("batch") < batch_id)
        new_files = materialize(
            anti_join(landed.of(dataset).listing, loaded_files, ["path"])
        )
        if not new_files.isEmpty() or str(batch_id) in bronze_table.partition_values():
            bronze_table.write_partition(
                batch_id,
                replace(landed, listing=new_files).read(dataset).select(columns),
            )
            file_log.write_partition(batch_id, new_files.select("path"))
        release_materialized(landed.listing, new_files)

    return for_each_batch(
        read_trigger_stream(lake.spark), bronze_table, ingest_new_files, every
    )


def get_ratings_table(lake: Lakehouse) -> Table:
    """Return the silver table that `follow_ratings` appends to."""
    return lake.table("silver", "ratings_live")


def follow_ratings(
    lake: Lakehouse, raw_ratings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean exported ratings and append them to silver, deduplicating across the entire stream."""
    return _append_new_ratings(lake, from_export(raw_ratings), every)


def start_landed_ratings_stream(
    lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Like `follow_ratings`, but read the merged ratings ingested by `follow_landing`. Run only one ratings stream."""
    bronze_table = get_landed_table(lake, MERGED)
    # Missing files are safe to ignore: a retried batch replaces its files, and the replacements contain its rows.
    reader = build_file_stream_reader(lake.spark).options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    df = reader.load(
        bronze_table.folder,
        bronze_table.file_format,
        bronze_table.read().drop("path", "batch").schema,
    )
    return _append_new_ratings(lake, df, every)


def _append_new_ratings(
    lake: Lakehouse, bronze_df: DataFrame, every: str | None
) -> StreamingQuery:
    # Only each row's SHA-256 is kept in state. Adding zero normalizes -0.0 to 0.0 so that both hash the same.
    ratings = clean_ratings(bronze_df).withColumn("imdbScore", col("imdbScore") + 0.0)
    ratings = ratings.withColumn("fingerprint", unhex(sha2(to_json(struct("*")), 256)))
    return append_stream(
        ratings.dropDuplicates(["fingerprint"]).drop("fingerprint"),
        get_ratings_table(lake),
        every,
    )


def get_directors_table(lake: Lakehouse) -> KeyedTable:
    """Return the table maintained by `follow_directors`."""
    return KeyedTable(lake.table("gold", "film_directors_live"), key=("id",))


def follow_directors(
    lake: Lakehouse, raw_credits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain each title's top-ranked director and distinct director count."""
    credits = gold.filter_credits_by_role(
        clean_credits(from_export(raw_credits)), "director"
    )
    distinct_directors = (
        filter_not_null(credits, "personId").select("id", "personId").dropDuplicates()
    )
    candidates = credits.select("id", gold.credit_sort_key().alias("bid"))
    top_candidate = F.min("bid")
    directors = (
        candidates.unionByName(distinct_directors, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            top_candidate["personId"].alias("personId"),
            top_candidate["name"].alias("director"),
            count("personId").alias("directorCount"),
        )
    )
    return upsert_stream(directors, get_directors_table(lake), every)


def get_daily_changes_table(lake: Lakehouse) -> KeyedTable:
    """Return the table maintained by `follow_daily_changes`."""
    return KeyedTable(lake.table("gold", "daily_changes_live"), key=("day",))


def follow_daily_changes(
    lake: Lakehouse, raw_changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count changes, deletes, distinct changed titles and late arrivals by event date."""
    changes = clean_changes(raw_changes).withColumn(
        "day", col("changedAt").cast("date")
    )
    is_late = col("receivedAt") > col("changedAt") + expr(
        f"INTERVAL {LATENESS_THRESHOLD}"
    )
    # Union change events with (day, title) pairs so that one deduplication gives distinct counts of both.
    events = changes.select(
        "day", "changeId", "deleted", is_late.alias("late")
    ).unionByName(changes.select("day", "id"), allowMissingColumns=True)
    daily_counts = (
        events.dropDuplicates()
        .groupBy("day")
        .agg(
            count("changeId").alias("changes"),
            count_if("deleted").alias("deletes"),
            count("id").alias("titles"),
            count_if("late").alias("lateChanges"),
        )
    )
    return upsert_stream(daily_counts, get_daily_changes_table(lake), every)


def get_movies_per_year_table(lake: Lakehouse) -> KeyedTable:
    """Return the report table maintained by `follow_movies_per_year`."""
    return KeyedTable(lake.table("gold", "movies_per_year_live"), key=("releaseYear",))


def get_title_names_table(lake: Lakehouse) -> KeyedTable:
    """Return the state table of `follow_movies_per_year`, which holds the latest type, title and year per ID."""
    return KeyedTable(
        lake.table("silver", "title_names_live"), key=("id",), sequence_by=CHANGE_ORDER
    )


def follow_movies_per_year(
    lake: Lakehouse, raw_changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the film count per release year, bootstrapping from the silver titles table.

    Each micro-batch adjusts the yearly counts by the affected films that were added or removed. It starts from the
    state before its own revision, so retries are idempotent.
    """
    title_names = get_title_names_table(lake)
    report = get_movies_per_year_table(lake)
    name_columns = ["id", "type", *FILM_KEY]
    stage_changes = make_rolling_materializer(lake.spark)
    stage_films = make_rolling_materializer(lake.spark)

    def to_deltas(films: DataFrame, delta: int) -> DataFrame:
        return films.select("releaseYear", lit(delta).alias("Movies"))

    def sum_by_year(counts: DataFrame) -> DataFrame:
        return counts.groupBy("releaseYear").agg(F.sum("Movies").alias("Movies"))

    def update_counts(changes: DataFrame, batch_id: int) -> None:
        latest_changes = stage_changes(get_latest_changes(changes))
        title_names.upsert(latest_changes, revision=batch_id)
        affected = stage_films(
            get_affected_films(title_names, latest_changes, before=batch_id)
        )
        film_lookup = lookups.movies_by_film(title_names)
        old, new = (
            gold.get_film_keys(film_lookup.rows_for(affected, before=rev))
            for rev in (batch_id, batch_id + 1)
        )
        counts = sum_by_year(
            report.read(before=batch_id)
            .union(to_deltas(old, -1))
            .union(to_deltas(new, 1))
        )
        report.upsert(
            counts.withColumn(DELETED_COLUMN, col("Movies") == 0), revision=batch_id
        )

    if not report.exists():
        title_names.overwrite(lake.titles.read().select(*name_columns))
        report.overwrite(
            sum_by_year(to_deltas(gold.get_film_keys(title_names.read()), 1))
        )
    changes = clean_changes(raw_changes).select(
        *name_columns, *CHANGE_ORDER, DELETED_COLUMN
    )
    return for_each_batch(changes, report.base, update_counts, every)


def get_enriched_changes_table(lake: Lakehouse) -> Table:
    """Return the table that `follow_enriched_changes` appends to, partitioned by `batch`."""
    return lake.table("gold", "enriched_changes_live", partition_by=("batch",))


def follow_enriched_changes(
    lake: Lakehouse, raw_changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich each new or updated movie with its preferred rating and director from the silver tables."""
    table = get_enriched_changes_table(lake)
    table.create_if_absent(StructType.fromDDL(f"{_ENRICHED_CHANGE_SCHEMA}, batch int"))
    stage_changes = make_rolling_materializer(lake.spark)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing also moves the joins out of the streaming session, which has no AQE to handle skewed keys.
        changes = stage_changes(batch_df)
        ratings, credits = lookups.lookup_ratings_and_directors(lake, changes)
        best_matches = first_per_key(
            gold.join_candidate_ratings(changes, ratings),
            ["changeId"],
            gold.rating_match_order(),
        )
        table.write_partition(
            batch_id,
            gold.with_director(best_matches, credits).to(
                StructType.fromDDL(_ENRICHED_CHANGE_SCHEMA)
            ),
        )

    movies = gold.filter_movies(clean_changes(raw_changes)).filter(~col(DELETED_COLUMN))
    return for_each_batch(
        movies.dropDuplicates(["changeId"]), table, enrich_batch, every
    )


def list_streaming_tables(lake: Lakehouse) -> list[Table | KeyedTable]:
    """List the tables written by the streaming jobs."""
    return [
        *(get_landed_table(lake, dataset) for dataset in DATASETS),
        get_ratings_table(lake),
        get_directors_table(lake),
        get_daily_changes_table(lake),
        get_movies_per_year_table(lake),
        get_title_names_table(lake),
        get_enriched_changes_table(lake),
    ]
