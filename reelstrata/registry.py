"""Registry of the queries, reports, streaming jobs and tables that the CLI looks up by name."""

import importlib
import inspect
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reelstrata.analytics import estimates, films, people, ratings
from reelstrata.matching import by_id, by_title, identity
from reelstrata.models import labels, scores, segments
from reelstrata.plans import changes, gold, history, lineage, normalise, periods, sync
from reelstrata.plans.bronze import bronze_table
from reelstrata.plans.reports import REPORTS, report, build_report_steps
from reelstrata.plans.silver import clean_credits, clean_ratings
from reelstrata.quality import audit, catalog, landing, merged, values
from reelstrata.sources.datasets import (
    ADVANCED,
    CREDITS,
    DATASETS,
    MERGED,
    MOVIES,
    TITLES,
)
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.tables import Table
from reelstrata.streaming import jobs

Query = Callable[[SparkSession, str], DataFrame]
LakeReport = Callable[[Lakehouse], DataFrame]

_PACKAGES = ("plans", "quality", "matching", "analytics", "models", "streaming")


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module. Each takes a session and an export directory."""
    modules = (
        importlib.import_module(f"reelstrata.{package}.queries")
        for package in _PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


_INPUT_READERS: dict[str, LakeReport] = {
    "titles": lambda lake: lake.titles.read(),
    "credits": lambda lake: lake.credits.read(),
    "ratings": lambda lake: lake.ratings.read(),
    "movies": lambda lake: lake.movies.read(),
    "winners": lambda lake: gold.winning_rows(lake.titles.read(), lake.ratings.read()),
    "ratings of all years": lambda lake: clean_ratings(
        bronze_table(lake, MERGED).read(), years=None
    ),
    "credits with repeats": lambda lake: clean_credits(
        bronze_table(lake, CREDITS).read()
    ),
    "bronze titles": lambda lake: bronze_table(lake, TITLES).read(),
    "bronze merged": lambda lake: bronze_table(lake, MERGED).read(),
    "bronze movies": lambda lake: bronze_table(lake, MOVIES).read(),
    "bronze advanced": lambda lake: bronze_table(lake, ADVANCED).read(),
}


def _bind_inputs(transform: Callable[..., DataFrame], *input_names: str) -> LakeReport:
    readers = [_INPUT_READERS[name] for name in input_names]
    return lambda lake: transform(*(read(lake) for read in readers))


def _bronze_profile(lake: Lakehouse) -> DataFrame:
    profiles = (
        values.profile_string_columns(dataset.table, bronze_table(lake, dataset).read())
        for dataset in DATASETS
    )
    return reduce(DataFrame.union, profiles)


# Reports that can be computed from a lakehouse's stored tables, keyed by the name of the equivalent query.
LAKE_REPORTS: dict[str, LakeReport] = {
    "gold_movies": _INPUT_READERS["movies"],
    **{name: partial(report, name=name) for name in REPORTS},
    "film_director": _bind_inputs(gold.counted_directors, "credits"),
    "rating_candidates": _bind_inputs(gold.rating_choices, "titles", "ratings"),
    "title_history": history.title_versions,
    "column_profile": _bronze_profile,
    "conflicting_title_ids": _bind_inputs(catalog.conflicting_ids, "titles"),
    "credit_integrity_check": _bind_inputs(
        catalog.credit_problems, "titles", "credits"
    ),
    "merged_rebuild": _bind_inputs(
        merged.rebuild_merged, "bronze movies", "bronze advanced"
    ),
    "merged_reconciliation": _bind_inputs(
        merged.reconcile_merged, "bronze merged", "bronze movies", "bronze advanced"
    ),
    "rating_source_by_year": _bind_inputs(audit.score_sources_by_year, "winners"),
    "gold_dropped_ids": _bind_inputs(audit.dropped_ids, "titles", "winners"),
    "unmatched_movies": _bind_inputs(
        by_id.unrated_movies, "titles", "ratings of all years"
    ),
    "ratings_outside_catalog": _bind_inputs(
        by_id.uncatalogued_films, "titles", "ratings"
    ),
    "score_disagreement": _bind_inputs(by_id.score_gaps, "titles", "ratings"),
    "gold_gap_fill": _bind_inputs(by_id.fillable_gaps, "winners", "ratings"),
    "id_vs_title_match": _bind_inputs(by_title.match_outcomes, "titles", "ratings"),
    "title_year_id_recovery": _bind_inputs(by_title.recovered_ids, "titles", "ratings"),
    "fuzzy_title_match": _bind_inputs(by_title.proposed_ids, "titles", "ratings"),
    "film_identity_clusters": _bind_inputs(identity.identity_clusters, "titles"),
    "gold_facet_cube": _bind_inputs(films.facet_cube, "movies"),
    "genre_year_summary": _bind_inputs(
        partial(films.yearly_shares, kind="genre"), "movies"
    ),
    "country_year_summary": _bind_inputs(
        partial(films.yearly_shares, kind="country"), "movies"
    ),
    "top_movies_per_year": _bind_inputs(films.best_per_year, "movies"),
    "weighted_top_movies": _bind_inputs(films.best_by_weighted_score, "movies"),
    "top_directors_by_person": _bind_inputs(
        people.busiest_directors, "winners", "credits"
    ),
    "director_careers": _bind_inputs(films.careers, "movies"),
    "rating_drift": _bind_inputs(ratings.yearly_drift, "ratings"),
    "box_office_by_year": _bind_inputs(ratings.box_office, "ratings"),
    "budget_return_by_year": _bind_inputs(ratings.budget_returns, "ratings"),
    "codirector_credit_gap": _bind_inputs(
        people.lost_director_credits, "titles", "credits"
    ),
    "director_actor_pairs": _bind_inputs(people.regular_actors, "titles", "credits"),
    "frequent_costars": _bind_inputs(people.costars, "credits"),
    "person_influence_rank": _bind_inputs(people.influence, "credits"),
    "collaboration_distance": _bind_inputs(
        people.distances_from_busiest_director, "credits"
    ),
    "approx_people_per_year": _bind_inputs(
        estimates.people_per_year, "titles", "credits"
    ),
    "approx_vote_quantiles": _bind_inputs(estimates.vote_quantiles, "bronze merged"),
    "approx_frequent_directors": _bind_inputs(
        estimates.frequent_directors, "credits with repeats"
    ),
    "score_imputation": _bind_inputs(scores.impute_scores, "bronze titles"),
    "age_certification_prediction": _bind_inputs(
        labels.predict_certifications, "titles"
    ),
    "genre_from_description": _bind_inputs(labels.predict_genres, "titles"),
    "movie_segments": _bind_inputs(segments.segment_movies, "titles"),
}

# Streaming jobs that read a directory of Parquet files, each paired with the export that defines its input schema.
STREAMS = {
    "ratings": ("ratings_merged", jobs.follow_ratings),
    "directors": ("catalog_credits", jobs.follow_directors),
    "daily-changes": ("title_changes", jobs.follow_daily_changes),
    "movies-per-year": ("title_changes", jobs.follow_movies_per_year),
    "enriched-changes": ("title_changes", jobs.follow_enriched_changes),
}


def list_stored_tables(lake: Lakehouse) -> dict[str, Table | KeyedTable]:
    """Return the job output tables that currently exist, keyed by unqualified table name."""
    tables = [
        *(bronze_table(lake, dataset) for dataset in DATASETS),
        lake.ratings,
        lake.titles,
        lake.credits,
        lake.movies,
        *(step.table for step in build_report_steps(lake)),
        *normalise.get_normalised_tables(lake).values(),
        history.get_history_table(lake),
        changes.get_diff_table(lake),
        lineage.get_lineage_table(lake),
        periods.get_periods_table(lake),
        sync.get_manifest_table(lake),
        landing.get_ragged_records_table(lake),
        values.get_unparseable_rows_table(lake),
        *jobs.list_streaming_tables(lake),
    ]
    return {table.name.rpartition(".")[2]: table for table in tables if table.exists()}
