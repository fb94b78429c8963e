"""Query entry points that run the analyses on the exports in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.analytics import estimates, films, people, ratings
from reelstrata.plans.snapshot import Snapshot
from reelstrata.sources.datasets import MERGED


def gold_facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold film count and mean score for every combination of the year, certification and score filters."""
    return films.facet_cube(Snapshot(spark, data_dir).winners())


def genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise film count, share and mean score by genre and release year."""
    return films.yearly_shares(Snapshot(spark, data_dir).winners(), "genre")


def country_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise film count, share and mean score by production country and release year."""
    return films.yearly_shares(Snapshot(spark, data_dir).winners(), "country")


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten top-rated gold films per release year."""
    return films.best_per_year(Snapshot(spark, data_dir).movies())


def weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten gold films per release year by vote-weighted score."""
    return films.best_by_weighted_score(Snapshot(spark, data_dir).winners())


def top_directors_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten directors with the most gold films, grouped by person id rather than name."""
    snapshot = Snapshot(spark, data_dir)
    return people.busiest_directors(snapshot.winners(), snapshot.credits())


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise film count, active years and scores for each director in gold."""
    return films.careers(Snapshot(spark, data_dir).movies())


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in each film's score and votes across the file years it appears in."""
    return ratings.yearly_drift(Snapshot(spark, data_dir).ratings())


def box_office_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and median worldwide gross and the top-grossing film per release year."""
    return ratings.box_office(Snapshot(spark, data_dir).ratings())


def budget_return_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report worldwide gross per budget dollar by release year."""
    return ratings.budget_returns(Snapshot(spark, data_dir).ratings())


def codirector_credit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each director's movies that the primary-director rule attributes to a co-director."""
    snapshot = Snapshot(spark, data_dir)
    return people.lost_director_credits(snapshot.titles(), snapshot.credits())


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs with at least two movies in common."""
    snapshot = Snapshot(spark, data_dir)
    return people.regular_actors(snapshot.titles(), snapshot.credits())


def frequent_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of actors who appear together in at least three titles."""
    return people.costars(Snapshot(spark, data_dir).credits())


def person_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank in the credits graph."""
    return people.influence(Snapshot(spark, data_dir).credits())


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's shortest-path distance, in shared titles, from the most prolific director."""
    return people.distances_from_busiest_director(Snapshot(spark, data_dir).credits())


def approx_people_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people credited on movies, per release year and cumulatively."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.people_per_year(snapshot.titles(), snapshot.credits())


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote count quantiles per file year, along with the exact maximum."""
    return estimates.vote_quantiles(Snapshot(spark, data_dir).bronze(MERGED))


def approx_frequent_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most credited director names in one pass over the credits."""
    return estimates.frequent_directors(Snapshot(spark, data_dir).credits())
