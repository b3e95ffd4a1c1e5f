"""Profile jobs. Jobs that write output publish to `target_dir`, or to a new scratch target."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from mergewright.operators.neighbours import find_approximate_neighbours
from mergewright.plans.profiles import duplicates, matching, scores, search, views
from mergewright.plans.profiles.text_vectors import build_text_vectors
from mergewright.plans.settings import AS_OF
from mergewright.sources.tables import read_table, read_tables
from mergewright.sources.target import Target
from mergewright.workspace import materialize

FINANCE_INDUSTRIES = ("Fintech", "Serviços Financeiros")
FINANCE_TITLES = ("CFO", "Diretor Financeiro")
FINANCE_BRIEF = matching.SearchCriteria(
    "CFO", FINANCE_INDUSTRIES, "financeiro", "reestruturação de dívida"
)
TEXT_QUERIES = (
    "reestruturação de dívida",
    "gestão de equipes",
    "Diretor Financeiro auditoria",
)
INFLECTED_QUERIES = (
    "reestruturar as dívidas",
    "liderar uma equipe",
    "diretoras financeiras com auditorias",
)


def normalize_profiles(
    spark: SparkSession, data_dir: str, *, active_only: bool = False
) -> DataFrame:
    """Convert all profiles, or only active ones, to the schema expected by the migrated service."""
    return views.normalize_executives(
        _read_executives(spark, data_dir), active_only=active_only
    )


def search_industries(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = FINANCE_INDUSTRIES
) -> DataFrame:
    """Find available executives whose industries contain any of the terms."""
    return search.find_by_industry(_read_executives(spark, data_dir), terms)


def match_job_titles(
    spark: SparkSession, data_dir: str, *, titles: Sequence[str] = FINANCE_TITLES
) -> DataFrame:
    """Find executives who have held any of the titles and flag those who have held all of them."""
    return search.find_by_titles(_read_executives(spark, data_dir), titles)


def text_search(
    spark: SparkSession, data_dir: str, *, queries: Sequence[str] = TEXT_QUERIES
) -> DataFrame:
    """Find profiles that contain every term of a query, ignoring markup and case."""
    return search.find_by_text(_read_executives(spark, data_dir), queries)


def stemmed_text_search(
    spark: SparkSession, data_dir: str, *, queries: Sequence[str] = INFLECTED_QUERIES
) -> DataFrame:
    """Find profiles that contain every term of a query after Portuguese stemming."""
    return search.find_by_text(_read_executives(spark, data_dir), queries, stemmed=True)


def substring_join_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts for each prospect by substring-matching its name against executives' former employers."""
    return search.find_former_employees(
        **read_tables(spark, data_dir, "deals", "executives")
    )


def cosine_top_k(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Find the exact `k` nearest neighbours of the most recently updated profile for each chair."""
    return search.find_neighbours_per_chair(_read_executives(spark, data_dir), k)


def approx_similar_profiles(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find each profile's approximate nearest neighbours without comparing all pairs."""
    neighbours = find_approximate_neighbours(
        views.filter_valid_vectors(_read_executives(spark, data_dir)), k
    )
    return neighbours.select("query_id", "position", "neighbor_id", "similarity")


def approx_similar_resumes(
    spark: SparkSession, data_dir: str, *, k: int = 10, dimensions: int = 1536
) -> DataFrame:
    """Find approximate nearest neighbours by text similarity, including for profiles with no embedding."""
    neighbours = find_approximate_neighbours(
        build_text_vectors(_read_executives(spark, data_dir), dimensions), k
    )
    return neighbours.select("query_id", "position", "neighbor_id", "similarity")


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    brief: matching.SearchCriteria = FINANCE_BRIEF
) -> DataFrame:
    """Retrieve and rank candidates for an opening by combining vector, industry, title and text searches."""
    return matching.hybrid_search(_read_executives(spark, data_dir), brief)


def shortlist_candidates(
    spark: SparkSession, data_dir: str, *, keep: int = 10, available_only: bool = False
) -> DataFrame:
    """Return the exact top candidates for each opening using fixed weights, with their feature values."""
    tables = read_tables(spark, data_dir, "executives", "job_openings")
    return materialize(
        matching.rank_candidates(**tables, keep=keep, available_only=available_only)
    )


def fuzzy_duplicate_names(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Fraction = duplicates.NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find pairs of potential duplicate executives by fuzzy name matching."""
    return duplicates.find_similar_names(_read_executives(spark, data_dir), threshold)


def duplicate_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Fraction = duplicates.NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster executives by similar name or shared tax ID and pick the record to keep in each cluster."""
    return duplicates.cluster_duplicates(_read_executives(spark, data_dir), threshold)


def score_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    target_dir: str | None = None
) -> DataFrame:
    """Score each profile's completeness and attractiveness, and upsert the daily snapshot."""
    snapshot = scores.compute_profile_scores(
        **read_tables(spark, data_dir, "executives", "page_views"), as_of=as_of
    )
    return scores.upsert_snapshot(snapshot, as_of, Target(spark, target_dir))


def _read_executives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "executives")
