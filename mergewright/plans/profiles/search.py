"""Search executives by industry, title, text, former employer and vector similarity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_size,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    split,
    trim,
    when,
)

from mergewright.functions import portuguese
from mergewright.operators.neighbours import find_exact_neighbours
from mergewright.operators.ordering import top_per_group
from mergewright.operators.substring import substring_join
from mergewright.operators.text_search import match_stems, match_words
from mergewright.plans.profiles import views
from mergewright.workspace import materialize

QUERY_STOP_WORDS = ("de",)


def mentions_industry(term: str) -> Column:
    """Check whether any item in the industry list contains `term`, ignoring case."""
    # A term without a comma cannot span two items, so there is no need to split the list.
    return lower("industries_experience").contains(term.lower()) & lit("," not in term)


def find_by_industry(executives: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return available executives whose industries contain any of the terms, with the matched terms."""
    matched_terms = array_compact(
        array(*(when(mentions_industry(term), term) for term in dict.fromkeys(terms)))
    )
    return (
        views.filter_available(executives)
        .select("id", "name", matched_terms.alias("matched_terms"))
        .filter("size(matched_terms) > 0")
    )


def find_by_titles(executives: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Return executives with an exact match on any of the titles, flagging those who match all of them."""
    match_count = array_size(array_intersect("all_job_titles", lit(list(titles))))
    matches = executives.select("id", match_count.alias("titles_held")).filter(
        "titles_held > 0"
    )
    return matches.withColumn("holds_all", col("titles_held") == len(set(titles)))


def find_by_text(
    executives: DataFrame, queries: Sequence[str], *, stemmed: bool = False
) -> DataFrame:
    """For each query, return executives whose text contains all of its terms, with optional stemming."""
    documents = executives.select("id", views.searchable_text().alias("text"))
    if stemmed:
        matches = match_stems(
            documents, queries, portuguese.stop_words(), portuguese.stem
        )
    else:
        matches = match_words(documents, queries, QUERY_STOP_WORDS)
    return matches.withColumnRenamed("id", "exec_id")


def find_former_employees(deals: DataFrame, executives: DataFrame) -> DataFrame:
    """Join each lowercased prospect name to the executives whose former employer names contain it."""
    prospects = deals.groupBy(lower(trim("org_name")).alias("term")).agg(
        count("*").alias("deal_count")
    )
    employers = executives.select(
        col("id").alias("exec_id"),
        explode(split(lower("main_companies"), ",")).alias("employer"),
    )
    # Terms are already trimmed, so trimming employers loses no matches and leaves fewer distinct values.
    employers = employers.withColumn("employer", trim("employer"))
    matches = substring_join(
        employers, "employer", prospects.filter("term != ''"), spread_by=["exec_id"]
    )
    return matches.select("term", "exec_id", "deal_count").distinct()


def find_neighbours_per_chair(executives: DataFrame, k: int) -> DataFrame:
    """Return the exact `k` nearest neighbours of the most recently updated profile for each chair."""
    valid_profiles = views.filter_valid_vectors(executives)
    profiles_with_chair = valid_profiles.filter("chair IS NOT NULL").select(
        "id", "chair", "updated_at", "vector"
    )
    queries = materialize(
        top_per_group(profiles_with_chair, ["chair"], [desc("updated_at"), "id"], 1)
    )
    query_chairs = queries.select(col("id").alias("query_id"), "chair")
    neighbours = find_exact_neighbours(queries, valid_profiles, k).join(
        query_chairs, "query_id"
    )
    return neighbours.select(
        "query_id", "position", "chair", "neighbor_id", "similarity"
    )
