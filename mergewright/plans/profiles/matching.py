"""Finding and ranking candidates for job openings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    exists,
    expr,
    getbit,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from mergewright.functions.portuguese import fold_case_and_accents
from mergewright.functions.text import split_list, words
from mergewright.functions.vectors import is_valid_vector, mean_vector, unit_vector
from mergewright.operators.neighbours import find_top_k_by_score, find_exact_neighbours
from mergewright.operators.ordering import with_row_number
from mergewright.operators.text_search import count_term_matches, tokenize_query
from mergewright.plans.profiles import search, views
from mergewright.sources.schemas import get_embedding_dimensions
from mergewright.workspace import materialize

# What being found by each search adds to a candidate's score; the vector search adds the cosine on top.
SEARCH_WEIGHTS = {"by_vector": 1.0, "by_industry": 1.0, "by_title": 1.5, "by_text": 1.5}

# The share of each signal in how well a candidate fits an opening. No signal exceeds 1.
FIT_WEIGHTS = {
    "similarity": 0.4,
    "available": 0.2,
    "same_chair": 0.15,
    "held_title": 0.1,
    "knows_industry": 0.1,
    "quality": 0.05,
}
# Executives of one direction are kept in so many groups by chair, so that other chairs can be skipped.
_CHAIR_GROUPS = 8


@dataclass(frozen=True)
class SearchCriteria:
    """What to look for. The vector search starts from the mean profile of those who hold `chair`."""

    chair: str
    industries: Sequence[str]
    title_fragment: str
    text_query: str
    vector_candidates: int = 100


def hybrid_search(executives: DataFrame, brief: SearchCriteria) -> DataFrame:
    """Every available executive that any of four searches finds, scored and numbered from the best."""
    pool = views.filter_available(executives)
    usable = views.filter_valid_vectors(pool)
    dimensions = get_embedding_dimensions(pool.sparkSession)
    typical = usable.filter(col("chair") == brief.chair).agg(
        lit(0).cast("bigint").alias("id"),
        mean_vector("vector", dimensions).alias("vector"),
    )
    query = typical.filter(is_valid_vector(col("vector"), dimensions))
    nearest = find_exact_neighbours(
        query, usable, brief.vector_candidates, exclude_self=False
    )

    searches = {
        "by_vector": isnotnull("similarity"),
        "by_industry": reduce(
            or_, map(search.mentions_industry, brief.industries), lit(False)
        ),
        "by_title": exists(
            "all_job_titles",
            lambda title: lower(title).contains(brief.title_fragment.lower()),
        ),
        "by_text": count_term_matches(
            col("words"), tokenize_query(lit(brief.text_query), search.QUERY_STOP_WORDS)
        ).isNotNull(),
    }
    # There are at most `vector_candidates` nearest profiles.
    joined = pool.join(broadcast(nearest), col("id") == col("neighbor_id"), "left")
    flags = struct(
        *(_null_to_false(found).alias(name) for name, found in searches.items())
    )
    # The generator keeps the filter below from running each search a second time.
    flagged = joined.withColumn("words", words(views.searchable_text())).select(
        "id", "similarity", inline(array(flags))
    )
    score = _weighted_sum(SEARCH_WEIGHTS) + greatest("similarity", lit(0.0))
    found = flagged.filter(" OR ".join(searches)).select(
        col("id").alias("exec_id"), *searches, score.alias("score")
    )
    return with_row_number(materialize(found), [desc("score"), "exec_id"], "position")


def rank_candidates(
    executives: DataFrame,
    job_openings: DataFrame,
    *,
    keep: int = 10,
    available_only: bool = False,
    details: Sequence[Column] = (),
) -> DataFrame:
    """Exactly the `keep` executives with the highest ``fit`` for each opening, with the signals behind it.

    A missing or unusable vector on either side gives a similarity of 0. Texts are compared without case,
    accents or padding. Being available is a signal, and with `available_only` a condition. The `details`,
    named columns of an executive, are added to the rows. Every action searches again, so store the result
    before using it twice.
    """

    def vector(rows: DataFrame) -> Column:
        return when(views.has_vector(rows), unit_vector(col("embedding"))).alias(
            "vector"
        )

    asked = {"same_chair": "chair", "held_title": "title", "knows_industry": "industry"}
    offered = {
        "same_chair": array("chair"),
        "held_title": array_prepend(
            coalesce("all_job_titles", array()), col("job_title")
        ),
        "knows_industry": coalesce(split_list(col("industries_experience")), array()),
    }
    # An opening that does not say what it wants asks for a tag that nobody has.
    wanted_tags = array(
        *(
            coalesce(_make_tag_hasher(signal)(col(name)), lit(0))
            for signal, name in asked.items()
        )
    )
    held_tags = array_compact(
        concat(
            *(
                transform(texts, _make_tag_hasher(signal))
                for signal, texts in offered.items()
            )
        )
    )
    openings = job_openings.select(
        col("opening_id").alias("id"), vector(job_openings), wanted_tags.alias("tags")
    )
    pool = (
        views.filter_available(executives) if available_only else executives
    ).select(
        "id",
        vector(executives),
        held_tags.alias("tags"),
        _null_to_false(views.is_active() & ~col("is_deleted")).alias("available"),
        expr("least(greatest(double(quality_score) / 100, 0D), 1D)").alias("quality"),
        *details,
    )
    detail_names = executives.select(*details).columns

    # The search's score is the fit in units of the similarity's weight.
    relative = {
        signal: weight / FIT_WEIGHTS["similarity"]
        for signal, weight in FIT_WEIGHTS.items()
    }
    bonus = _weighted_sum(
        {signal: relative[signal] for signal in ("available", "quality")}
    )
    best = find_top_k_by_score(
        materialize(openings),
        pool.withColumn("bonus", bonus),
        keep,
        tag_weights=[relative[signal] for signal in asked],
        groups=_CHAIR_GROUPS,
        carried=["available", "quality", *detail_names],
    )
    signals = best.select(
        col("query_id").alias("opening_id"),
        "position",
        col("neighbor_id").alias("exec_id"),
        col("cosine").alias("similarity"),
        "available",
        *(
            (getbit("held", lit(place)) == 1).alias(signal)
            for place, signal in enumerate(asked)
        ),
        "quality",
        *detail_names,
    )
    return signals.withColumn("fit", F.round(_weighted_sum(FIT_WEIGHTS), 9))


def normalize_text(text: Column) -> Column:
    """A text without case, accents or padding; null for a blank one."""
    return when(trim(text) != "", fold_case_and_accents(lower(trim(text))))


def _make_tag_hasher(signal: str) -> Callable[[Column], Column]:
    """A function that gives a number for the meaning of a text, and null for a blank one."""
    return lambda text: when(
        trim(text) != "", xxhash64(lit(signal), normalize_text(text))
    )


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def _weighted_sum(weights: dict[str, float]) -> Column:
    return reduce(
        add, (col(name).cast("double") * weight for name, weight in weights.items())
    )
