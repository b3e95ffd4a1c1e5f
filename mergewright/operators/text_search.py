"""Full-text search for documents (rows of ``id`` and ``text``) that contain every term of a query.

Both searches return ``query_text``, ``id`` and ``hits``, the number of query term occurrences in the text.
A query containing only stop words returns no matches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    forall,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from mergewright.functions.text import words
from mergewright.operators.skew import salted_join
from mergewright.sources.literals import create_small_dataframe
from mergewright.workspace import materialize


def tokenize_query(query: Column, stop_words: Sequence[str]) -> Column:
    """Return the distinct terms of a query, excluding stop words."""
    return array_except(words(query), words(lit(" ".join(stop_words))))


def count_term_matches(tokens: Column, query_terms: Column) -> Column:
    """Count the `tokens` that match `query_terms`. Return null if there are no terms or any term is missing."""
    has_all_terms = (size(query_terms) > 0) & forall(
        query_terms, lambda term: array_contains(tokens, term)
    )
    return when(
        has_all_terms,
        size(F.filter(tokens, lambda token: array_contains(query_terms, token))),
    )


def match_words(
    documents_df: DataFrame, queries: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Match words without stemming, in one scan and with no shuffle."""
    query_results = [
        struct(
            query.alias("query_text"),
            count_term_matches(col("words"), tokenize_query(query, stop_words)).alias(
                "hits"
            ),
        )
        for query in map(lit, dict.fromkeys(queries))
    ]
    tokenized_df = documents_df.select("id", words(col("text")).alias("words"))
    matches_df = tokenized_df.select("id", inline(array(*query_results))).filter(
        "hits IS NOT NULL"
    )
    return matches_df.select("query_text", "id", "hits")


def match_stems(
    documents_df: DataFrame,
    queries: Sequence[str],
    stop_words: Sequence[str],
    stemmer: Callable[[Column], Column],
) -> DataFrame:
    """Match words by their stem.

    Stemming is far more expensive than scanning, so each distinct word is stemmed only once to find the
    variants of the query terms. A second scan searches for those variants.
    """
    queries_df = create_small_dataframe(
        documents_df.sparkSession,
        [(query,) for query in dict.fromkeys(queries)],
        "query_text string",
    )
    stems = array_distinct(
        transform(
            tokenize_query(col("query_text"), stop_words), lambda word: stemmer(word)
        )
    )
    query_stems_df = queries_df.select(
        "query_text", size(stems).alias("needed"), explode(stems).alias("stem")
    )

    tokens_df = documents_df.select("id", explode(words(col("text"))).alias("word"))
    vocabulary_df = materialize(tokens_df.select("word").distinct())
    content_words_df = vocabulary_df.filter(
        ~array_contains(words(lit(" ".join(stop_words))), col("word"))
    )
    # Safe to broadcast: `query_stems_df` has one row per query term.
    variants_df = materialize(
        content_words_df.withColumn("stem", stemmer(col("word"))).join(
            broadcast(query_stems_df), "stem"
        )
    )

    grouped_matches = salted_join(
        tokens_df, variants_df, ["word"], spread_by=["id"]
    ).groupBy("query_text", "id", "needed")
    counts_df = grouped_matches.agg(
        count_distinct("stem").alias("stems"), count("*").cast("int").alias("hits")
    )
    return counts_df.filter("stems = needed").select("query_text", "id", "hits")
