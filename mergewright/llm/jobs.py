"""Jobs that run each corpus operator with production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding, label), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic). The jobs report digests
instead of text so that runs can be compared; call the operators directly to get the text.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    sha2,
    trim,
)

from mergewright.llm.decontamination import find_contamination
from mergewright.llm.hard_negatives import mine_hard_negatives
from mergewright.llm.html_extraction import extract_main_text, fit_block_classifier
from mergewright.llm.line_dedup import LineDedupRule, remove_common_lines
from mergewright.llm.packing import assign_sequences, tokenize_into_pieces
from mergewright.llm.simhash import group_near_duplicates
from mergewright.llm.substring_dedup import remove_repeated_passages
from mergewright.llm.suffix_dedup import remove_repeated_bytes
from mergewright.llm.token_counts import count_tokens
from mergewright.llm.top_k import find_nearest_neighbours
from mergewright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from mergewright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    find_suspect_hosts,
)
from mergewright.llm.whitening import (
    exact_deviation,
    fit_whitening,
    identity_error,
    whiten,
)
from mergewright.sources.tables import get_table_path
from mergewright.workspace import materialize

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords for gambling, adult, drug and advertising sites.
SUSPECT_WORDS = "casino poker bets betting adult porn xxx escort pills viagra ads adserver spam".split()
TOXIC_SCORE = 0.7
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
COMMON_LINES = LineDedupRule(min_chars=40, min_documents=5, keep_last=True)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages = read_corpus(spark, data_dir, "pages")
    classified = filter_urls(pages, URL_RULES, find_suspect_hosts(pages, SUSPECT_WORDS))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    scored = score_toxicity(
        read_corpus(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report where they overlap."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "overlaps"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the result."""
    cleaned = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return byte counts and a digest of the result."""
    cleaned = remove_repeated_bytes(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents; return line counts and a digest of the result."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return remove_common_lines(docs, COMMON_LINES).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the token limit."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, _resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its token id checksum."""
    pieces = build_training_pieces(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    )
    return assign_sequences(pieces.drop("ids"), capacity=SEQUENCE_TOKENS)


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector whose id is a multiple of `query_every`."""
    return find_nearest_neighbours(
        read_corpus(spark, data_dir, "embeddings"), col("vec_id") % query_every == 0, k
    )


def training_triples(embeddings: DataFrame, *, anchor_every: int = 100) -> DataFrame:
    """Mine five positives with ten hard negatives each, for every id that is a multiple of `anchor_every`."""
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def whitening_report(
    vectors: DataFrame, *, components: int = 32, padding: int = 0
) -> DataFrame:
    """Whiten the integer ``vector`` column; return one row per ``vec_id`` and ``component``, with diagnostics.

    ``n`` is the number of vectors fitted and ``deviation`` is n^2 times the squared distance from their mean.
    ``explained`` is the component's explained variance ratio and ``identity_error`` is the whitening error.
    """
    vectors = materialize(vectors.select("vec_id", "vector"))
    model = fit_whitening(vectors, "vector", components=components, padding=padding)
    deviation = exact_deviation(vectors, "vector", padding=padding).alias("deviation")
    whitened = materialize(
        whiten(vectors, model, "vector").select("vec_id", deviation, "whitened")
    )
    coordinates = whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out a third for evaluation."""
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", "toxic")
    )
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents into pieces and add a CRC-32 checksum of each piece's token ids."""
    tokenizer_path = _resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, end_id=END_ID, capacity=SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
