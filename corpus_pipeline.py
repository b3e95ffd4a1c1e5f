"""Convert raw documents to packed training sequences in five stages, materializing each stage's output.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output, and the data folder containing the labels and the
benchmark. Every stage except packing preserves its input columns, regardless of their names.
Null and empty texts pass the filters, count as duplicates of each other, and are packed as a single end
token. Identical rows also count as duplicates. Rows with a null id are filtered on their text, but no
substrings are removed from them. No stage truncates long texts, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from mergewright.llm import jobs
from mergewright.llm.decontamination import find_contamination
from mergewright.llm.frames import compact_storage
from mergewright.llm.packing import assign_sequences
from mergewright.llm.simhash import drop_near_duplicates
from mergewright.llm.suffix_dedup import remove_repeated_bytes
from mergewright.llm.toxicity import score_toxicity
from mergewright.session import build_session
from mergewright.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    scored_df = score_toxicity(
        _wrap_documents(docs), jobs.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") < jobs.TOXIC_SCORE).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and drop documents emptied as a result."""
    # The operator materializes its input, so clear the nested text to avoid storing it twice.
    wrapped_df = _wrap_documents(docs).withColumn(
        "document", col("document").withField("text", lit(""))
    )
    deduped_df = remove_repeated_bytes(wrapped_df, window=50)
    is_modified = size("removed") > 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(~is_modified | (col("text") != ""))
    return filtered_df.select(document.alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    flagged_df = find_contamination(
        _wrap_documents(docs), jobs.read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    packed_df = assign_sequences(
        jobs.build_training_pieces(docs), capacity=jobs.SEQUENCE_TOKENS
    )
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result to the shared folder as Parquet."""
    docs = jobs.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        with compact_storage(spark):
            docs = materialize(result_df)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``document`` so results cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
