"""Document toxicity scoring and toxic span detection with a conditional random field (CRF).

The tagger is trained on token labels, taken from annotated spans where available. Documents with only a
document-level label are weakly labelled using *cues*: words and prefixes that are significantly
overrepresented in toxic documents. A document's score is a calibrated function of the marginal
probabilities of its tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from mergewright.llm.arrays import (
    Columns,
    slice_by_bytes,
    changes,
    find_equal_runs,
    mix64,
    to_strings,
    to_struct_lists,
    find_true_runs,
)
from mergewright.llm.crf import ChainCrf, SequenceBatch
from mergewright.llm.frames import SLICE_BYTES, add_columns_from_text
from mergewright.llm.logistic import fit_logistic, sigmoid
from mergewright.llm.words import Words, iter_overlapping_pieces
from mergewright.sources.literals import create_small_dataframe
from mergewright.workspace import materialize, materialize_with_metrics

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Prefix lengths used as token features. None means the whole word.
_PREFIX_LENGTHS = (4, 5, 7, None)
_FEATURE_BITS = 20
_TRAINING_BATCH_BYTES = 2**18
# Minimum document frequency and minimum toxicity odds ratio for a feature to qualify as a cue.
_MIN_CUE_DOCUMENTS, _MIN_CUE_LIFT = 3, 6
# Family-wise error rate of cue selection, per feature template.
_FALSE_CUE_RISK = 0.05
# Sliding window sizes in words. Windowing keeps long stretches of clean text from diluting the score.
_PASSAGE_WORDS, _PAGE_WORDS = 200, 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size CRF tagger and the weights that map `_extract_document_features` output to log-odds."""

    tagger: ChainCrf
    calibration: np.ndarray

    def judge(self, texts: Sequence[str], chunk_chars: int = SLICE_BYTES) -> Columns:
        if len(texts) == 1 and len(texts[0]) > chunk_chars:
            return self._judge_in_pieces(texts[0], chunk_chars)
        words = Words(texts)
        marginals = self.tagger.marginals(_build_sequence_batch(words))
        run_starts, run_lengths = find_equal_runs(marginals > 0.5, words.texts)
        run_starts, run_lengths = (
            run_starts[marginals[run_starts] > 0.5],
            run_lengths[marginals[run_starts] > 0.5],
        )
        spans = {
            "start": words.starts(run_starts),
            "end": words.ends(run_starts + run_lengths - 1),
        }
        return {
            "score": sigmoid(
                _extract_document_features(marginals, words.bounds) @ self.calibration
            ),
            "spans": to_struct_lists(words.texts[run_starts], len(texts), **spans),
        }

    def _judge_in_pieces(self, text: str, chunk_chars: int) -> Columns:
        """Score a long text in chunks that overlap by two page windows.

        One window absorbs CRF boundary effects, and the other contributes to the document features.
        """
        chunk_features, starts, ends = [], [], []
        for offset, words, core_slice in iter_overlapping_pieces(
            text, chunk_chars, 2 * _PAGE_WORDS
        ):
            marginals, (first, last, _) = self.tagger.marginals(
                _build_sequence_batch(words)
            ), core_slice.indices(len(words))
            context_marginals = marginals[
                max(first - _PAGE_WORDS, 0) : last + _PAGE_WORDS
            ]
            chunk_features.append(
                _extract_document_features(
                    context_marginals, np.array([0, len(context_marginals)])
                )
            )
            run_starts, run_ends = find_true_runs(marginals > 0.5)
            starts.append(
                offset
                + words.starts(run_starts[(run_starts >= first) & (run_starts < last)])
            )
            ends.append(
                offset
                + words.ends(run_ends[(run_ends > first) & (run_ends <= last)] - 1)
            )
        starts = np.concatenate(starts)
        ends = np.concatenate(ends)
        return {
            "score": sigmoid(np.max(chunk_features, axis=0) @ self.calibration),
            "spans": to_struct_lists(np.zeros(len(starts)), 1, start=starts, end=ends),
        }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level toxicity ``score`` from 0 to 1, and toxic ``spans`` as code point offsets.

    Scoring depends only on the text, so duplicate rows and null ids need no special handling. Text that is
    null or has no words gets no spans and the baseline score. Very long texts are processed in overlapping
    chunks, with the same result. Empty input gives empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns_from_text(
        docs,
        "text",
        lambda texts: model_broadcast.value.judge(to_strings(texts)),
        f"score double, spans {SPANS_TYPE}",
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_class: int = 5000,
    bytes_per_class: int = 2**23,
) -> ToxicityModel:
    """Train a model on documents whose ``toxic`` label is 0 or 1, using annotated ``spans`` if present.

    The model is fitted on a sample, selected by id hash, of at most `documents_per_class` whole documents
    and `bytes_per_class` of text per class. Null labels and labels with no matching document are ignored,
    and conflicting labels resolve to toxic. Without toxic examples, the model gives no high scores.
    """
    sample, class_counts = _sample_training_data(
        docs, labels, documents_per_class, bytes_per_class
    )
    targets = sample["toxic"].to_numpy()
    if not targets.any():
        return ToxicityModel(
            ChainCrf.fit([], 2**_FEATURE_BITS),
            np.array([-np.log(class_counts.sum() + 2), 0, 0]),
        )

    batches = [
        _TrainingBatch(sample[batch_slice])
        for batch_slice in slice_by_bytes(sample["text"], _TRAINING_BATCH_BYTES)
    ]
    cue_mask = _cues(batches)
    tagger = ChainCrf.fit(
        [(batch.chains, batch.tags(cue_mask)) for batch in batches], 2**_FEATURE_BITS
    )
    features = np.concatenate(
        [
            _extract_document_features(tagger.marginals(batch.chains), batch.bounds)
            for batch in batches
        ]
    )
    # Reweight the sample to match the class distribution of the full labelled dataset.
    sample_weights = (
        class_counts / class_counts.sum() * len(targets) / np.bincount(targets).clip(1)
    )[targets]
    return ToxicityModel(
        tagger,
        fit_logistic(
            features, targets, sample_weights, np.zeros(features.shape[1]), ridge=0.05
        ),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return a shuffled, stratified sample of labelled texts, and the total clean and toxic document counts."""
    spans = col("spans") if "spans" in labels.columns else lit(None)
    labelled_df = (
        labels.where(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.max(col("toxic").cast("int")).alias("toxic"),
            F.max(spans.cast(SPANS_TYPE)).alias("spans"),
        )
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    labelled_df, counts = materialize_with_metrics(
        labelled_df, all=count("*"), toxic=count_if(col("toxic") == 1)
    )
    clean_df, toxic_df = (
        labelled_df.where(col("toxic") == label).orderBy("draw").limit(max_documents)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    size = octet_length("text") + 1
    grouped_by_id = texts.where(size <= max_bytes).groupBy("draw", "toxic", "spans")
    texts = materialize(
        grouped_by_id.agg(F.max("text").alias("text")).withColumn("size", size)
    )

    sizes = (
        texts.select("draw", "toxic", "size").toArrow().to_pandas().sort_values("draw")
    )
    sizes = sizes[sizes.groupby("toxic")["size"].cumsum() <= max_bytes]
    # Interleave the classes so that every training batch contains both.
    ranks = zip(
        sizes["draw"].tolist(), sizes.groupby("toxic")["draw"].rank(pct=True).tolist()
    )
    sample = texts.join(
        broadcast(
            create_small_dataframe(docs.sparkSession, ranks, "draw long, turn double")
        ),
        "draw",
    )
    sort_keys = [("turn", "ascending"), ("toxic", "ascending")]
    return sample.toArrow().sort_by(sort_keys), np.array(
        [counts["all"] - counts["toxic"], counts["toxic"]]
    )


class _TrainingBatch:
    """A batch of tokenized training documents."""

    def __init__(self, docs: pa.Table):
        words = Words(to_strings(docs["text"]))
        self.chains = _build_sequence_batch(words)
        self.bounds = words.bounds
        hashes = words.hashes()
        has_previous = ~self.chains.opens
        self.contexts = mix64(
            mix64(np.roll(hashes, 1) * has_previous) + hashes
        ) + np.roll(hashes * has_previous, -1)
        self._marked = np.zeros(len(words), bool)
        for doc_index, spans in enumerate(docs["spans"].to_pylist()):
            for span in spans or ():
                indices = np.arange(
                    words.bounds[doc_index], words.bounds[doc_index + 1]
                )
                self._marked[indices] |= (words.starts(indices) < span["end"]) & (
                    words.ends(indices) > span["start"]
                )
        self.toxic = docs["toxic"].to_numpy()
        lacks_spans = (self.toxic == 1) & docs["spans"].is_null().to_numpy()
        self._unannotated = lacks_spans[words.texts]

    def tags(self, cue_mask: np.ndarray) -> np.ndarray:
        has_cue = np.take_along_axis(cue_mask, self.chains.features, axis=1).any(axis=0)
        return self._marked | (self._unannotated & has_cue)


def _build_sequence_batch(words: Words) -> SequenceBatch:
    shift = np.uint64(64 - _FEATURE_BITS)
    features = [
        mix64(words.hashes(length) + np.uint64(template)) >> shift
        for template, length in enumerate(_PREFIX_LENGTHS)
    ]
    return SequenceBatch(np.array(features, np.int32), changes(words.texts))


def _cues(batches: Sequence[_TrainingBatch]) -> np.ndarray:
    """Return a per-template mask of the features associated with toxicity by a likelihood-ratio test.

    A word is counted once per document, and only in a context (previous and next word) not seen before.
    Otherwise every rare word in a heavily duplicated toxic document would be selected.
    """
    doc_freqs = np.zeros((2, len(_PREFIX_LENGTHS), 2**_FEATURE_BITS), np.int32)
    token_counts = np.ones(2)
    for batch, is_new_context in zip(
        batches, _first_occurrence_masks([batch.contexts for batch in batches])
    ):
        doc_indices = np.repeat(np.arange(len(batch.toxic)), np.diff(batch.bounds))[
            is_new_context
        ]
        token_counts += np.bincount(batch.toxic[doc_indices], minlength=2)
        for template, features in enumerate(batch.chains.features):
            pairs = np.sort(doc_indices << _FEATURE_BITS | features[is_new_context])
            doc, feature = np.divmod(pairs[changes(pairs)], 2**_FEATURE_BITS)
            np.add.at(doc_freqs, (batch.toxic[doc], template, feature), 1)

    cue_mask = doc_freqs[0] + doc_freqs[1] >= _MIN_CUE_DOCUMENTS
    (clean_counts, toxic_counts), prior = (
        doc_freqs[:, cue_mask],
        token_counts[1] / token_counts.sum(),
    )
    rate = (toxic_counts + prior) / (clean_counts + toxic_counts + 1)
    log_ratio = toxic_counts * np.log(rate / prior) + clean_counts * np.log(
        (1 - rate) / (1 - prior)
    )
    lift = rate / (1 - rate) * (1 - prior) / prior
    cue_mask[cue_mask.nonzero()] = (
        log_ratio > np.log1p(len(rate) / _FALSE_CUE_RISK)
    ) & (lift >= _MIN_CUE_LIFT)
    return cue_mask


def _first_occurrence_masks(arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return one mask per array, marking the first occurrence of each value across all arrays."""
    values = np.concatenate(arrays)
    order = np.argsort(values, kind="stable")
    is_first = np.zeros(len(values), bool)
    values.sort()
    is_first[order] = changes(values)
    return np.split(is_first, np.cumsum([len(array) for array in arrays])[:-1])


def _extract_document_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return per-document features: intercept, peak toxic token count per passage and peak density per page.

    Marginals are squared so that many low-probability tokens make a negligible total contribution.
    """
    lengths = np.diff(bounds)
    prefix_sums = np.concatenate([[0], np.cumsum(marginals**2)])
    text_ends = np.repeat(bounds[1:], lengths)

    def max_window_sum(window_size: int) -> np.ndarray:
        window_sums = (
            prefix_sums[np.minimum(np.arange(len(marginals)) + window_size, text_ends)]
            - prefix_sums[:-1]
        )
        max_sums = np.zeros(len(lengths))
        max_sums[lengths > 0] = np.maximum.reduceat(
            window_sums, bounds[:-1][lengths > 0]
        )
        return max_sums

    density = (
        max_window_sum(_PAGE_WORDS)
        * _PASSAGE_WORDS
        / lengths.clip(_PASSAGE_WORDS // 4, _PAGE_WORDS)
    )
    return np.column_stack(
        [
            np.ones(len(lengths)),
            np.log1p(max_window_sum(_PASSAGE_WORDS)),
            np.log1p(density),
        ]
    )
