"""Toxicity scoring and toxic span detection with a word-level conditional random field (CRF).

The CRF gives each word a marginal probability of being in a toxic span. Words at or above 0.5 form the spans,
and a logistic regression on the aggregated marginals gives the document score. The model is trained on a
bounded sample and has a few thousand parameters; scoring is a single pass over full texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    octet_length,
    struct,
    xxhash64,
)

from nightloom.llm.batches import lists_by_row, slice_by_bytes, find_true_runs
from nightloom.llm.corpus import text_or_empty
from nightloom.llm.crf import minimise_rprop
from nightloom.llm.span_tagger import (
    SpanTagger,
    Tokens,
    tags_from_documents,
    tags_from_spans,
)
from nightloom.session import create_local_df

THRESHOLD = 0.5

_PREDICTION_SCHEMA = (
    "STRUCT<score: DOUBLE, spans: ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger plus the calibration weights that map a text's aggregated marginals to log-odds."""

    tagger: SpanTagger
    calibration: np.ndarray

    def assess(self, text: str | Column) -> Column:
        """Return a struct column with the text's toxicity ``score`` and toxic ``spans``."""

        @arrow_udf(_PREDICTION_SCHEMA)
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    self._assess(texts[row_slice])
                    for row_slice in slice_by_bytes(texts)
                )

        return toxicity(text_or_empty(text))

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        marginals = self.tagger.marginals(tokens)
        scores = np.where(
            tokens.words.counts > 0,
            _logistic(_summarise_marginals(tokens, marginals) @ self.calibration),
            0.0,
        )
        first, last = find_true_runs(marginals >= 0.5, tokens.text_numbers)
        ranges = pa.StructArray.from_arrays(
            tokens.character_ranges(first, last), ["start", "stop"]
        )
        spans = lists_by_row(tokens.text_numbers[first], len(texts), ranges)
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 5_000,
    sample_bytes: int = 3 << 20,
) -> ToxicityModel:
    """Train a model on the documents that have ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    For each class, up to ``sample_texts`` labels are sampled by hash, and their deduplicated texts are used,
    untruncated, up to a budget of ``sample_bytes``. Token labels come from the optional ``toxic_spans`` column
    of half-open code point ranges (``start``, ``stop``); without it, they are inferred from the document labels.

    Rows without an id, label or text are skipped, and a text with conflicting labels is treated as toxic. If no
    feature is predictive of the toxic class (e.g. when a class is missing), the model scores every text 0.
    """
    return _fit(*_draw_sample(docs, labels, sample_texts, sample_bytes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and the toxic ``spans`` for each input row.

    A span is a half-open code point range, ``start`` to ``stop``. A text that is null or has no words
    scores 0. Ids are passed through unchanged, so they may be null or duplicated. Other columns are ignored.
    """
    return docs.select("doc_id", model.assess("text").alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and duplicate rows."""
    return docs.filter(model.assess("text")["score"] < threshold)


def _draw_sample(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return a labelled stratified sample and the full class sizes. Text sizes are checked before collecting texts."""
    span_cols = [name for name in labels.columns if name == "toxic_spans"]
    labels = labels.select("doc_id", col("toxic").cast("boolean"), *span_cols).dropna(
        subset=["doc_id", "toxic"]
    )
    labels_by_class = [labels.filter(col("toxic") == label) for label in (False, True)]
    sampled_labels = broadcast(
        DataFrame.union(
            *[df.orderBy(xxhash64("doc_id")).limit(max_texts) for df in labels_by_class]
        )
    )
    candidates = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .filter("text != ''")
    )
    candidates = candidates.withColumn("key", xxhash64("text"))

    text_sizes = (
        candidates.groupBy("key")
        .agg(F.max("toxic"), F.max(octet_length("text")))
        .collect()
    )
    remaining_bytes = {False: max_bytes, True: max_bytes}
    selected_keys = []
    for key, is_toxic, size in sorted(text_sizes):
        if size <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= size
            selected_keys.append(key)
    keys_df = broadcast(
        create_local_df(docs.sparkSession, zip(selected_keys), "key BIGINT")
    )
    sample = (
        candidates.join(keys_df, "key")
        .groupBy("key")
        .agg(F.max(struct("toxic", "text", *span_cols)).alias("row"))
    )
    class_sizes = labels.agg(count_if(~col("toxic")), count_if("toxic")).first()
    return sample.select("key", "row.*").toArrow().sort_by("key"), np.array(class_sizes)


def _fit(sample: pa.Table, class_sizes: np.ndarray) -> ToxicityModel:
    tokens = Tokens.of(sample["text"].combine_chunks())
    is_toxic = sample["toxic"].to_numpy()
    if "toxic_spans" in sample.column_names:
        ranges = [
            [(span["start"], span["stop"]) for span in spans or ()]
            for spans in sample["toxic_spans"].to_pylist()
        ]
        tags = tags_from_spans(tokens, ranges)
    else:
        tags = tags_from_documents(tokens, is_toxic)
    tagger = SpanTagger.fit(tokens, tags)
    doc_features = _summarise_marginals(tokens, tagger.marginals(tokens))
    if not tags.any():
        return ToxicityModel(
            tagger, np.append(np.zeros(doc_features.shape[1] - 1), -np.inf)
        )

    # The sample is class-balanced, so reweight it to match the class distribution of the full label set.
    class_weights = (
        class_sizes
        / class_sizes.sum()
        * len(is_toxic)
        / np.maximum(np.bincount(is_toxic, minlength=2), 1)
    )
    sample_weights = class_weights[is_toxic.astype(int)]

    def compute_gradient(calibration: np.ndarray) -> np.ndarray:
        return (
            doc_features.T
            @ (sample_weights * (_logistic(doc_features @ calibration) - is_toxic))
            + 0.02 * calibration
        )

    return ToxicityModel(
        tagger,
        minimise_rprop(compute_gradient, np.zeros(doc_features.shape[1]), steps=2000),
    )


def _summarise_marginals(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: log-scaled soft count and density of toxic words, maximum marginal, and intercept.

    The count squares the marginals so that small probabilities in a very long clean text do not sum to a high score.
    """
    word_counts = tokens.words.counts
    soft_count = np.bincount(tokens.text_numbers, marginals**2, len(word_counts))
    max_marginal = np.zeros(len(word_counts))
    np.maximum.at(max_marginal, tokens.text_numbers, marginals)
    density = np.log1p(100 * soft_count / (word_counts + 10))
    return np.column_stack(
        [np.log1p(soft_count), density, max_marginal, np.ones(len(word_counts))]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
