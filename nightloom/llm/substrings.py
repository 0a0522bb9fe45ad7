"""Exact substring deduplication across documents, using super-k-mer partitioning.

The minimiser of a word window is the smallest hash of the n-grams inside it, so identical windows have
the same minimiser and consecutive windows usually share one. Each run of such windows (a super-k-mer)
is packed into one string and shuffled to its minimiser's bucket, where the windows are sorted by
content. Hashes are only used for partitioning; equality is always checked on the words themselves.

Two optimizations limit the cost. Minimisers are counted first, so a run with a unique minimiser is
never shuffled. Skewed buckets are salted into sub-buckets, and only the first occurrence of a window
in each sub-bucket goes through a second pass, which buckets by window content.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
)

from nightloom.folders import new_checkpoint_path, materialize
from nightloom.llm.batches import (
    AS_WRITTEN,
    Words,
    enumerate_groups,
    ngram_hashes,
    join_words,
    lists_by_row,
    seeded_random_uint64,
    split_batches,
    find_true_runs,
)
from nightloom.llm.corpus import select_keyed_text
from nightloom.operators.keys import aggregate_by

Batches = Iterable[pa.RecordBatch]

_RANKED_DOC_KEY = ["rank", "text_key"]
_MAX_RANK = (1 << 63) - 1

# A word range in a document: a pending candidate if ``packed`` holds its words, a confirmed duplicate if it is null.
_PASSAGE_SCHEMA = "rank BIGINT, text_key INT, start BIGINT, stop BIGINT, packed STRING, bucket BIGINT, partial BOOLEAN"
_RESULT_SCHEMA = "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser: int = 20, bucket_runs: int = 1024
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the original input,
    and duplicates within a single document are not removed. ``minimiser`` (n-gram length in words) and
    ``bucket_runs`` (target number of runs per sub-bucket) only affect performance.

    Returns one row per input row: ``doc_id``, the remaining words joined by spaces as ``text``, ``n_words``,
    ``n_removed``, and the ``removed`` half-open ranges of word indices.

    A null text has no words, and nothing is removed from a text shorter than a window. Null ids sort last.
    Duplicate rows get identical results; different texts with the same id are ordered by hash. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < minimiser <= window:
        raise ValueError(
            "a minimiser must have at least one word and fit into the window"
        )
    scheme = _MinimiserScheme(window, minimiser)
    texts = select_keyed_text(docs).withColumn(
        "rank", coalesce("doc_id", lit(_MAX_RANK))
    )

    doc_minimisers = texts.mapInArrow(
        scheme.list_minimisers, "rank BIGINT, text_key INT, minimisers ARRAY<BIGINT>"
    )
    doc_minimisers = materialize(
        doc_minimisers, new_checkpoint_path(docs.sparkSession, "minimisers")
    )
    runs = texts.join(
        _shared_minimisers(doc_minimisers, bucket_runs), _RANKED_DOC_KEY
    ).mapInArrow(scheme.pack, _PASSAGE_SCHEMA)

    def find_duplicates(passages: DataFrame) -> DataFrame:
        return (
            passages.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(scheme.count, _PASSAGE_SCHEMA)
        )

    second_pass_bucket = expr(
        "if(packed IS NULL, xxhash64(rank, start), xxhash64(packed))"
    )
    duplicates = find_duplicates(
        find_duplicates(runs).withColumn("bucket", second_pass_bucket)
    )
    spans = duplicates.groupBy(_RANKED_DOC_KEY).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    return texts.join(spans, _RANKED_DOC_KEY, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _shared_minimisers(doc_minimisers: DataFrame, bucket_runs: int) -> DataFrame:
    """Return each document's minimisers that occur in multiple runs of the corpus, with their sub-bucket counts."""
    runs = doc_minimisers.select(
        *_RANKED_DOC_KEY, explode("minimisers").alias("minimiser")
    )
    shared = aggregate_by(runs, "minimiser", F.count("*").alias("count")).filter(
        "count > 1"
    )
    bucket = struct("minimiser", ceil(col("count") / bucket_runs).alias("parts"))
    return (
        runs.join(shared, "minimiser")
        .groupBy(_RANKED_DOC_KEY)
        .agg(collect_set(bucket).alias("shared"))
    )


@dataclass(frozen=True)
class _MinimiserScheme:
    """Executor-side deduplication steps for a given window length and minimiser length."""

    window: int
    minimiser: int

    def list_minimisers(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each document's list of minimisers, one per run."""
        for batch in split_batches(batches):
            row_idx, _, _, minimisers = self._runs(Words.of(batch["text"], AS_WRITTEN))
            minimiser_lists = lists_by_row(row_idx, len(batch), pa.array(minimisers))
            yield batch.select(_RANKED_DOC_KEY).append_column(
                "minimisers", minimiser_lists
            )

    def pack(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Pack each run with a shared minimiser into a string and assign it a salted bucket key."""
        for batch in split_batches(batches):
            words = Words.of(batch["text"], AS_WRITTEN)
            shared = batch["shared"].flatten()
            runs = self._runs(words)
            n_salts = shared.field("parts").take(
                pc.index_in(runs[-1], shared.field("minimiser"))
            )
            n_salts = n_salts.fill_null(0).to_numpy()
            row_idx, start, length, minimiser, n_salts = (
                column[n_salts > 0] for column in (*runs, n_salts)
            )
            run_idx, offset = enumerate_groups(length)
            packed = join_words(
                words.take((words.bounds[row_idx] + start)[run_idx] + offset), length
            )
            salt = (
                seeded_random_uint64(
                    batch["rank"].to_numpy()[row_idx].view(np.uint64), start
                ).view(np.int64)
                % n_salts
            )
            yield _build_passage_batch(
                batch,
                row_idx,
                start,
                start + length,
                packed,
                minimiser ^ salt,
                n_salts > 1,
            )

    def count(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Find duplicate passages in batches sorted by bucket. Already confirmed duplicates pass through."""
        for batch in _align_batches_to_buckets(split_batches(batches, "packed")):
            confirmed_idx = np.flatnonzero(batch["packed"].is_null())
            yield _build_passage_batch(
                batch,
                confirmed_idx,
                batch["start"].to_numpy()[confirmed_idx],
                batch["stop"].to_numpy()[confirmed_idx],
            )
            if len(pending := batch.filter(batch["packed"].is_valid())):
                yield from self._decide(
                    pending.sort_by(
                        [(column, "ascending") for column in _RANKED_DOC_KEY]
                    )
                )

    def _decide(self, runs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans and second-pass candidates. ``runs`` must be in document order to keep the earliest."""
        word_lists = pc.split_pattern(runs["packed"], " ")
        words = word_lists.flatten()
        start = runs["start"].to_numpy()
        run_idx, offset = enumerate_groups(
            runs["stop"].to_numpy() - start - self.window + 1
        )
        first_word = word_lists.offsets.to_numpy()[run_idx] + offset
        position = start[run_idx] + offset

        word_ids = words.dictionary_encode().indices.to_numpy()
        windows = sliding_window_view(word_ids, self.window)[first_word].view(
            f"S{word_ids.itemsize * self.window}"
        )
        _, first_occurrence, window_ids = np.unique(
            windows.ravel(), return_index=True, return_inverse=True
        )
        doc_keys = np.stack(
            [runs[column].to_numpy() for column in _RANKED_DOC_KEY], axis=1
        )[run_idx]
        is_duplicate = (doc_keys != doc_keys[first_occurrence[window_ids]]).any(axis=1)

        first, last = find_true_runs(is_duplicate, run_idx)
        yield _build_passage_batch(
            runs, run_idx[first], position[first], position[last] + self.window
        )

        pending_idx = np.flatnonzero(
            ~is_duplicate & runs["partial"].to_numpy(zero_copy_only=False)[run_idx]
        )
        pending_words = words.take(
            (first_word[pending_idx, None] + np.arange(self.window)).ravel()
        )
        packed = join_words(pending_words, np.full(len(pending_idx), self.window))
        yield _build_passage_batch(
            runs,
            run_idx[pending_idx],
            position[pending_idx],
            position[pending_idx] + self.window,
            packed,
        )

    def _runs(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start word index, length in words and minimiser of each run of windows."""
        row_idx, start = enumerate_groups(np.maximum(words.counts - self.window + 1, 0))
        hashes = ngram_hashes(
            words.hashes(),
            np.arange(words.bounds[-1] - self.minimiser + 1),
            self.minimiser,
        )
        minimisers = _sliding_minimum(
            hashes.view(np.int64), self.window - self.minimiser + 1
        )
        minimisers = minimisers[words.bounds[row_idx] + start]
        boundaries = np.flatnonzero(
            (start == 0) | (minimisers != np.roll(minimisers, 1))
        )
        # Periodic text can keep the same minimiser indefinitely, so split long runs into chunks.
        boundary_idx, chunk_idx = enumerate_groups(
            -(-np.diff(boundaries, append=len(row_idx)) // self.window)
        )
        run_starts = boundaries[boundary_idx] + chunk_idx * self.window
        return (
            row_idx[run_starts],
            start[run_starts],
            np.diff(run_starts, append=len(row_idx)) + self.window - 1,
            minimisers[run_starts],
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_passage_batch(
    source: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    packed: pa.Array | None = None,
    bucket: np.ndarray | int = 0,
    is_salted: np.ndarray | bool = False,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{column: source[column].take(row_idx) for column in _RANKED_DOC_KEY},
            "start": start,
            "stop": stop,
            "packed": pa.nulls(len(row_idx), pa.string()) if packed is None else packed,
            "bucket": np.full(len(row_idx), bucket),
            "partial": np.full(len(row_idx), is_salted),
        }
    )


def _align_batches_to_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rechunk batches that are sorted by bucket so that no bucket is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        current_bucket = buffered[-1]["bucket"][-1] if buffered else batch["bucket"][-1]
        end = np.searchsorted(
            batch["bucket"].to_numpy(), current_bucket.as_py(), "right"
        )
        buffered.append(batch[:end])
        if end < len(batch):
            yield pa.concat_batches(buffered)
            buffered = [batch[end:]]
    if buffered:
        yield pa.concat_batches(buffered)


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by each document's spans from its text. Spans may overlap."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"], AS_WRITTEN)
        spans = batch["spans"].flatten()
        base_offsets = np.repeat(
            words.bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        coverage_deltas = np.zeros(words.bounds[-1] + 1, np.int64)
        np.add.at(coverage_deltas, base_offsets + spans.field("start").to_numpy(), 1)
        np.add.at(coverage_deltas, base_offsets + spans.field("stop").to_numpy(), -1)
        is_removed = coverage_deltas.cumsum()[:-1] > 0
        row_idx = words.text_numbers()

        n_removed = np.bincount(row_idx[is_removed], minlength=len(batch))
        first, last = find_true_runs(is_removed, row_idx)
        doc_start = words.bounds[row_idx[first]]
        ranges = pa.StructArray.from_arrays(
            [first - doc_start, last + 1 - doc_start], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": join_words(
                    words.take(np.flatnonzero(~is_removed)), words.counts - n_removed
                ),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": lists_by_row(row_idx[first], len(batch), ranges),
            }
        )
