"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

Each partition is written as a shard of three files::

    part-000007-<attempt>.tokens    concatenated token ids of its documents; little-endian uint16 or uint32
    part-000007-<attempt>.offsets   token offset of each document, followed by the total token count; uint64
    part-000007-<attempt>.doc_ids   per document, an int64 id and a byte that is 1 if the id is null

The Parquet table ``manifest`` lists the shards in order. Its ``token_base`` and ``document_base`` columns are
prefix sums over the preceding shards, which give each document's position in the global token stream.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from nightloom.folders import materialize, qualify_path
from nightloom.llm import storage
from nightloom.llm.batches import split_batches
from nightloom.llm.corpus import text_key, text_or_empty
from nightloom.llm.encoding import Encoder, Vocabulary

_OFFSET_DTYPE = np.dtype("<u8")
_DOC_ID_DTYPE = np.dtype([("value", "<i8"), ("is_null", "?")])
_FILE_SUFFIXES = ("tokens", "offsets", "doc_ids")

_TOKENS_PER_READ = 1 << 20

_SHARD_SCHEMA = (
    "shard INT, name STRING, dtype STRING, n_documents BIGINT, n_tokens BIGINT"
)
_DOCUMENT_SCHEMA = (
    "doc_id BIGINT, position BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder, sorted ascending by ``order_by``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file on the machine that submits the job. Token ids are
    stored as uint16 if they all fit, otherwise as uint32. Returns the manifest.

    A null or empty text produces only ``end_id``. Nulls sort first, ties are broken by a hash of the text,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces an empty manifest.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError("the end id must be an unsigned 32-bit integer")
    folder = qualify_path(docs.sparkSession, folder)
    vocabulary = Vocabulary.from_file(tokenizer_path)
    dtype = "<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4"

    sort_keys = [f"key_{i}" for i in range(len(order_by) + 1)]
    keyed_docs = docs.select(
        *order_by, text_key(), col("doc_id").cast("long"), text_or_empty()
    ).toDF(*sort_keys, "doc_id", "text")
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = sorted_docs.mapInArrow(
        partial(_write_shard, folder, vocabulary, dtype, end_id), _SHARD_SCHEMA
    )

    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offsets = {
        "document_base": coalesce(F.sum("n_documents").over(preceding_shards), lit(0)),
        "token_base": coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)),
    }
    return materialize(shards.withColumns(base_offsets), f"{folder}/{storage.MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files into a DataFrame with one row per document.

    Returns ``doc_id``, the document's zero-based ``position``, its global token offset as ``start``,
    ``n_tokens``, and its token ``ids`` as little-endian uint32 values.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/{storage.MANIFEST}")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, folder), _DOCUMENT_SCHEMA
    )


class ShardReader(ExitStack):
    """Random-access reader for a shard, given its path without a suffix and its ``dtype``. Use as a context manager."""

    def __init__(self, path: str, dtype: str):
        super().__init__()
        self._tokens, offsets_file, doc_ids_file = (
            self.enter_context(storage.open_random_access(f"{path}.{suffix}"))
            for suffix in _FILE_SUFFIXES
        )
        self._dtype = np.dtype(dtype)
        self.offsets = np.frombuffer(offsets_file.read_buffer(), _OFFSET_DTYPE).view(
            np.int64
        )
        self.doc_ids = np.frombuffer(doc_ids_file.read_buffer(), _DOC_ID_DTYPE)
        if (
            len(self.offsets) != len(self.doc_ids) + 1
            or self.offsets[-1] * self._dtype.itemsize != self._tokens.size()
        ):
            self.close()
            raise ValueError(f"the files of the shard {path} do not agree in length")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the shard's documents in the half-open range ``[start, stop)``."""
        start_byte, stop_byte = (
            int(self.offsets[doc_idx]) * self._dtype.itemsize
            for doc_idx in (start, stop)
        )
        return np.frombuffer(
            storage.read_range(self._tokens, start_byte, stop_byte - start_byte),
            self._dtype,
        )


def _write_shard(
    folder: str,
    vocabulary: Vocabulary,
    dtype: str,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_iter = split_batches(batches)
    if (batch := next(batch_iter, None)) is None:
        return
    encoder = Encoder(vocabulary, dtype)
    name = storage.task_attempt_filename()
    n_documents = 0
    n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(storage.create(f"{folder}/{name}.{suffix}"))
            for suffix in _FILE_SUFFIXES
        )
        offsets_file.write(np.zeros(1, _OFFSET_DTYPE).tobytes())
        while batch is not None:
            token_ids, batch_offsets = encoder.encode(batch["text"])
            end_offsets = n_tokens + batch_offsets[1:] + np.arange(1, len(batch) + 1)
            tokens_file.write(np.insert(token_ids, batch_offsets[1:], end_id).tobytes())
            offsets_file.write(end_offsets.astype(_OFFSET_DTYPE).tobytes())
            doc_id_fields = [
                np.asarray(batch["doc_id"].fill_null(0)),
                np.asarray(batch["doc_id"].is_null()),
            ]
            doc_ids_file.write(
                np.rec.fromarrays(doc_id_fields, dtype=_DOC_ID_DTYPE).tobytes()
            )
            n_documents, n_tokens = n_documents + len(batch), int(end_offsets[-1])
            batch = next(batch_iter, None)
    shard_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    yield pa.record_batch(
        {
            "shard": shard_id,
            "name": [name],
            "dtype": [dtype],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with ShardReader(f"{folder}/{entry['name']}", entry["dtype"]) as shard:
            batch_starts = np.flatnonzero(
                np.diff(shard.offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
            )
            for start, stop in pairwise([*batch_starts, len(shard.doc_ids)]):
                offsets, doc_ids = (
                    shard.offsets[start : stop + 1],
                    shard.doc_ids[start:stop],
                )
                buffers = [
                    (4 * (offsets - offsets[0])).astype(np.int32),
                    shard.ids(start, stop).astype("<u4"),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids["value"].copy(), mask=doc_ids["is_null"].copy()
                        ),
                        "position": entry["document_base"] + np.arange(start, stop),
                        "start": entry["token_base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(),
                            stop - start,
                            [None, *map(pa.py_buffer, buffers)],
                        ),
                    }
                )
