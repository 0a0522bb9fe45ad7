"""Encode text to token ids with the ``tokenizers`` library, caching results for repeated words."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nightloom.llm.batches import (
    counts_to_offsets,
    flatten_to_bytes,
    strings_from_offsets,
)

_PIECE_CACHE_SCHEMA = pa.schema({"piece": pa.large_string(), "ids": pa.large_binary()})
_PIECES_PER_CALL = 512

# Byte class bit flags. A token never spans from a visible character into whitespace, or from a letter into
# a full stop or comma.
_VISIBLE, _LETTER, _BLANK, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _VISIBLE * (byte > 32)
    | _LETTER * bytes([byte]).isalpha()
    | _BLANK * (byte in b" \n")
    | _STOP * (byte in b".,")
    for byte in range(256)
)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its vocabulary metadata.

    Attributes:
        token_bytes: Each token's byte length for a byte-level tokenizer that encodes words independently, else None.
    """

    definition: str
    size: int
    token_bytes: np.ndarray | None

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        definition = tokenizer.to_str()
        vocab = tokenizer.get_vocab()
        lengths = np.zeros(max(vocab.values()) + 1, np.int32)
        lengths[list(vocab.values())] = list(map(len, vocab))
        return cls(
            definition,
            len(lengths),
            lengths if _treats_words_separately(json.loads(definition)) else None,
        )


def _treats_words_separately(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    spans_words = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and model["type"] == "BPE"
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["content"].isascii() for token in config["added_tokens"])
        and not any(spans_words)
    )


class Encoder:
    """A caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    When the vocabulary allows it, texts are split at boundaries that no token can span, and only uncached
    pieces are sent to the tokenizer. The cache is limited to ``cache_bytes`` regardless of piece length.
    On overflow, the newer half is evicted, since common words tend to be seen first.
    """

    def __init__(self, vocabulary: Vocabulary, dtype: str, cache_bytes: int = 16 << 20):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        # Disable the library's word cache: it outlives its tokenizer, so a reused worker would leak memory per task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._token_bytes = vocabulary.token_bytes
        self._dtype = np.dtype(dtype)
        self._cache_bytes = cache_bytes
        self._known = _PIECE_CACHE_SCHEMA.empty_table()

    @property
    def remembered_bytes(self) -> int:
        """The size in bytes of the cached pieces and their token ids."""
        return self._known.get_total_buffer_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offsets into them."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, self._dtype) for encoding in encodings]
            return np.concatenate(ids), counts_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, text_offsets = flatten_to_bytes(texts)
        splits = _safe_split_offsets(data, text_offsets)
        pieces = strings_from_offsets(data, splits).dictionary_encode()
        packed, piece_offsets = flatten_to_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed.view(self._dtype),
            piece_offsets[np.searchsorted(splits, text_offsets)]
            // self._dtype.itemsize,
        )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece as bytes, encoding and caching any cache misses."""
        cached = self._known.filter(pc.is_in(self._known["piece"], pieces))
        new_entries = self._learn(
            pieces.filter(pc.invert(pc.is_in(pieces, cached["piece"])))
        )
        self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        while self.remembered_bytes > self._cache_bytes and len(self._known):
            self._known = self._known.take(np.arange(len(self._known) // 2))
        lookup = pa.concat_tables([cached, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(pieces, lookup["piece"]))

    def _learn(self, pieces: pa.Array) -> pa.Table:
        """Encode pieces in batches, using token byte lengths to find where each piece's ids end."""
        token_ids = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = (
                pieces[start : start + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            token_ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids, (_, piece_offsets) = np.array(token_ids, self._dtype), flatten_to_bytes(
            pieces
        )
        offsets = (
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), piece_offsets)
            * ids.itemsize
        )
        packed = pa.Array.from_buffers(
            pa.large_binary(),
            len(pieces),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )
        return pa.table([pieces, packed], schema=_PIECE_CACHE_SCHEMA)


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[:-1] & (byte_classes[1:] >> 2)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
