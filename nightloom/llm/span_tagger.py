"""Tokenization and features for the toxic-span CRF, plus token labels inferred from document-level labels."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nightloom.llm import crf
from nightloom.llm.batches import (
    FOLDED,
    Words,
    flatten_to_bytes,
    seeded_random_uint64,
    strings_from_offsets,
)

# Token features are the whole word plus its prefixes of these byte lengths, so inflected forms share features.
_STEM_BYTES = (3, 4, 5, 6, 7, 8)
_MISSING_FEATURE = np.uint64(0)

# UTF-8 encoded spaces and punctuation from the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_PUNCTUATION = re.compile(
    rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\x83]"
)


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts. The feature hashes of token ``t`` are in column ``kinds[t]`` of ``features``."""

    words: Words
    text_numbers: np.ndarray
    kinds: np.ndarray
    features: np.ndarray
    trailing_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, offsets = flatten_to_bytes(texts.fill_null(""))
        normalized = _UNICODE_PUNCTUATION.sub(
            lambda match: b" " * len(match[0]), data.tobytes()
        )
        words = Words.of(
            strings_from_offsets(np.frombuffer(normalized, np.uint8), offsets), FOLDED
        )
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        example_idx = np.empty(len(encoded.dictionary), np.int64)
        example_idx[word_ids] = np.arange(len(word_ids))
        starts = words.starts[example_idx]
        lengths = (words.ends - words.starts)[example_idx]
        stems = [
            np.where(
                lengths >= size,
                seeded_random_uint64(words.load(starts, size), -size),
                _MISSING_FEATURE,
            )
            for size in _STEM_BYTES
        ]
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        continuation_offsets += (
            np.searchsorted(offsets, continuation_offsets, "right") - 1
        )
        return cls(
            words,
            words.text_numbers(),
            word_ids,
            np.stack([encoded.dictionary.to_numpy(), *stems]),
            continuation_offsets,
        )

    @property
    def is_first(self) -> np.ndarray:
        return np.diff(self.text_numbers, prepend=-1) > 0

    def character_ranges(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive token ranges to half-open code point ranges, relative to the start of each text."""

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(self.trailing_bytes, byte_offsets)

        text_start = to_char_offsets(self.words.text_starts[self.text_numbers[first]])
        return (
            to_char_offsets(self.words.starts[first]) - text_start,
            to_char_offsets(self.words.ends[last]) - text_start,
        )


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF with one weight per feature seen on a toxic token. Features are sorted by hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(cls, tokens: Tokens, tags: np.ndarray, l2: float = 0.3) -> "SpanTagger":
        known_features = np.setdiff1d(
            tokens.features[:, np.unique(tokens.kinds[tags])], [_MISSING_FEATURE]
        )
        feature_ids = _feature_indices(tokens.features, known_features)
        return cls(
            known_features,
            *crf.fit(
                feature_ids,
                tokens.kinds,
                tokens.is_first,
                tags,
                len(known_features),
                l2,
            )
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability of being in a toxic span."""
        if not len(self.features):
            return np.zeros(len(tokens.kinds))
        scores = (
            np.append(self.weights, 0.0)[
                _feature_indices(tokens.features, self.features)
            ].sum(axis=0)
            + self.bias
        )
        return crf.forward_backward(
            scores[tokens.kinds], tokens.is_first, self.coupling
        ).tagged


def _feature_indices(features: np.ndarray, known_features: np.ndarray) -> np.ndarray:
    """Return each feature's index in ``known_features``, or ``len(known_features)`` if it is unknown."""
    indices = np.searchsorted(known_features, features)
    return np.where(
        np.append(known_features, _MISSING_FEATURE)[indices] == features,
        indices,
        len(known_features),
    )


def tags_from_spans(tokens: Tokens, spans: list[list[tuple[int, int]]]) -> np.ndarray:
    """Tag tokens that overlap an annotated span. Spans are half-open code point ranges, listed per text."""
    token_idx = np.arange(len(tokens.kinds))
    (starts, stops), tags = tokens.character_ranges(token_idx, token_idx), np.zeros(
        len(token_idx), bool
    )
    for text_idx, ranges in enumerate(spans):
        token_slice = slice(*tokens.words.bounds[text_idx : text_idx + 2])
        for start, stop in ranges:
            tags[token_slice] |= (starts[token_slice] < stop) & (
                stops[token_slice] > start
            )
    return tags


def tags_from_documents(
    tokens: Tokens, is_toxic: np.ndarray, min_ratio: float = 8.0, min_gain: float = 5.0
) -> np.ndarray:
    """Tag tokens in toxic texts that match a cue: a word or stem that is predictive of the toxic class.

    A cue is at least ``min_ratio`` times as frequent per token in toxic texts as in non-toxic ones. Cues are
    selected greedily while their log-likelihood gain is at least ``min_gain``. Each selected cue halves the
    weight of the texts containing it, so a word is not selected just because it co-occurs with a toxic word.
    """
    hashes, feature_ids = np.unique(tokens.features, return_inverse=True)
    in_toxic_text = is_toxic[tokens.text_numbers]

    def count_features(token_mask: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(
            tokens.kinds[token_mask], minlength=feature_ids.shape[1]
        )
        return np.bincount(
            feature_ids.ravel(), np.tile(word_counts, len(feature_ids)), len(hashes)
        )

    token_ratio = (np.count_nonzero(in_toxic_text) + 1) / (
        np.count_nonzero(~in_toxic_text) + 1
    )
    expected_counts = (count_features(~in_toxic_text) + 0.5) * token_ratio
    is_candidate = (count_features(in_toxic_text) >= min_ratio * expected_counts) & (
        hashes != _MISSING_FEATURE
    )

    toxic_feature_ids = feature_ids[:, tokens.kinds[in_toxic_text]]
    pairs = np.unique(
        (toxic_feature_ids * len(is_toxic) + tokens.text_numbers[in_toxic_text])[
            is_candidate[toxic_feature_ids]
        ]
    )
    feature_idx, text_idx = np.divmod(pairs, len(is_toxic))
    candidates, candidate_idx = np.unique(feature_idx, return_inverse=True)
    # Negative log-probability that a non-toxic text of the same length contains the feature at least once.
    surprisal = -np.log(
        -np.expm1(
            -expected_counts[feature_idx]
            * tokens.words.counts[text_idx]
            / max(np.count_nonzero(in_toxic_text), 1)
        )
    )

    text_weights = np.ones(len(is_toxic))
    is_cue = np.zeros(len(hashes), bool)
    while len(candidates):
        evidence = text_weights[text_idx] * surprisal
        max_evidence = np.zeros(len(candidates))
        np.maximum.at(max_evidence, candidate_idx, evidence)
        # Exclude each candidate's highest-scoring text so it cannot qualify on a single text.
        gain = np.where(
            is_cue[candidates], 0.0, np.bincount(candidate_idx, evidence) - max_evidence
        )
        if gain.max() < min_gain:
            break
        is_cue[candidates[gain.argmax()]] = True
        text_weights[text_idx[candidate_idx == gain.argmax()]] /= 2
    return in_toxic_text & is_cue[feature_ids].any(axis=0)[tokens.kinds]
