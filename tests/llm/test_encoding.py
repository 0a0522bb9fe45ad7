"""Tests that the encoder's cache respects its byte limit and that eviction does not change token IDs."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nightloom.llm.encoding import Encoder, Vocabulary
from nightloom.llm.queries import TOKENIZER_FILE
from tests.llm.helpers import generate_words


@pytest.mark.parametrize("cache_bytes", [0, 20_000, 1 << 24])
@pytest.mark.parametrize("between_words", [" ", ""], ids=["spaced", "unspaced"])
def test_token_ids_match_tokenizer_for_any_cache_limit(between_words, cache_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(Vocabulary.from_file(path), "<u2", cache_bytes)
    for seed in [*range(12), 0, None, 1]:
        texts = (
            [""]
            if seed is None
            else [
                between_words.join(generate_words(seed, 400)),
                "",
                "the same words again",
            ]
        )
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected
        assert encoder.remembered_bytes <= max(cache_bytes, 64)
