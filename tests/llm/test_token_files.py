"""Test token files against the reference tokenizer applied to each full document."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightloom.llm.encoding import Encoder, Vocabulary
from nightloom.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.helpers import generate_words, text
from tests.support import compare

EDGE_CASE_STRINGS = [
    *" \n\t\r.,'as1é😀\x00\x1c\x7f\x85\xa0    　à",
    "'s",
    "  ",
    "<|endoftext|>",
    "word",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(Vocabulary.from_file(get_tokenizer_path(name)), "<u2")

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(content, add_special_tokens=False).ids for content in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_token_ids_match()


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_round_trip_preserves_all_documents_in_order(
    spark, documents, tmp_path, end_id, dtype
):
    rows = [
        (None, "no id"),
        (-3, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, text(generate_words(0, 300) * 500)),
    ]
    rows += [(doc_id, text(generate_words(doc_id, 20))) for doc_id in range(3, 40)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    folder = tmp_path / "token files"
    expected = [
        [*tokenizer.encode(content or "", add_special_tokens=False).ids, end_id]
        for _, content in rows
    ]
    with compare.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = sorted(
            write_token_files(
                documents(*rows[::-1]), str(folder), get_tokenizer_path(), end_id
            ).collect()
        )
    assert len(shards) > 1 and {shard.dtype for shard in shards} == {dtype}

    stream = np.concatenate(
        [np.memmap(folder / f"{shard.name}.tokens", dtype, "r") for shard in shards]
    )
    assert stream.tolist() == [token for ids in expected for token in ids]

    (folder / "part-000000-lost-attempt.tokens").write_bytes(b"\x01")
    actual = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.position
    )
    assert [(row.position, row.doc_id) for row in actual] == [
        (position, row[0]) for position, row in enumerate(rows)
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [
        stream[row.start : row.start + row.n_tokens].tolist() for row in actual
    ] == expected

    Path(folder / f"{shards[0].name}.tokens").write_bytes(b"\x00\x00")
    with pytest.raises(ValueError, match="do not agree"):
        ShardReader(str(folder / shards[0].name), dtype)


def test_empty_input(spark, documents, tmp_path):
    assert (
        write_token_files(
            documents(), str(tmp_path / "out"), get_tokenizer_path(), 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0
