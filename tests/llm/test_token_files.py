import json
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ballotmill.llm import jobs, varbyte
from ballotmill.llm.blocks import lengths_to_offsets
from ballotmill.llm.token_files import read_tokens
from ballotmill.llm.tokenizing import TextEncoder
from tests.llm.corpus import to_multiset, documents, read_stored_rows

EDGE_CASE_FRAGMENTS = [
    *"aZé1.,!'s \n\t\r\xa0\x85\u2003\u3000中",
    "  ",
    "'ll",
    "<|endoftext|>",
    "\N{GRINNING FACE}",
]


def read_tokenizer_definition(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(jobs.ID_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def test_varbyte_encodes_known_values():
    control, data = varbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1])
        ),
        min_size=1,
    )
)
def test_varbyte_round_trips_sequences(sequences):
    lengths = np.array(list(map(len, sequences)))
    values = sum(sequences, [])
    encoded = varbyte.encode(np.array(values, np.uint32), lengths_to_offsets(lengths))
    assert varbyte.decode(*encoded, lengths).tolist() == values


@pytest.mark.parametrize("name", [jobs.ID_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = TextEncoder(read_tokenizer_definition(name), np.dtype("<u2"))

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_job_round_trips_in_doc_id_order_and_ranks_tokens_by_frequency(
    spark, sample, tmp_path, ids_of, as_if_large
):
    expected, frequencies, offset = [], Counter(), 0
    for doc_id, text in sorted(read_stored_rows(sample, "documents", "doc_id", "text")):
        token_ids = ids_of(text)
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        frequencies.update(token_ids.tolist())
        offset += len(token_ids)
    assert to_multiset(jobs.token_files(spark, sample, str(tmp_path))) == to_multiset(
        expected
    )

    ids_by_rank = json.loads((tmp_path / "manifest.json").read_text())["ids_by_rank"]
    assert ids_by_rank == sorted(
        frequencies, key=lambda token_id: (-frequencies[token_id], token_id)
    )
    shards = sorted(tmp_path.glob("shards/*.parquet"))
    assert (
        len(shards) > 1 and sum(shard.stat().st_size for shard in shards) < 1.7 * offset
    )
    assert [
        n for shard in shards for n in pq.read_table(shard)["doc_id"].to_pylist()
    ] == [row[0] for row in expected]


def test_handles_edge_case_rows(spark, tmp_path, ids_of):
    rows = [
        (3, None),
        (2, ""),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (1, "same id"),
    ]
    rows.append((-9, "long text. " * 300_000))
    index = (
        jobs.publish_tokens(documents(spark, rows), str(tmp_path))
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in index] == [None, -9, 1, 1, 1, 2, 3]
    assert [row.start for row in index] == lengths_to_offsets(
        [row.n_tokens for row in index]
    )[:-1].tolist()
    decoded = read_tokens(spark, str(tmp_path)).select("doc_id", "ids")
    assert to_multiset(decoded) == to_multiset(
        (doc_id, ids_of(text).tobytes()) for doc_id, text in rows
    )


def test_rejects_incomplete_output_and_handles_empty_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    assert not to_multiset(jobs.publish_tokens(documents(spark, []), str(tmp_path)))
