import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cratewise.errors import ConfigurationError, IncompleteOutputError
from cratewise.llm import vbyte
from cratewise.llm.arrays import bytes_of
from cratewise.llm.token_files import MANIFEST_FILE, read_token_files, write_token_files
from cratewise.llm.tokenizing import SEPARATOR, TokenEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
WHITESPACE_CHARS = " \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aqZé’中😀1.,'<|",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    SEPARATOR,
]
NUMBERS = st.one_of(
    *(st.integers(0, 2**bits - 1) for bits in (8, 16, 24, 32)),
    st.sampled_from([255, 256, 65_536]),
)


def encode_to_lists(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    slices = encoder.encode(pa.array(texts))
    return [
        text_ids.tolist()
        for _, ids, offsets in slices
        for text_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / BYTE_BPE))


@pytest.fixture(scope="module")
def encoder(library) -> TokenEncoder:
    return TokenEncoder(library.to_str())


def test_encoding_matches_stream_vbyte_format():
    control, data = vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


@settings(max_examples=200)
@given(st.lists(st.lists(NUMBERS, max_size=12), max_size=5))
def test_vbyte_round_trip(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    counts = np.array(list(map(len, sequences)), np.int64)
    control, data = (bytes_of(stream)[0] for stream in vbyte.encode(values, counts))
    assert vbyte.decode(control, data, counts).tolist() == values.tolist()


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_piecewise_tokenization_matches_reference_tokenizer(encoder, library, texts):
    assert encoder.by_piece
    assert encode_to_lists(encoder, texts) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    texts = ["", prose(1, 50), "".join(EDGE_CASE_FRAGMENTS)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_to_lists(TokenEncoder(tokenizer.to_str()), texts) == expected


def test_token_files_round_trip_in_document_order(
    spark, library, tokenizer_dir, tmp_path, many_partitions
):
    rows = [*EDGE_CASE_ROWS, *((n * 37 % 101, prose(n, n, "de")) for n in range(101))]
    output_dir = tmp_path / "token files"
    write_token_files(
        with_conflicting_columns(create_documents_df(spark, rows)),
        str(output_dir),
        tokenizer_dir / BYTE_BPE,
        end_id=0,
    )
    # Simulate a partial shard left behind by a failed task attempt.
    (output_dir / "shard-0000000-lost.svb").write_bytes(b"half a block")
    loaded_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = [
        (row[0], [*library.encode(row[1] or "", add_special_tokens=False).ids, 0])
        for row in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in loaded_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in loaded_rows] == np.cumsum(
        [0] + [row.n_tokens for row in loaded_rows[:-1]]
    ).tolist()

    manifest = json.loads((output_dir / MANIFEST_FILE).read_text())
    token_counts = Counter(token_id for _, ids in expected for token_id in ids)
    assert manifest["ids_by_rank"] == sorted(
        token_counts, key=lambda token_id: (-token_counts[token_id], token_id)
    )
    shards = [output_dir / shard["file"] for shard in manifest["shards"]]
    assert (
        len(shards) > 1
        and sum(shard.stat().st_size for shard in shards) < 1.5 * token_counts.total()
    )

    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PythonException):
        read_token_files(spark, str(output_dir)).collect()


def test_rejects_reading_incomplete_output_and_overwriting_complete_output(
    spark, tokenizer_dir, tmp_path
):
    with pytest.raises(IncompleteOutputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path),
        tokenizer_dir / BYTE_BPE,
        end_id=0,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(ConfigurationError):
        write_token_files(
            create_documents_df(spark, []),
            str(tmp_path),
            tokenizer_dir / BYTE_BPE,
            end_id=0,
        )
