import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import assert_rows_equal
from wikisift.llm import queries
from wikisift.llm.__main__ import main
from wikisift.llm.addressable_codes import AddressableCodes, encode_numbers
from wikisift.llm.byte_bpe import TextEncoder
from wikisift.llm.corpus import read_corpus_table
from wikisift.llm.token_files import read_token_files, read_tokens_at, write_token_files

FRAGMENTS = [
    *"ab1 \n\t\r.,'!é漢\xa0\x85 　\x1c\x7f",
    "'s",
    "'re",
    "  ",
    "<|endoftext|>",
    "🙂",
    "́",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(Path(vocabulary).read_text())


@settings(deadline=None)
@given(st.integers(0, 2000), st.integers(0, 32), st.integers(0, 99))
def test_addressable_codes_support_sequential_and_random_access(count, bits, seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)
    codes = AddressableCodes(encode_numbers(values))
    positions = rng.permutation(count)
    assert codes.decode().tolist() == values.tolist()
    assert codes.at(positions).tolist() == values[positions].tolist()
    for invalid_position in (-1, count):
        with pytest.raises(IndexError):
            codes.at([invalid_position])


def test_small_values_encode_to_fewer_bytes():
    values = np.where(np.arange(100_000) % 10 == 0, 50_000, 7).astype(np.uint32)
    assert len(encode_numbers(values)) < 1.25 * len(values)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_configs_fall_back_to_full_text_encoding(vocabulary):
    tokenizer_json = json.dumps(
        json.loads(Path(vocabulary).read_text()) | {"normalizer": {"type": "NFKD"}}
    )
    ids, _ = TextEncoder(tokenizer_json).encode(pa.array(["ﬁne été, ok."]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer_json).encode("ﬁne été, ok.").ids


def test_query_matches_reference_tokenizer(spark, tiny_wiki, ids_of):
    expected, start = [], 0
    for row in (
        read_corpus_table(spark, tiny_wiki, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*ids_of(row.text), 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_rows_equal(queries.token_file_contents(spark, tiny_wiki), expected)


def test_cli_writes_token_files_and_query_result(spark, tiny_wiki, tmp_path, folder):
    main(
        ["token_file_contents", tiny_wiki, f"{tmp_path}/result", "--keep-in", folder],
        spark,
    )
    assert_rows_equal(
        read_token_files(spark, folder).drop("ids"),
        spark.read.parquet(f"{tmp_path}/result").drop("ids_crc32"),
    )


def test_edge_case_rows_round_trip_and_support_random_access(
    spark, folder, vocabulary, ids_of, as_if_large
):
    rows = EDGE_CASE_ROWS + [(100 - n, prose(n, 50) + "!") for n in range(40)]
    docs_df = create_documents_df(spark, rows).withColumns(
        {name: F.lit("x") for name in ("start", "file", "text_hash")}
    )
    write_token_files(docs_df, folder, vocabulary, end_id=70_000, segment_bytes=2000)
    assert len(list(Path(folder).glob("*.dac"))) > 1

    stored_rows = read_token_files(spark, folder).orderBy("start").collect()
    id_lists = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert_rows_equal(
        zip((row.doc_id for row in stored_rows), id_lists),
        [(i, [*ids_of(t), 70_000]) for i, t in rows],
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *map(len, id_lists[:-1])]
    ).tolist()

    token_stream = sum(id_lists, [])
    positions_df = spark.range(-7, len(token_stream) + 20, 7).toDF("position")
    assert_rows_equal(
        read_tokens_at(positions_df, folder), list(enumerate(token_stream))[::7]
    )


def test_empty_input_writes_no_tokens_and_existing_output_is_rejected(
    spark, folder, vocabulary
):
    write_token_files(create_documents_df(spark, []), folder, vocabulary)
    assert read_token_files(spark, folder).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, ["a"]), folder, vocabulary)


def test_truncated_file_raises_error(spark, folder, vocabulary):
    write_token_files(create_documents_df(spark, ["some words"]), folder, vocabulary)
    (token_file,) = Path(folder).glob("*.dac")
    token_file.write_bytes(token_file.read_bytes()[:-8])
    with pytest.raises(Exception, match="no whole segment"):
        read_token_files(spark, folder).collect()
