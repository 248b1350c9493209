import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    create_documents_df,
    prose,
)
from tests.support import assert_rows_equal
from wikisift.llm import queries
from wikisift.llm.corpus import read_corpus_table
from wikisift.llm.merge_agenda import TOMBSTONE, MergeTable, is_skipped, merge_words
from wikisift.llm.sentence_pieces import PieceModel, with_decoded_text, with_pieces

FRAGMENTS = [
    "the",
    "ing",
    " ",
    "    ",
    "\n",
    "é",
    "漢",
    "🧪",
    "<s>",
    "<0x41>",
    "=" * 40,
    "ab" * 40,
    "12",
    "\0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(queries.tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL_FILE)
    )


@settings(deadline=None)
@given(TEXTS)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert model.encode(
        pa.array(texts), np.zeros(len(texts), np.uint64), 0
    ).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(TEXTS, st.floats(0, 1))
def test_encoding_round_trips_at_any_dropout_rate(model, library, texts, dropout):
    ids = model.encode(pa.array(texts), np.arange(len(texts), dtype=np.uint64), dropout)
    assert model.decode(ids).cast(pa.string()).to_pylist() == texts
    assert list(map(library.decode, ids.to_pylist())) == texts


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(1, 90), min_size=1, max_size=6),
    st.sampled_from([0, 0.2, 0.6]),
    st.integers(0, 999),
)
def test_merge_words_matches_brute_force_bpe(word_lengths, dropout, seed):
    pieces = ["a", "b", "ab", "aa", "ba", "aab", "aba", "abab", "aaaa", "baab"]
    merges = [
        (left, right, pieces.index(a + b), pieces.index(a + b) // 2)
        for left, a in enumerate(pieces)
        for right, b in enumerate(pieces)
        if a + b in pieces
    ]
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, *word_lengths])
    symbols = rng.integers(0, 2, offsets[-1])
    keys = rng.integers(0, 2**64, offsets[-1], np.uint64)

    expected = []
    for start, end in zip(offsets, offsets[1:]):
        word = list(zip(symbols[start:end].tolist(), keys[start:end].tolist()))
        while candidates := [
            (rank, pos, piece)
            for pos in range(len(word) - 1)
            for left, right, piece, rank in merges
            if (left, right) == (word[pos][0], word[pos + 1][0])
            and not is_skipped(word[pos][1], piece, dropout)
        ]:
            _, pos, piece = min(candidates)
            word[pos : pos + 2] = [(piece, word[pos][1])]
        expected += [piece for piece, _ in word]
    merge_words(symbols, offsets, keys, MergeTable(merges), dropout)
    assert symbols[symbols != TOMBSTONE].tolist() == expected


def test_segmentation_is_independent_of_batching(model, monkeypatch):
    texts = pa.array([prose(n, 40) + "🧪" for n in range(3)])
    keys = np.arange(3, dtype=np.uint64)
    unbatched_ids = [
        model.encode(texts[n : n + 1], keys[n : n + 1], 0.3)[0].as_py()
        for n in range(3)
    ]
    monkeypatch.setattr("wikisift.llm.sentence_pieces._WORDS_AT_ONCE", 7)
    assert model.encode(texts, keys, 0.3).to_pylist() == unbatched_ids


def test_merge_candidates_are_skipped_at_dropout_rate():
    keys = np.arange(100_000, dtype=np.uint64)
    assert is_skipped(keys, keys % 7, 0.1).mean() == pytest.approx(0.1, abs=0.005)
    assert is_skipped(keys, keys, 1).all() and not is_skipped(keys, keys, 0).any()


def test_segmentation_varies_with_seed_and_id_but_not_with_partitioning(spark, model):
    docs_df = create_documents_df(spark, [prose(1, 200)] * 4)

    def collect_piece_ids(df, **options):
        return {
            i: tuple(row.piece_ids)
            for i, row in collect_by_doc_id(with_pieces(df, model, **options)).items()
        }

    sampled_ids = collect_piece_ids(docs_df)
    assert sampled_ids == collect_piece_ids(docs_df.coalesce(1))
    assert (
        len({*sampled_ids.values(), *collect_piece_ids(docs_df, seed=1).values()}) == 8
    )
    assert (
        len(collect_piece_ids(docs_df, dropout=0)[0])
        < len(sampled_ids[0])
        < len(collect_piece_ids(docs_df, dropout=0.5)[0])
    )


def test_edge_case_rows_round_trip(spark, model):
    encoded_df = with_pieces(create_documents_df(spark, EDGE_CASE_ROWS), model).drop(
        "text"
    )
    decoded_df = with_decoded_text(encoded_df, model).select(
        "doc_id", "text", "lossless"
    )
    assert_rows_equal(
        decoded_df, [(doc_id, text or "", True) for doc_id, text in EDGE_CASE_ROWS]
    )


def test_decoding_handles_nulls_special_tokens_and_invalid_bytes(spark, model, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [library.bos_id(), *word_ids, None, library.eos_id()],
        [*word_ids, invalid_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id bigint, piece_ids array<int>"
    )
    assert_rows_equal(
        with_decoded_text(encoded_df, model).drop("piece_ids"),
        enumerate([None, "", "word", "word�"]),
    )


def test_query_ids_decode_to_original_text(spark, tiny_wiki, library):
    docs_by_id = collect_by_doc_id(read_corpus_table(spark, tiny_wiki, "documents"))
    result = collect_by_doc_id(queries.sampled_pieces(spark, tiny_wiki))
    assert result.keys() == docs_by_id.keys()
    for doc_id, row in result.items():
        assert row.lossless and row.n_pieces == len(row.piece_ids)
        assert library.decode(row.piece_ids) == docs_by_id[doc_id].text
