import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tripmart.llm.token_counts import count_tokens
from tripmart.llm.tokenizer import Tokenizer

FRAGMENTS = [
    *" \n\t\r \u0085 　\x1c\0'.,`{Zé×日😀1a",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "\n\n",
]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/byte_bpe_50k.json"
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(texts)
    return [ids[start:end].tolist() for start, end in zip(offsets[:-1], offsets[1:])]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, texts):
    assert encode_texts(Tokenizer.from_file(), texts) == [
        library(text) for text in texts
    ]


def test_supports_sentencepiece_and_word_bpe_tokenizers(tokenizer_dir):
    texts = ["Hello  there,\nWorld", ""]
    sentencepiece_path = f"{tokenizer_dir}/piece_bpe_32k.model"
    word_bpe_path = f"{tokenizer_dir}/word_bpe_49k.json"
    assert encode_texts(
        Tokenizer.from_file(sentencepiece_path), texts
    ) == sentencepiece.SentencePieceProcessor(sentencepiece_path).encode(texts)
    encodings = tokenizers.Tokenizer.from_file(word_bpe_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(Tokenizer.from_file(word_bpe_path), texts) == [
        encoding.ids for encoding in encodings
    ]


def test_only_distinct_cache_misses_are_written_to_cache(
    spark, tmp_path, tokenizer_dir
):
    first_df = make_documents_df(spark, [(1, "one two"), (2, "one two"), (3, "three")])
    assert rows(count_tokens(first_df, str(tmp_path))) == [
        (1, 7, 2, False),
        (2, 7, 2, False),
        (3, 5, 1, False),
    ]
    second_df = make_documents_df(spark, [(4, "three"), (5, "a new text")])
    assert rows(count_tokens(second_df, str(tmp_path))) == [
        (4, 5, 1, True),
        (5, 10, 3, False),
    ]
    assert all(row.cached for row in count_tokens(second_df, str(tmp_path)).collect())
    assert spark.read.parquet(str(tmp_path)).count() == 3

    other_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/piece_bpe_32k.model")
    assert not any(
        row.cached
        for row in count_tokens(second_df, str(tmp_path), other_tokenizer).collect()
    )


def test_handles_edge_case_rows(odd_docs, library, tmp_path):
    expected = [
        (doc_id, len((text or "").encode()), len(library(text)), False)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert rows(count_tokens(odd_docs, str(tmp_path))) == rows(expected)


def test_handles_empty_input(no_docs, tmp_path, tokenizer_dir):
    assert count_tokens(no_docs, str(tmp_path)).collect() == []
