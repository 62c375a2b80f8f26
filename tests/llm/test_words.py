from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm.batches import to_strings
from tripmart.llm.counting import map_blocks_with_totals
from tripmart.llm.words import TermMatrix, TokenizedTexts, factorize, hash_tokens
from tripmart.sources.inputs import create_dataframe


def tokenize_texts(texts, symbols=False):
    tokenized = TokenizedTexts(texts, symbols)
    tokens = [
        "".join(map(chr, tokenized.lowered[start:end]))
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    return [
        tokens[start:end]
        for start, end in zip(tokenized.bounds[:-1], tokenized.bounds[1:])
    ]


def test_tokens_are_lowercased_alphanumeric_sequences():
    texts = ["Héllo, WORLD-2", "", "日本 éa!?"]
    assert tokenize_texts(texts) == [["héllo", "world", "2"], [], ["日", "本", "éa"]]
    assert tokenize_texts(texts, symbols=True)[2] == ["日", "本", "éa", "!?"]
    assert tokenize_texts([]) == []


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB é,\n", max_size=30), max_size=6))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    pairs = set(
        zip(sum(tokenize_texts(texts), []), hash_tokens(texts)[0].tolist(), strict=True)
    )
    assert (
        len(pairs)
        == len({token for token, _ in pairs})
        == len({token_hash for _, token_hash in pairs})
    )


@pytest.mark.parametrize(("n_blocks", "fan_in_bits"), [(1, 10), (6, 10), (7, 1)])
def test_each_block_receives_global_totals_for_its_keys(spark, n_blocks, fan_in_bits):
    texts = ["" if i % 7 == 3 else f"the w{i % 5} v{i % 11} u{i}" for i in range(60)]
    block_rows = [(i % n_blocks, text) for i, text in enumerate(texts)]
    blocks_df = create_dataframe(
        spark, block_rows, {"block": "bigint", "text": "string"}
    )

    def count_terms(block):
        hashes, offsets = hash_tokens(to_strings(block["text"]))
        return TermMatrix(*factorize(hashes), offsets)

    def sum_totals_per_text(block, matrix, totals):
        return {
            "text": block["text"],
            "total": np.bincount(matrix.texts, totals[matrix.terms], len(block)),
        }

    actual = map_blocks_with_totals(
        blocks_df,
        n_blocks,
        count_terms,
        sum_totals_per_text,
        "text string, total double",
        fan_in_bits,
    ).collect()
    counts = Counter(word for text in texts for word in text.split())
    assert sorted(map(tuple, actual)) == sorted(
        (text, sum(counts[word] for word in text.split())) for text in texts
    )
