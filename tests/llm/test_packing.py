import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tripmart.llm import packing, retrieval, tokenizer
from tripmart.llm.packing import assemble_sequences, pack_documents
from tripmart.llm.retrieval import CorpusIndex, build_index_shards
from tripmart.llm.workspace import keep

N_SHARDS = 4


def group_pieces(pieces, group_by, order_by):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_by]):
        groups[piece[group_by]].append(piece)
    return groups


def concat_token_ids(pieces):
    return np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()


def assert_round_trip(pieces, records, window, tokenizer_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/byte_bpe_50k.json"
    )
    expected = Counter(
        (
            row[0],
            *reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
            1,
        )
        for row in records
    )
    by_row = group_pieces(pieces, "row_id", "start").values()
    assert (
        Counter(
            (doc_pieces[0].doc_id, *concat_token_ids(doc_pieces))
            for doc_pieces in by_row
        )
        == expected
    )
    assert all(
        doc_pieces[0].doc_tokens == len(concat_token_ids(doc_pieces))
        for doc_pieces in by_row
    )
    for groups, position_col in (
        (by_row, "start"),
        (group_pieces(pieces, "sequence_id", "offset").values(), "offset"),
    ):
        for group in groups:
            assert [piece[position_col] for piece in group] == np.cumsum(
                [0, *(p.length for p in group[:-1])]
            ).tolist()
    assert all(0 < piece.length <= window - piece.offset for piece in pieces)


@pytest.fixture(scope="module")
def topical():
    rng = random.Random(0)
    texts = (
        [f"topic{n % 6}word{rng.randrange(30)} the" for _ in range(rng.randint(4, 14))]
        for n in range(300)
    )
    return list(enumerate(map(" ".join, texts)))


@pytest.fixture(scope="module")
def pieces(spark, topical, tokenizer_dir):
    return pack_documents(
        make_documents_df(spark, topical), window=128, shard_bytes=40_000
    ).collect()


def test_packs_each_token_once_and_fills_windows(pieces, topical, tokenizer_dir):
    assert_round_trip(pieces, topical, 128, tokenizer_dir)
    assert (
        sum(
            len(concat_token_ids(group)) < 128
            for group in group_pieces(pieces, "sequence_id", "offset").values()
        )
        == N_SHARDS
    )


def test_neighbours_are_packed_in_corpus_wide_bm25_order(pieces, topical):
    term_freqs = [Counter(split_words(text)) for _, text in topical]
    doc_freq = Counter(word for tf in term_freqs for word in tf)
    avg_doc_len = np.mean([tf.total() for tf in term_freqs])

    def bm25(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs[doc].total() / avg_doc_len)
        idf = {
            word: math.log(
                1 + (len(term_freqs) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            for word in term_freqs[seed]
        }
        return sum(
            weight * term_freqs[doc][word] * 2.2 / (term_freqs[doc][word] + length_norm)
            for word, weight in idf.items()
        )

    same_topic = []
    for seed, *neighbours in group_pieces(pieces, "sequence_id", "offset").values():
        scores = [piece.seed_score for piece in neighbours]
        assert seed.seed_score is None and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [bm25(seed.doc_id, piece.doc_id) for piece in neighbours]
        )
        remaining = [
            p
            for p in pieces
            if p.start == 0
            and p.sequence_id in range(seed.sequence_id, 10**6, N_SHARDS)[1:]
        ]
        assert all(
            bm25(seed.doc_id, piece.doc_id) <= min(scores, default=math.inf) + 1e-9
            for piece in remaining
        )
        same_topic += [piece.doc_id % 6 == seed.doc_id % 6 for piece in neighbours]
    assert np.mean(same_topic) > 0.8


@pytest.mark.parametrize("hits_per_search", [2, 128])
def test_each_neighbour_is_best_remaining_match_in_corpus(
    spark, monkeypatch, tokenizer_dir, hits_per_search
):
    monkeypatch.setattr(
        "tripmart.llm.packing.HITS_PER_SEARCH", hits_per_search, raising=False
    )
    texts = [generate_text(20 + n, n) for n in range(30)] + ["", "?!", "unrelated"]
    packed = pack_documents(
        make_documents_df(spark, enumerate(texts)), window=400, shard_bytes=5_000
    ).collect()
    assert_round_trip(packed, list(enumerate(texts)), 400, tokenizer_dir)
    term_freqs = [Counter(split_words(text)) for text in texts]
    doc_freq = Counter(word for tf in term_freqs for word in tf)
    avg_doc_len = np.mean([tf.total() for tf in term_freqs])
    idf = {
        word: math.log(1 + (len(term_freqs) - count + 0.5) / (count + 0.5))
        for word, count in doc_freq.items()
    }

    def bm25(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs[doc].total() / avg_doc_len)
        return sum(
            idf[word]
            * term_freqs[doc][word]
            * 2.2
            / (term_freqs[doc][word] + length_norm)
            for word in term_freqs[seed]
        )

    # Windows are filled concurrently, so check that some interleaving of their selections matches brute force.
    sequences = group_pieces(packed, "sequence_id", "offset").values()
    pending = [
        (seed.doc_id, neighbours) for seed, *neighbours in sequences if neighbours
    ]
    remaining = {piece.doc_id for _, neighbours in pending for piece in neighbours}
    while remaining:
        previous_count = len(remaining)
        for seed, neighbours in pending:
            if (
                neighbours
                and seed not in remaining
                and neighbours[0].doc_id
                == max(sorted(remaining), key=lambda n: bm25(seed, n))
            ):
                assert neighbours[0].seed_score == pytest.approx(
                    bm25(seed, neighbours[0].doc_id)
                )
                remaining.remove(neighbours.pop(0).doc_id)
        assert len(remaining) < previous_count


def test_merging_hits_on_executors_preserves_output(spark, monkeypatch, tokenizer_dir):
    docs_df = make_documents_df(spark, [(n, generate_text(20, n)) for n in range(12)])
    expected = (
        pack_documents(docs_df, window=256, shard_bytes=2_000).drop("row_id").collect()
    )
    monkeypatch.setattr("tripmart.llm.retrieval.MERGE_FAN_IN", 2)
    assert sorted(
        pack_documents(docs_df, window=256, shard_bytes=2_000).drop("row_id").collect()
    ) == sorted(expected)


def test_planning_collects_few_bytes_per_document(
    spark, monkeypatch, setting, fetched, tokenizer_dir
):
    monkeypatch.setattr("tripmart.llm.packing.PLACES_PER_WRITE", 100, raising=False)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [(n, generate_text(5, n % 150)) for n in range(300)]
    packed = pack_documents(make_documents_df(spark, records), window=512).collect()
    assert sum(table.nbytes for table in fetched) < 10 * len(records)
    assert_round_trip(packed, records, 512, tokenizer_dir)
    start_positions = {
        piece.doc_id: (piece.sequence_id, piece.offset)
        for piece in packed
        if piece.start == 0
    }
    assert start_positions[0] == (0, 0) and all(
        start_positions[n] < start_positions[n + 150] for n in range(150)
    )


def test_large_search_results_are_collected_as_single_row(
    spark, monkeypatch, setting, fetched, tokenizer_dir
):
    monkeypatch.setattr("tripmart.llm.retrieval.HITS_AT_ONCE", 1, raising=False)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [(n, generate_text(20, n)) for n in range(12)]
    assert_round_trip(
        pack_documents(make_documents_df(spark, records), shard_bytes=1_000).collect(),
        records,
        2048,
        tokenizer_dir,
    )
    assert fetched[-1].shape == (1, 1)


def build_search_index(spark, texts, n_shards):
    docs_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id AS row_id", "doc_id AS number", "text"
    )
    return CorpusIndex(
        keep(build_index_shards(docs_df, docs_df, n_shards)), len(texts), 100.0
    )


def test_search_with_long_seeds_uses_little_memory_per_word(spark):
    n_texts, n_words, repeats = 32, 4000, 32
    texts = [
        " ".join(f"w{n * 3000 + position}" for position in range(n_words))
        for n in range(n_texts)
    ]
    index = build_search_index(spark, texts, 1)
    seeds = list(range(n_texts)) * repeats
    tracemalloc.start()
    try:
        results = list(
            index.search(seeds, np.ones(n_texts, bool), [{seed} for seed in seeds], 2)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for seed, hits in zip(seeds, results):
        assert [doc for doc, score in hits if score] == [
            n for n in (seed - 1, seed + 1) if n in range(n_texts)
        ]
    assert peak_bytes < 12 * n_words * len(seeds)


def assert_hits_match_brute_force(results, texts, seeds, top_k):
    term_freqs = [Counter(split_words(text)) for text in texts]
    doc_freq = Counter(word for tf in term_freqs for word in tf)
    idf = {
        word: math.log(1 + (len(term_freqs) - count + 0.5) / (count + 0.5))
        for word, count in doc_freq.items()
    }

    def bm25(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs[doc].total() / 100)
        return math.fsum(
            idf[word]
            * term_freqs[doc][word]
            * 2.2
            / (term_freqs[doc][word] + length_norm)
            for word in term_freqs[seed]
        )

    for seed, hits in zip(seeds, results, strict=True):
        expected = sorted(
            (-bm25(seed, doc), doc) for doc in range(len(texts)) if doc != seed
        )[:top_k]
        assert hits == [(doc, pytest.approx(-score)) for score, doc in expected]


def test_search_prunes_most_pairs_without_losing_hits(spark, monkeypatch):
    pair_counts = []
    original_dense_scores = retrieval._QueryBlockSearch._dense_scores

    def dense_scores_spy(search, rows, weights, queries):
        pair_counts.append(len(queries))
        return original_dense_scores(search, rows, weights, queries)

    monkeypatch.setattr(retrieval._QueryBlockSearch, "_dense_scores", dense_scores_spy)
    rng, seeds = random.Random(0), list(range(21))
    texts = [
        " ".join(f"w{int(3000 ** rng.random())}" for _ in range(n * 37 % 200))
        for n in range(1500)
    ]
    results = build_search_index(spark, texts, 1).search(
        seeds, np.ones(len(texts), bool), [{seed} for seed in seeds], 10
    )
    assert_hits_match_brute_force(results, texts, seeds, 10)
    assert 0 < sum(pair_counts) < len(seeds) * len(texts) / 5


def test_search_is_exact_when_top_hits_are_skewed_to_one_shard(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    same_shard_ids = {
        row.id
        for row in spark.range(1600).filter("pmod(xxhash64(id), 16) = 0").collect()
    }
    texts = [
        f"{'topic' if n in same_shard_ids else 'other'} own{n}" for n in range(1600)
    ]
    seeds = [min(same_shard_ids), min(set(range(1600)) - same_shard_ids)]
    results = build_search_index(spark, texts, 16).search(
        seeds, np.ones(len(texts), bool), [{seed} for seed in seeds], 80
    )
    assert_hits_match_brute_force(results, texts, seeds, 80)


@pytest.fixture
def searched_bytes(monkeypatch):
    """Record the index size in bytes at each search."""
    index_sizes = []
    original_search = CorpusIndex.search

    def search_spy(index, *args):
        index_sizes.append(
            index._shards.selectExpr("sum(length(words) + length(counts))").first()[0]
        )
        return original_search(index, *args)

    monkeypatch.setattr(CorpusIndex, "search", search_spy)
    return index_sizes


def test_pruning_packed_texts_shrinks_index_and_preserves_output(
    spark, monkeypatch, searched_bytes, tokenizer_dir
):
    docs_df = make_documents_df(
        spark, [(n, generate_text(100, n % 16)) for n in range(20)]
    )
    expected = (
        pack_documents(docs_df, window=1024, shard_bytes=12_000)
        .drop("row_id")
        .collect()
    )
    monkeypatch.setattr("tripmart.llm.packing.USED_TOKENS", 1, raising=False)
    assert sorted(
        pack_documents(docs_df, window=1024, shard_bytes=12_000)
        .drop("row_id")
        .collect()
    ) == sorted(expected)
    assert searched_bytes[-1] < 0.6 * searched_bytes[0]


def test_duplicates_are_indexed_once_but_counted_in_bm25_statistics(
    spark, searched_bytes, tokenizer_dir
):
    duplicate_text = " ".join(f"w{n}" for n in range(100))
    packed = pack_documents(
        make_documents_df(spark, enumerate(["w0 own", *[duplicate_text] * 99])),
        window=10**6,
    ).collect()
    expected_score = (
        math.log(1 + 0.5 / 100.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 100 / 99.02))
    )
    assert [piece.seed_score for piece in packed if piece.doc_id == 1] == [
        pytest.approx(expected_score)
    ]
    assert searched_bytes[0] < 5_000


def test_duplicates_in_chunk_are_tokenized_once(tokenizer_dir):
    model = tokenizer.Tokenizer.from_file()
    texts = ["one text", None, "one text", ""]
    ids, starts, lengths = packing._encode_documents(pa.array(texts), model, 1)
    expected_ids = [*model.encode(["one text"])[0], 1]
    assert [
        ids[start : start + length].tolist() for start, length in zip(starts, lengths)
    ] == [expected_ids, [1], expected_ids, [1]]
    assert len(ids) == len(expected_ids) + 1


def test_workers_evict_cached_tokenizer_before_search(spark, tokenizer_dir):
    index = build_search_index(spark, [generate_text(20, n) for n in range(12)], 2)
    model = tokenizer.Tokenizer.from_file()

    class EncodeOnUnpickle:
        """Load the tokenizer on the worker during unpickling, simulating an earlier task that cached it."""

        def __reduce__(self):
            return model.encode, (["word"],)

    def get_cache_state(*_, encoded=EncodeOnUnpickle()):
        return {(len(encoded[0]) > 0, tokenizer._load_encoder.cache_info().currsize)}

    assert index._ask(index._shards, get_cache_state, None, set.union) == {(True, 0)}


def test_seeds_without_words_get_neighbours(spark, tokenizer_dir):
    packed = (
        pack_documents(make_documents_df(spark, enumerate(["", "?!", "word"])))
        .orderBy("offset")
        .collect()
    )
    assert [(piece.doc_id, piece.seed_score) for piece in packed] == [
        (0, None),
        (1, 0.0),
        (2, 0.0),
    ]


def test_duplicates_are_distributed_across_shards(spark, tokenizer_dir):
    duplicates = [(1, generate_text(20, 0))] * 400
    packed = pack_documents(
        make_documents_df(spark, duplicates), window=10**6, shard_bytes=20_000
    ).collect()
    assert (
        len(packed) == 400
        and max(Counter(piece.sequence_id for piece in packed).values()) < 120
    )


def test_duplicates_use_separate_sequences_while_other_documents_remain(
    spark, tokenizer_dir
):
    records = [(0, generate_text(20, 0))] * 2 + [
        (n, generate_text(20, n)) for n in range(1, 20)
    ]
    packed = pack_documents(make_documents_df(spark, records), window=256).collect()
    assert (
        len(
            {
                piece.sequence_id
                for piece in packed
                if piece.doc_id == 0 and piece.start == 0
            }
        )
        == 2
    )


def test_edge_case_rows(odd_docs, tokenizer_dir):
    packed_df = pack_documents(odd_docs, shard_bytes=100_000)
    assert_round_trip(
        packed := packed_df.collect(), EDGE_CASE_ROWS, 2048, tokenizer_dir
    )
    by_sequence = group_pieces(packed, "sequence_id", "offset")
    for sequence in assemble_sequences(packed_df, pad_id=7).collect():
        ids = concat_token_ids(by_sequence[sequence.sequence_id])
        assert concat_token_ids([sequence]) == ids + [7] * (
            0 if len(ids).bit_count() == 1 else 2048 - len(ids)
        )


@pytest.mark.parametrize("given", [[], [(1, None), (2, "")]])
def test_empty_input_and_empty_texts(spark, given, tokenizer_dir):
    assert_round_trip(
        pack_documents(make_documents_df(spark, given)).collect(),
        given,
        2048,
        tokenizer_dir,
    )
