import heapq
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus,
    random_text,
    read_sample_column,
)
from tests.support import rows
from touchline.llm import packing, queries
from touchline.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from touchline.llm.token_counts import count_tokens, split_at_stable_offsets
from touchline.llm.tokenization import JsonTokenizer, PieceTokenizer, get_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t.'é  \x85\x1c𠀀▁",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<s>",
    "</s>",
]
edge_case_text = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = JsonTokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    reference_encode = load_reference_encoder(BYTE_TOKENIZER)

    @settings(deadline=None, max_examples=500)
    @given(st.lists(edge_case_text, min_size=1, max_size=5))
    def check_matches_reference(texts):
        ids, bounds = tokenizer.encode(pa.array(texts))
        assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == list(
            map(reference_encode, texts)
        )

    check_matches_reference()


def test_splitting_at_stable_offset_preserves_token_boundaries():
    tokenizer = PieceTokenizer(get_tokenizer_path(PIECE_TOKENIZER))

    @settings(deadline=None, max_examples=300)
    @given(edge_case_text)
    def check_token_boundaries(text):
        expected_ends = tokenizer.token_ends(text)
        for offset in range(1, len(text)):
            if tokenizer.separates(text[offset - 1], text[offset]):
                right_ends = tokenizer.token_ends(text[offset - 1 :]) + offset - 1
                assert [
                    *tokenizer.token_ends(text[:offset]),
                    *right_ends[right_ends > offset],
                ] == list(expected_ends)

    assert tokenizer.separates("a", " ") and not tokenizer.separates("t", "h")
    check_token_boundaries()


@pytest.mark.parametrize("name", [PIECE_TOKENIZER, BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_chunked_token_counts_match_full_text_counts(name):
    without_stable_offsets = [
        "a" * 3001,
        " " * 700,
        f"start {'ab' * 90} end",
        "<|endoftext|>" * 30,
    ]
    mixed_texts = [
        "".join(np.random.default_rng(seed).choice(EDGE_CASE_FRAGMENTS, 300))
        for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *without_stable_offsets,
        *mixed_texts,
        *(random_text(1, 900)[:size] for size in (50, 51, 56, 57, 4000)),
    ]
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(
            count_tokens(
                make_corpus(texts), get_tokenizer_path(name), chunk_chars=50, overlap=6
            )
        )
        == expected
    )


@pytest.mark.parametrize("name", [PIECE_TOKENIZER, BYTE_TOKENIZER])
def test_reencodes_only_spans_around_unstable_chunk_boundaries(name):
    text = f"{random_text(1, 2000)} {'a' * 300} {random_text(2, 2000)} {'ab' * 1000} {random_text(3, 2000)}"
    documents = make_corpus([text]).withColumn("n_bytes", F.octet_length("text"))
    chunks = rows(
        split_at_stable_offsets(documents, get_tokenizer_path(name), 200, 20),
        "head tail n_tokens overlap",
    )
    starts, ends, token_counts, overlaps = map(np.array, zip(*chunks))
    assert [*starts, len(text)] == [-1, *ends]
    assert token_counts.sum() == len(load_reference_encoder(name)(text))
    assert len(set(overlaps)) == 3
    assert 2300 <= (ends - starts)[overlaps > 20].sum() <= 2300 + 4 * 220


@given(st.lists(st.integers(1, 16), max_size=200))
def test_histogram_packing_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        heapq.heappush(
            pack_sizes,
            length
            + (
                heapq.heappop(pack_sizes)
                if pack_sizes and pack_sizes[0] + length <= 16
                else 0
            ),
        )
    patterns = packing.plan_patterns(Counter(lengths), 16)
    assert sorted(
        sum(pattern.lengths) for pattern in patterns for _ in range(pattern.packs)
    ) == sorted(pack_sizes)
    assert sorted(
        length for pattern in patterns for length in pattern.lengths * pattern.packs
    ) == sorted(lengths)


def test_sequences_contain_every_token_once_with_little_padding():
    texts = (
        EDGE_CASE_TEXTS
        + read_sample_column("documents", "text")
        + ["the same text again"] * 300
    )
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(
            make_corpus(texts), get_tokenizer_path(BYTE_TOKENIZER), end_id=1
        )
    )
    sequences = [
        np.frombuffer(row["ids"], "<u4")
        for row in by_id(packing.assemble_sequences(packed, 99_999), "sequence_id")
    ]
    restored_ids = defaultdict(list)
    token_counts = Counter()
    for doc_id, start, length, sequence_id, offset in rows(
        packed, "doc_id start length sequence_id offset"
    ):
        assert start == len(restored_ids[doc_id])
        restored_ids[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
        token_counts[sequence_id] += length
    encode = load_reference_encoder(BYTE_TOKENIZER)
    assert list(restored_ids.values()) == [[*encode(text or ""), 1] for text in texts]
    assert set(rows(packed, "doc_id doc_tokens")) == {
        (doc_id, len(ids)) for doc_id, ids in restored_ids.items()
    }
    for sequence_index, ids in enumerate(sequences):
        padding = (
            0
            if token_counts[sequence_index].bit_count() == 1
            else 2048 - token_counts[sequence_index]
        )
        assert (
            list(ids == 99_999)
            == [False] * token_counts[sequence_index] + [True] * padding
        )
    assert token_counts.total() > 0.98 * 2048 * len(sequences)


def test_packing_is_independent_of_partitioning_and_preserves_conflicting_columns(
    spark,
):
    pieces = spark.range(900).selectExpr(
        "id doc_id", "0 start", "1 + id % 3 length", "id rank", "7 shard"
    )
    packed = rows(packing.pack_pieces(pieces, 8))
    assert packed == rows(packing.pack_pieces(pieces.repartition(5), 8))
    assert [row[:5] for row in packed] == rows(pieces)
    with pytest.raises(ValueError, match="between 1 and 2"):
        packing.pack_pieces(pieces, 2)


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces = spark.range(3, 6).selectExpr(
        "id AS sequence_id", "0 AS offset", "id AS doc_id", "int(id) AS length"
    )
    sequences = packing.assemble_sequences(
        pieces.withColumn("ids", F.expr("binary(repeat('1234', length))")), 0
    )
    assert [len(ids) // 4 for _, ids, *_ in rows(sequences)] == [2048, 4, 2048]


def test_reports_checksum_token_ids_and_flag_texts_over_limit(spark, output):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(["the"] * count) for count in (4096, 4097)),
        random_text("long", 3000),
    ]
    make_corpus(texts).write.parquet(f"{output}/documents.parquet")
    byte_encode = load_reference_encoder(BYTE_TOKENIZER)
    piece_encode = load_reference_encoder(PIECE_TOKENIZER)
    for doc_id, start, length, checksum in rows(
        queries.packing_report(spark, output), "doc_id start length ids_crc32"
    ):
        ids = [*byte_encode(texts[doc_id] or ""), 1][start : start + length]
        assert checksum == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        )
    token_counts = [len(piece_encode(text or "")) for text in texts]
    assert {4096, 4097} <= set(token_counts)
    actual = rows(
        queries.token_count_report(spark, output), "doc_id n_tokens over_limit"
    )
    assert actual == [
        (doc_id, count, count > 4096) for doc_id, count in enumerate(token_counts)
    ]
