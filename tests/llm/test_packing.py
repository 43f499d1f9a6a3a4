import json
import os
from collections import Counter
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablelearn.llm.packing import pack_pieces, estimate_num_shards, pack_sum_of_squares
from tablelearn.llm.tokens import DEFAULT_TOKENIZER, TextEncoder, tokenize_documents
from tablelearn.sources.tables import create_small_df
from tests.comparing import collect_records
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"aZ9.,'\n\r\t é漢😀€—\xa0\x85\u2003\u3000\u05be",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module", params=[False, True], ids=["by word", "whole texts"])
def encoder(request, definition) -> TextEncoder:
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = request.param
    text_encoder = TextEncoder(json.dumps(config))
    assert text_encoder.by_word != request.param
    return text_encoder


def assert_contiguous_packing(rows: list[dict], max_tokens: int) -> int:
    """Assert that each sequence is contiguous and fits `max_tokens`; return the sequence count."""
    sorted_rows = sorted(rows, key=lambda row: (row["sequence_id"], row["offset"]))
    for _, pieces in groupby(sorted_rows, lambda row: row["sequence_id"]):
        next_offset = 0
        for piece in pieces:
            assert piece["offset"] == next_offset
            next_offset += piece["length"]
        assert next_offset <= max_tokens
    return len({row["sequence_id"] for row in rows})


@settings(deadline=None, max_examples=400)
@example(
    [
        "".join(chars)
        for chars in product(["s", "1", " ", "\n", ".", "'", "\xa0"], repeat=5)
    ]
)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoder_matches_tokenizer_ids(encoder, texts):
    columns = [texts, [""], texts[::-1]]
    encoded = encoder.encode([pa.array(column) for column in columns])
    for column, (ids, lengths) in zip(columns, encoded, strict=True):
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in column
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


@pytest.mark.parametrize("remembered", [0, 40, 10**6])
def test_word_cache_does_not_change_token_ids(definition, remembered):
    encoder = TextEncoder(definition, remembered)
    for text in (
        generate_text(1, 3000),
        generate_text(2, 3000, "cc"),
        "",
        generate_text(3, 3000),
        generate_text(1, 3000),
    ):
        ((ids, _),) = encoder.encode([pa.array([text])])
        assert (
            ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert len(encoder.known_words) <= remembered


@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_bin_assignment_minimizes_sum_of_squares(lengths):
    def sum_of_squares(bin_loads: Counter) -> int:
        return sum(n**2 for load, n in Counter(bin_loads.values()).items() if load < 12)

    bin_loads = Counter()
    for length, assigned_bin in zip(
        lengths, pack_sum_of_squares(np.array(lengths, int), 12)
    ):
        candidate_bins = [
            i for i in range(len(bin_loads) + 1) if bin_loads[i] + length <= 12
        ]
        costs = {
            i: sum_of_squares(bin_loads + Counter({i: length})) for i in candidate_bins
        }
        assert costs[assigned_bin] == min(costs.values())
        bin_loads[assigned_bin] += length


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    docs_df = with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    pieces_df = with_clashing_columns(
        tokenize_documents(docs_df, max_tokens=64, end_id=7)
    )
    rows = collect_records(
        pack_pieces(pieces_df, estimate_num_shards(docs_df, documents_per_shard=6), 64)
    )
    expected = Counter()
    for doc_id, text, _ in make_edge_case_rows():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(0, end - 64)
            expected[
                doc_id, piece_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    columns = "doc_id", "piece", "start", "length", "ids"
    assert Counter(tuple(row[name] for name in columns) for row in rows) == expected
    assert_contiguous_packing(rows, 64)


def test_padding_is_under_one_percent_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(0).lognormal(6, 1, 4000).astype(int) % 2048 + 1
    rows = [(i, 0, length) for i, length in enumerate(lengths)]
    pieces_df = create_small_df(spark, rows, "doc_id long, piece int, length long")
    packed = collect_records(pack_pieces(pieces_df, 2))
    assert assert_contiguous_packing(packed, 2048) < 1.01 * lengths.sum() / 2048
    assert collect_records(pack_pieces(pieces_df.repartition(5), 2)) == packed


@pytest.mark.parametrize("doc_id", [None, 5])
def test_duplicate_doc_ids_do_not_skew_shards(spark, doc_id):
    rows = [(doc_id, 0, 1 + i % 3, i.to_bytes(4)) for i in range(2000)]
    pieces_df = create_small_df(
        spark, rows, "doc_id long, piece int, length long, ids binary"
    )
    packed = collect_records(pack_pieces(pieces_df, 4, max_tokens=16))
    shard_sizes = Counter(row["sequence_id"] % 4 for row in packed)
    assert shard_sizes.total() == len(rows) and max(shard_sizes.values()) < 0.3 * len(
        rows
    )
    assert_contiguous_packing(packed, 16)
    assert (
        collect_records(pack_pieces(pieces_df.repartition(5), 4, max_tokens=16))
        == packed
    )


def test_shard_skewed_by_duplicate_rows_is_packed_in_batches(spark):
    rows = [(1, 0, 4)] * 1000 + [(1, 1, 16)] * 1000
    pieces_df = create_small_df(spark, rows, "doc_id long, piece int, length long")
    packed = collect_records(pack_pieces(pieces_df, 1, max_tokens=16, max_held=50))
    assert Counter(
        (row["doc_id"], row["piece"], row["length"]) for row in packed
    ) == Counter(rows)
    assert assert_contiguous_packing(packed, 16) == 1000 + 20 * 13


def test_empty_input_returns_no_sequences(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        pack_pieces(tokenize_documents(docs_df), estimate_num_shards(docs_df)).collect()
        == []
    )
