from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    empty_corpus,
    edge_case_corpus,
    tokenizer_file,
)
from tests.support.frames import create_df, sort_rows, values
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_by_sum_of_squares,
)
from tillhouse.llm.queries import TRAINING_TOKENIZER
from tillhouse.llm.tokens import Encoder, tokenize_and_split

EDGE_CASE_STRINGS = [*"aZ '1sΣİ.\t\n\v\x1c\x85\xa0́ 😀", "<|endoftext|>", "'ll"]


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return Encoder(path.read_text()), Tokenizer.from_file(str(path))


def get_sequence_lengths(packed) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join), min_size=1))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    ids, counts = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_assigns_each_item_to_bin_that_minimizes_sum_of_squares(lengths):
    gaps: list[int] = []
    for length, (chosen_bin, offset) in zip(
        lengths, pack_by_sum_of_squares(lengths, 12), strict=True
    ):

        def compute_cost(target_bin: int) -> tuple[int, int]:
            gap_counts = Counter(
                gap - length * (n == target_bin) for n, gap in enumerate(gaps)
            )
            return (
                sum(count**2 for gap, count in gap_counts.items() if gap),
                gaps[target_bin],
            )

        if candidate_bins := [n for n, gap in enumerate(gaps) if gap >= length]:
            assert chosen_bin in candidate_bins and compute_cost(chosen_bin) == min(
                map(compute_cost, candidate_bins)
            )
        else:
            assert chosen_bin == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[chosen_bin]
        gaps[chosen_bin] -= length


def test_packing_across_multiple_pools_is_near_optimal():
    lengths = np.random.default_rng(0).lognormal(4, 0.9, 6_000).clip(1, 512).astype(int)
    pieces = create_df(
        "length long, number string", [(n, "own") for n in sorted(lengths.tolist())]
    )
    packed = pack_pieces(pieces, 512, pool_size=2_000)
    sequence_lengths = get_sequence_lengths(packed)
    assert max(sequence_lengths) <= 512 and sum(sequence_lengths) == lengths.sum()
    assert len(sequence_lengths) <= 1.005 * lengths.sum() / 512
    assert packed.first().number == "own"


def test_edge_case_rows_round_trip_through_packed_sequences():
    path = tokenizer_file(TRAINING_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 1000)):
            expected.append(
                (doc_id, piece, start, np.array(ids[start:][:1000], "<u4").tobytes())
            )

    packed = pack_pieces(
        tokenize_and_split(edge_case_corpus(), path, 1000, end_id=1), 1000
    )
    sequences = dict(values(assemble_sequences(packed), "sequence_id", "ids"))
    actual = []
    for row in packed.collect():
        ids = sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        actual.append((row.doc_id, row.piece, row.start, ids))
    assert (
        sort_rows(actual) == sort_rows(expected)
        and max(get_sequence_lengths(packed)) == 1000
    )


def test_rejects_pieces_with_invalid_length():
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df("length long", [(0,), (5,), (9,), (None,)]), 8)


def test_empty_input_returns_no_sequences():
    pieces = tokenize_and_split(
        empty_corpus(), tokenizer_file(TRAINING_TOKENIZER), 8, end_id=1
    )
    assert get_sequence_lengths(pack_pieces(pieces, 8)) == []
