import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm import packing
from casemill.llm.bins import best_fit_decreasing, improve_by_swaps
from tests.support import make_df, values


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def sum_squared_bin_loads(bins):
    return sum(sum(items) ** 2 for items in bins)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30)))
def test_swaps_preserve_items_respect_capacity_and_never_worsen_packing(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_by_swaps([list(items) for items in initial_bins], 30)
    assert Counter(size for items in bins for size in items) == Counter(lengths)
    assert all(0 < sum(items) <= 30 for items in bins)
    assert len(bins) <= len(initial_bins) and sum_squared_bin_loads(
        bins
    ) >= sum_squared_bin_loads(initial_bins)


@pytest.mark.parametrize(
    "bins",
    [
        pytest.param([[6], [4], [10]], id="a move"),
        pytest.param([[5, 4], [5, 3], [3]], id="one for one"),
        pytest.param([[4, 4], [3, 3, 3], [3]], id="two for one"),
    ],
)
def test_each_swap_type_eliminates_a_bin(bins):
    assert list(map(sum, improve_by_swaps(bins, 10))) == [10, 10]


def test_swaps_remove_most_best_fit_waste():
    rng = random.Random(1)
    lengths = [rng.randint(400, 900) for _ in range(3000)]
    lower_bound = sum(lengths) / 2048
    initial_bins = best_fit_decreasing(lengths, 2048)
    initial_waste = len(initial_bins) - lower_bound
    assert len(improve_by_swaps(initial_bins, 2048)) - lower_bound < initial_waste / 2


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    docs_df = make_df(
        spark,
        enumerate([None, b"", *(pack_token_ids(range(1, n)) for n in (4, 5, 8))]),
        "doc_id int, ids binary",
    )
    assert values(
        packing.split_into_pieces(docs_df, 4, 0),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
    ) == [
        (0, 0, 0, 1, pack_token_ids([0])),
        (1, 0, 0, 1, pack_token_ids([0])),
        (2, 0, 0, 4, pack_token_ids([1, 2, 3, 0])),
        (3, 0, 0, 1, pack_token_ids([1])),
        (3, 1, 1, 4, pack_token_ids([2, 3, 4, 0])),
        (4, 0, 0, 4, pack_token_ids([1, 2, 3, 4])),
        (4, 1, 4, 4, pack_token_ids([5, 6, 7, 0])),
    ]


def test_documents_round_trip_through_packed_sequences(spark_at_scale):
    rng = random.Random(2)
    ids_by_doc = {
        n: rng.choices(range(1, 99), k=int(rng.expovariate(1 / 25)))
        for n in range(1500)
    } | {-1: [7] * 5000}
    docs_df = make_df(
        spark_at_scale,
        [(n, pack_token_ids(ids)) for n, ids in ids_by_doc.items()],
        "doc_id bigint, ids binary",
    )
    pieces_df = packing.split_into_pieces(docs_df, 64, 0)
    placements_df = packing.pack_pieces(pieces_df.drop("ids"), 64, pieces_per_group=600)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(pieces_df, placements_df).collect()
    }

    reconstructed = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in values(
        placements_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        reconstructed[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert reconstructed == {n: [*ids, 0] for n, ids in ids_by_doc.items()}
    lengths = list(map(len, sequences.values()))
    assert sum(lengths) == sum(map(len, reconstructed.values())) and max(lengths) <= 64
    assert len(sequences) <= sum(lengths) / 64 + 4


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, pack_token_ids([5]), 9, 9, 9),
        (1, pack_token_ids([5]), 9, 9, 9),
        (None, None, 9, None, 9),
    ]
    docs_df = make_df(
        spark, rows, "doc_id int, ids binary, offset int, n_ids int, piece int"
    )
    placements_df = packing.pack_pieces(packing.split_into_pieces(docs_df, 8, 0), 8)
    assert values(placements_df, "offset", "doc_id", "piece", "n_ids") == [
        (0, 1, 0, 9),
        (2, 1, 0, 9),
        (4, None, 0, None),
    ]


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id int, piece int, length int"), 8
        )
