from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.linear_grouping import (
    best_fit_decreasing,
    solve_configuration_lp,
    plan_bins,
    group_lengths,
)
from tallyhouse.llm.packing import (
    PackingConfig,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from tallyhouse.llm.queries import get_tokenizer_file
from tallyhouse.llm.tokens import Encoder
from tests.llm.support import documents, make_edge_case_rows
from tests.support import make_df, rows_of


def count_bins(plan) -> int:
    return sum(bin_group.copies for bin_group in plan)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = get_tokenizer_file().with_name(name)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\x00é1.'",
        " ",
        "\n",
        "'s",
        "the",
        "<|endoftext|>",
        "語",
    ]
    parts += ["\N{EM SPACE}", "\N{GRINNING FACE}", "\N{COMBINING ACUTE ACCENT}"]
    rng = Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(str(path))
    encoder = Encoder(path.read_text("utf-8"))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in ("unknown words", "remembered words"):
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def assert_encodes_like(tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, counts = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_encoder_matches_tokenizer_on_unicode_and_long_runs():
    texts = [f"x a{c}b 1{c}2 .{c}. {c} {c}{c}s '{c}s" for c in map(chr, range(0x2100))]
    texts += ["x " + "ab" * 100_000, "x" + " " * 1_100_000 + "y", "x" + "\n" * 50_000]
    assert_encodes_like(Tokenizer.from_file(str(get_tokenizer_file())), texts)


@pytest.mark.parametrize(
    ("tokens", "merges"),
    [
        (["ab", "bc"], [("b", "c"), ("a", "b")]),
        (["bc", "ab", "abc"], [("b", "c"), ("a", "b"), ("ab", "c")]),
        (["ab", "abc"], [("a", "b"), ("ab", "c")]),
    ],
    ids=["ids out of merge order", "a token that merges never reach", "regular"],
)
def test_encoder_follows_bpe_merge_rules(tokens, merges):
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *tokens]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert_encodes_like(tokenizer, ["abc abc cabcab", "", "ab bc"])
    assert_encodes_like(tokenizer, [""])


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11), max_size=30
    ),
    st.integers(1, 20),
)
def test_plan_assigns_each_piece_once_within_capacity(counts, num_groups):
    plan = plan_bins(counts, 60, num_groups, 0.2)
    assigned_counts = Counter()
    for bin_group in plan:
        assert (
            bin_group.copies > 0
            and sum(size * repeats for size, repeats in bin_group.contents) <= 60
        )
        for length, repeats in bin_group.contents:
            assigned_counts[length] += repeats * bin_group.copies
    assert assigned_counts == counts


def test_groups_have_equal_cardinality_and_round_up():
    assert group_lengths({9: 1, 8: 3, 5: 1, 4: 1}, 3) == {
        9: {9: 1, 8: 1},
        8: {8: 2},
        5: {5: 1, 4: 1},
    }


def test_configuration_lp_is_optimal_on_best_fit_worst_case():
    counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_bins(best_fit_decreasing([], counts, 1000)) == 1100
    assert sum(
        copies for _, copies in solve_configuration_lp(counts, 1000)
    ) == pytest.approx(900, abs=0.1)
    assert count_bins(plan_bins(counts, 1000, 5, 0.2)) == 900


def test_plan_fills_gaps_left_by_coarse_rounding():
    lengths = np.random.default_rng(0).integers(20, 700, 20_000)
    plan = plan_bins(Counter(lengths.tolist()), 1024, 16, 0.25)
    assert count_bins(plan) <= 1.002 * lengths.sum() / 1024


def test_edge_case_documents_round_trip_through_packing(spark):
    capacity = 128
    tokenizer = Tokenizer.from_file(str(get_tokenizer_file()))
    rows = make_edge_case_rows() + [
        (100 + n, " a" * n, "aa") for n in (126, 127, 128, 255)
    ]
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1

    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_file(), 2, capacity
    )
    packed_df = pack_pieces(pieces_df, PackingConfig(capacity))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    spans_by_sequence = defaultdict(list)
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert crc32(ids.astype("<u4")) == row.ids_crc32
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert actual == expected
    for sequence_id, spans in spans_by_sequence.items():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, len(sequences[sequence_id])] == [0, *accumulate(lengths)]
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == capacity and len(sizes) <= 1.01 * sum(sizes) / capacity


def test_leaves_invalid_lengths_unassigned_and_preserves_extra_columns(spark):
    lengths = [4, 4, None, 0, 9]
    schema = "length int, offset int, rank int, row int"
    pieces_df = make_df(spark, schema, [(n, 7, 7, 7) for n in lengths])
    unassigned_rows = [(length, 7, 7, None, None) for length in lengths[2:]]
    assert rows_of(pack_pieces(pieces_df, PackingConfig(8))) == Counter(
        [(4, 7, 7, 0, 0), (4, 7, 7, 0, 4), *unassigned_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), get_tokenizer_file(), 2)
    ).isEmpty()
