import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slackwater.llm.bin_slack import solve_subset_sum, pack_windows
from slackwater.llm.byte_bpe import ByteBpe, read_byte_bpe
from slackwater.llm.packing import assemble_sequences, pack_documents
from slackwater.llm.reports import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, prose

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "the",
    "'s",
    "'",
    "7",
    ".",
    "é",
    " ",
    " ",
    "\x85",
    "漢",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    return ByteBpe(read_byte_bpe(resolve_tokenizer_path(BYTE_BPE_FILE)))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(plain_ids, by_word, texts):
    ids, offsets = by_word.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_finds_largest_total_within_capacity(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    choices = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def test_finds_exact_fit_where_greedy_packing_fails():
    pieces = [(index, 0, length) for index, length in enumerate([5, 4, 4, 3, 2, 2])]
    windows = pack_windows(pieces, capacity=10, max_slack=10)
    assert [sorted(piece[2] for piece in window) for window in windows] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_packs_each_token_exactly_once_into_contiguous_sequences(spark, plain_ids):
    rng = random.Random(9)
    rows = edge_case_rows() + [
        (100 + n, prose(rng, rng.randrange(1, 200))) for n in range(400)
    ]
    docs_df = documents(spark, rows, extra=("ids", "partition", "offset"))
    packed_df = pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), capacity=256, pool_bytes=60_000
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)

    expected = Counter()
    for doc_id, text in rows:
        ids = plain_ids(text) + [0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    actual = Counter()
    sequence_bytes = defaultdict(bytes)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        assert (4 * piece.offset, piece.length) == (
            len(sequence_bytes[piece.sequence_id]),
            len(ids),
        )
        sequence_bytes[piece.sequence_id] += piece.ids
    assert actual == expected
    assert max(map(len, sequence_bytes.values())) == 4 * 256
    assert expected.total() > 0.99 * 256 * len(sequence_bytes)

    for sequence in assemble_sequences(packed_df, capacity=256, pad_id=7).collect():
        num_tokens = sum(sequence.lengths)
        padding = 0 if num_tokens.bit_count() == 1 else 256 - num_tokens
        assert (
            sequence.ids
            == sequence_bytes.pop(sequence.sequence_id) + b"\7\0\0\0" * padding
        )
    assert not sequence_bytes


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE)
        ).count()
        == 0
    )
