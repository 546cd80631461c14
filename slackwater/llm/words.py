"""Tokenize texts by encoding each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from slackwater.llm.arrays import binary_array, lengths_to_offsets, concat_ranges

# Flattened token ids, and the offsets that delimit each encoded text or word.
Encoded = tuple[np.ndarray, np.ndarray]

WORDS_PER_GATHER = 1 << 16


def encode_by_word(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode_words: Callable[[pa.Array], Encoded],
) -> Encoded:
    """Encode the texts in ``data``, splitting at word boundaries that no token can cross."""
    boundaries = np.append(is_word_start, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    words = binary_array(data, boundaries).dictionary_encode()
    ids, id_offsets = encode_words(words.dictionary)
    word_idx = words.indices.to_numpy()
    token_counts = np.diff(id_offsets)
    batches = np.split(
        word_idx, range(WORDS_PER_GATHER, len(word_idx), WORDS_PER_GATHER)
    )
    token_ids = np.concatenate(
        [
            ids[concat_ranges(id_offsets[batch], token_counts[batch])]
            for batch in batches
        ]
    )
    return (
        token_ids,
        lengths_to_offsets(token_counts[word_idx])[
            np.searchsorted(boundaries, offsets)
        ],
    )
