"""Line-level text features that apply to any language with whitespace-separated words."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slackwater.llm.arrays import lengths_to_offsets, run_start_mask, text_bytes

# A line's bytes are counted by these classes. All other ASCII bytes count as symbols.
BYTE_CLASSES = {
    "symbol": b"",
    "letter": ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capital": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": whitespace.encode(),
    "punctuation": b".,;:?'\"()-",
    "continuation": bytes(range(0x80, 0xC0)),
}
SENTENCE_ENDS = list(b".?!\"'")
SHORT_WORD_BYTES = 3
# Added to the line length to smooth character ratios, which are noisy for short lines.
DAMPING = 20
NUM_BASE_FEATURES = 19
NUM_FEATURES = 3 * NUM_BASE_FEATURES


@dataclass(frozen=True)
class Lines:
    """The concatenated lines of several texts, with ``offsets`` marking the text boundaries.

    ``weights`` holds each line's visible character count. ``features`` holds the features of the
    line itself, the previous line and the next line.
    """

    offsets: np.ndarray
    weights: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split non-null texts on line feeds and extract features. An empty text has one line."""
        split = pc.split_pattern(texts, "\n")
        lines = split.flatten()
        offsets = lengths_to_offsets(split.value_lengths().to_numpy())
        num_visible, char_features = _character_features(lines)
        doc_idx = split.value_parent_indices().to_numpy().astype(np.int64)
        line_keys = doc_idx << 32 | lines.dictionary_encode().indices.to_numpy()
        _, key_idx, occurrences = np.unique(
            line_keys, return_inverse=True, return_counts=True
        )
        dup_ratio = 1 - 1 / occurrences[key_idx]
        base = np.column_stack(
            [num_visible > 0, *char_features, *_word_features(lines), dup_ratio]
        )
        base[num_visible == 0] = 0

        previous = np.roll(base, 1, axis=0)
        following = np.roll(base, -1, axis=0)
        previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
        return cls(
            offsets,
            num_visible,
            np.hstack([base, previous, following], dtype=np.float32),
        )


def _character_features(lines: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    data, offsets = text_bytes(lines)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    bin_idx = np.repeat(np.arange(len(lines)) * len(BYTE_CLASSES), np.diff(offsets))
    bin_idx += byte_to_class[data]
    histogram = np.bincount(bin_idx, minlength=len(lines) * len(BYTE_CLASSES))
    counts = dict(zip(BYTE_CLASSES, histogram.reshape(len(lines), -1).T))

    num_chars = np.diff(offsets) - counts["continuation"]
    ratio_classes = ("symbol", "capital", "digit", "space", "punctuation")
    ratios = [counts[name] / (num_chars + DAMPING) for name in ratio_classes]
    ends_sentence = np.isin(np.append(data, 0)[offsets[1:] - 1], SENTENCE_ENDS)
    return num_chars - counts["space"], [
        *ratios,
        np.log1p(num_chars),
        np.log1p(counts["symbol"]),
        counts["symbol"] / np.maximum(num_chars, 1),
        ends_sentence,
    ]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
    words = split.flatten()
    num_words = split.value_lengths().to_numpy()
    line_idx = split.value_parent_indices().to_numpy().astype(np.int64)
    keys = line_idx << 32 | words.dictionary_encode().indices.to_numpy()
    word_lengths = pc.binary_length(words).to_numpy()

    def sum_by_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx, values, minlength=len(lines))

    adjacent_repeats = sum_by_line(~run_start_mask(keys))
    repeats = sum_by_line(~run_start_mask(np.sort(keys)))
    num_short_words = sum_by_line(word_lengths <= SHORT_WORD_BYTES)
    return [
        np.log1p(num_words),
        np.log1p(sum_by_line(word_lengths) / num_words),
        num_short_words / (num_words + 2),
        np.log1p(num_short_words),
        adjacent_repeats / (num_words + 2),
        np.log1p(adjacent_repeats),
        repeats / (num_words + 2),
        (repeats / (num_words + 2)) ** 2,
    ]
