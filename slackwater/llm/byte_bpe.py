"""Fast encoding with a byte-level BPE model in the ``tokenizers`` JSON format."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from slackwater.llm.arrays import binary_array, lengths_to_offsets, text_bytes
from slackwater.llm.words import Encoded, encode_by_word

SPACE = 0x20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
WORDS_PER_CALL = 200


def read_byte_bpe(path: str) -> str:
    """Return a tokenizer file's JSON after validating that tokens cannot span word boundaries."""
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not splits_words or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves its text unchanged"
        )
    return tokenizer_json


class ByteBpe:
    """Produces the same token IDs as the tokenizer, treating special tokens as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._visible = np.arange(256) > SPACE
        self._visible[UNICODE_SPACE_LEAD_BYTES] = False

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode ``texts``, which must have no nulls."""
        data, offsets = text_bytes(texts)
        return encode_by_word(data, offsets, self._opens_word(data), self._encode_words)

    def _opens_word(self, data: np.ndarray) -> np.ndarray:
        """Mark word starts: a space followed by a visible character always starts a token."""
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-1] = (data[:-1] == SPACE) & self._visible[data[1:]]
        return is_word_start

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode words in concatenated chunks and recover word offsets from token byte lengths."""
        data, offsets = text_bytes(words)
        is_chunk_boundary = ~np.append(self._opens_word(data), False)[offsets]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        is_chunk_boundary[:-1] |= np.diff(offsets) == 1
        token_ids = []
        for chunk in (
            binary_array(data, offsets[is_chunk_boundary]).cast(pa.string()).to_pylist()
        ):
            token_ids += self._tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )[0].ids
        token_ids = np.array(token_ids, np.uint32)
        return token_ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )
