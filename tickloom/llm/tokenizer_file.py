"""Loading and pre-tokenization for byte-level BPE tokenizers in the JSON format of the ``tokenizers`` library.

A pre-token is a word, number or run of punctuation, and tokens never cross pre-token boundaries. A corpus has few
distinct pre-tokens, so the operators pre-tokenize whole batches and run the expensive BPE merges only once for each.
"""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tickloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    dictionary_encode_slices,
    flatten_bytes,
    concat_ranges,
    run_start_mask,
)

# Split pattern and normalizers for tokenizers that remove whitespace, as they appear in the tokenizer files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# In a byte-level vocabulary, printable bytes map to themselves and the rest map to code points starting at 256.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_CODE_POINTS = {
    byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTABLE))
}
BYTE_ALPHABET = "".join(
    chr(_NON_PRINTABLE_CODE_POINTS.get(byte, byte)) for byte in range(256)
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}

# Below the combining marks (U+0300), NFC is a no-op and lowercasing is consistent across Unicode versions.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")
_MAX_CACHED_PRE_TOKENS = 400_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``codes`` index into ``distinct``, and ``bounds`` holds the per-text offsets."""

    codes: np.ndarray
    distinct: np.ndarray
    bounds: np.ndarray


def to_byte_alphabet(pre_token: bytes) -> str:
    """Convert a pre-token to the vocabulary's byte-level alphabet."""
    return pre_token.decode("latin-1").translate(BYTE_ALPHABET)


class TokenizerFile:
    """A tokenizer definition that is loaded on the driver and serialized to the executors with the job.

    Two configurations are supported: one preserves the text and attaches a space to the following word, and the other
    lowercases the text and removes whitespace. Special tokens are recognized in the text, matching the library default.
    """

    def __init__(self, path: str | os.PathLike):
        self.source = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.source)
        self.drops_spaces = _removes_whitespace(config)
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        self._classes: dict[str, int] = {}

    def library_merges(self) -> Callable[[bytes], list[int]]:
        """Return a function that encodes one non-special pre-token to token IDs using the library's BPE model."""
        model = Tokenizer.from_str(self.source).model
        # Disable the cache: it outlives the model, so reused workers would leak memory. Callers cache their own results.
        model._resize_cache(0)
        return lambda pre_token: [
            token.id for token in model.tokenize(to_byte_alphabet(pre_token))
        ]

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize non-null texts. Each special token becomes a separate pre-token."""
        split_texts = [
            self._special.split(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        is_special = np.array(
            [i % 2 for parts in split_texts for i in range(len(parts))], bool
        )
        parts = [
            part if i % 2 else self._normalized(part)
            for parts in split_texts
            for i, part in enumerate(parts)
        ]
        data, part_offsets = flatten_bytes(pa.array(parts, pa.large_binary()))

        classes = self._classify(data)
        split_mask = self._cuts(data, classes, part_offsets)
        split_mask[
            concat_ranges(
                part_offsets[:-1][is_special] + 1, np.diff(part_offsets)[is_special] - 1
            )
        ] = False
        boundaries = np.flatnonzero(split_mask)
        starts, ends = boundaries[:-1], boundaries[1:]
        if self.drops_spaces:
            is_non_space = classes[starts] != _SPACE
            starts = starts[is_non_space]
            ends = ends[is_non_space]
        text_offsets = part_offsets[
            lengths_to_offsets([len(parts) for parts in split_texts])
        ]
        return PreTokens(
            *dictionary_encode_slices(data, starts, ends),
            np.searchsorted(starts, text_offsets),
        )

    def _normalized(self, part: bytes) -> bytes:
        if not self.drops_spaces:
            return part
        if _NON_LATIN_PATTERN.search(text := part.decode()):
            return (
                normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
                .normalize_str(text)
                .encode()
            )
        return text.lower().encode()

    def _cuts(
        self, data: np.ndarray, classes: np.ndarray, part_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of split points, with one entry before each byte and one after the last."""
        is_part_boundary = np.zeros(len(data) + 1, bool)
        is_part_boundary[part_offsets] = True
        split_mask = np.append(run_start_mask(classes), True) | is_part_boundary
        if self.drops_spaces:
            split_mask[:-1] |= (classes == _NUMBER) & (data & 0xC0 != 0x80)
        else:
            # Split off the last whitespace character before a word, and attach it to the word if it is a space.
            last_space = np.flatnonzero(
                (classes == _SPACE) & split_mask[1:] & ~is_part_boundary[1:]
            )
            split_mask[last_space + 1] = data[last_space] != ord(" ")
            while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
                last_space -= is_continuation
            split_mask[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[~is_part_boundary[matches + offset]]
                matches = matches[data[matches + offset] == contraction[offset]]
            split_mask[matches + 1], split_mask[matches + len(contraction)] = (
                False,
                True,
            )
        return split_mask

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        ascii_classes = bytes(self._class_of(chr(byte)) for byte in range(128))
        classes = np.frombuffer(
            bytearray(data).translate(ascii_classes + bytes(128)), np.uint8
        )
        multibyte_indices = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[multibyte_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        multibyte_classes = np.array(
            [self._class_of(chr(code_point)) for code_point in distinct], np.uint8
        )[inverse]
        classes[multibyte_indices] = multibyte_classes[
            np.cumsum(data[multibyte_indices] >= 0xC0) - 1
        ]
        return classes

    def _class_of(self, character: str) -> int:
        """Classify a character with the library's regex engine, because its Unicode version differs from Python's."""
        if character not in self._classes:
            matching_classes = (
                char_class
                for char_class, pattern in _CLASS_PATTERNS.items()
                if not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(
                    character
                )
            )
            self._classes[character] = next(matching_classes, _OTHER)
        return self._classes[character]


class Encoder:
    """Encodes batches of texts to token IDs, using a per-pre-token merge function and a bounded cache of its results."""

    def __init__(self, tokenizer: TokenizerFile, merge: Callable[[bytes], list[int]]):
        self._tokenizer, self._merge = tokenizer, merge
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs, packed as little-endian unsigned 32-bit integers."""
        if len(self._known) > _MAX_CACHED_PRE_TOKENS:
            self._known.clear()
        codes, distinct, offsets = self._tokenizer.pre_tokens(texts)
        get_cached = self._known.get
        encoded = pa.array(
            [get_cached(pre_token) or self._learn(pre_token) for pre_token in distinct],
            pa.large_binary(),
        )
        data, byte_offsets = flatten_bytes(encoded.take(codes))
        return to_binary_array(data, byte_offsets[offsets])

    def _learn(self, pre_token: bytes) -> bytes:
        special_tokens = self._tokenizer.specials
        token_ids = (
            [special_tokens[pre_token]]
            if pre_token in special_tokens
            else self._merge(pre_token)
        )
        packed = b"".join([token_id.to_bytes(4, "little") for token_id in token_ids])
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            self._known[pre_token] = packed
        return packed


def _removes_whitespace(config: dict) -> bool:
    """Return whether the tokenizer removes whitespace.

    Raises ``ValueError`` for anything but the two supported configurations, to avoid producing incorrect token IDs.
    """
    model = config["model"]
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_standard_bpe = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (last_step.get("type"), last_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
    if (
        is_standard_bpe
        and not split_steps
        and not normalizer
        and last_step["use_regex"]
    ):
        return False
    is_uncased = (normalizer or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
    if (
        is_standard_bpe
        and split_steps == [_WORD_SPLIT]
        and is_uncased
        and not last_step["use_regex"]
    ):
        return True
    raise ValueError(
        "the tokenizer isn't a byte-level BPE with one of the two known ways of splitting text"
    )
