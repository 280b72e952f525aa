"""BPE encoding and decoding with a deterministic finite automaton (DFA) whose transitions are tokens.

The DFA accepts exactly the token sequences that BPE can produce (Berglund, Martens and van der Merwe,
"Constructing a BPE tokenization DFA", 2024). Each word matches exactly one path, so encoding searches for that path
and decoding concatenates its transition labels. Merge rules are never applied to the text itself.
"""

import json
from array import array
from bisect import bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_binary_array, flatten_bytes
from tickloom.llm.batches import Columns, sanitize_text, with_batch_columns
from tickloom.llm.tokenizer_file import (
    BYTE_ALPHABET,
    Encoder,
    TokenizerFile,
    to_byte_alphabet,
)

# Sentinel for the vocabulary's end-of-word suffix. The byte alphabet contains no space, so it can't collide.
_WORD_END = " "


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize ``text`` into a binary ``token_ids`` column of little-endian unsigned 32-bit integers.

    No special tokens are added, and null or empty text produces no ids. Rows are encoded independently, so duplicates
    are preserved and an empty table stays empty. Other columns pass through; an existing ``token_ids`` is replaced.
    """
    encoder = _make_encoder(tokenizer)
    return with_batch_columns(
        docs, [sanitize_text()], "token_ids binary", lambda texts: [encoder(texts)]
    )


def decode(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A byte-level decoder restores the bytes, replacing invalid UTF-8 with U+FFFD. If the tokenizer has no decoder,
    tokens are joined with spaces. Null ``token_ids`` decode to an empty string, and unknown ids are skipped.
    """
    decoder = _make_decoder(tokenizer)
    return with_batch_columns(
        df, [F.col("token_ids")], "decoded string", lambda ids: [decoder(ids)]
    )


def round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return the result of `encode` followed by `decode`, using one Python worker per task instead of two."""
    encoder = _make_encoder(tokenizer)
    decoder = _make_decoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> Columns:
        return [ids := encoder(texts), decoder(ids)]

    return with_batch_columns(
        docs, [sanitize_text()], "token_ids binary, decoded string", encode_and_decode
    )


def _make_encoder(tokenizer: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    return Encoder(
        tokenizer, TokenAutomaton(json.loads(tokenizer.source)["model"]).path
    ).encode


def _make_decoder(tokenizer: TokenizerFile) -> Callable[[pa.Array], list[str]]:
    labels, separator = _arc_labels(tokenizer)

    def decode_batch(packed_ids: pa.Array) -> list[str]:
        data, offsets = flatten_bytes(packed_ids)
        label_bytes, label_offsets = flatten_bytes(
            labels.take(data.view("<u4").clip(max=len(labels) - 1))
        )
        raw_texts = to_binary_array(
            label_bytes, label_offsets[offsets // 4]
        ).to_pylist()
        return [
            raw_text.removeprefix(separator).decode(errors="replace")
            for raw_text in raw_texts
        ]

    return decode_batch


class TokenAutomaton:
    """Tokenization DFA for a BPE model, compiled one merge rule at a time.

    It starts as a single state with a self-loop for each base token. The gadget for a merge ``left right`` adds a
    transition for the merged token alongside every path ``left right``, then redirects the ``left`` transitions to a
    copy of their target state with no ``right`` transition. As a result, all transitions for a token share one target
    state, and each state is defined by its forbidden transitions.

    Tokens later formed by merging ``right`` with a following token are also forbidden in that state. Tokens are ordered
    so that these form a contiguous range, which reduces each row of the transition table to a few integers.
    """

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        base_tokens = [
            vocabulary[char + end]
            for end in {"", suffix or ""}
            for char in BYTE_ALPHABET
        ]
        self._column, range_ends = _token_order(base_tokens, merges)
        self._target = dict.fromkeys(base_tokens, 0)
        self._lacking = {0: array("I")}
        for state, (left, right, merged) in enumerate(merges, start=1):
            self._add_gadget(state, left, right, merged, range_ends[right])
            range_ends[left] = self._column[merged]
        self._lacking = {
            state: self._lacking[state] for state in {0, *self._target.values()}
        }

        self._word_end = _WORD_END if suffix else ""
        self._token_of = {
            (
                label.removesuffix(suffix) + _WORD_END
                if suffix and label.endswith(suffix)
                else label
            ): token
            for label, token in vocabulary.items()
            if token in self._target
        }
        self._longest = max(map(len, self._token_of))

    def path(self, pre_token: bytes) -> list[int]:
        """Return the token ids on a word's unique path, using longest-match-first search with backtracking.

        Each prefix also has a unique path, so no position is reached twice and the search runs in linear time.
        """
        word = to_byte_alphabet(pre_token) + self._word_end
        get_token = self._token_of.get
        column = self._column
        target = self._target
        forbidden = self._lacking
        stack: list[tuple[int, int, int]] = []
        state = 0
        start = 0
        end = min(len(word), self._longest)
        while start < len(word):
            if end == start:
                end, (_, state, start) = start - 1, stack.pop()
            elif (token := get_token(word[start:end])) is None or bisect_right(
                forbidden[state], column[token]
            ) % 2:
                end -= 1
            else:
                stack.append((token, state, start))
                state = target[token]
                start = end
                end = min(len(word), end + self._longest)
        return [token for token, _, _ in stack]

    def _add_gadget(
        self, new_state: int, left: int, right: int, merged: int, range_end: int
    ) -> None:
        """Add a merge rule to the DFA. Each table row stores the boundaries of its state's forbidden column ranges."""
        if left not in self._target or right not in self._target:
            return
        row = self._lacking[self._target[left]]
        range_start = self._column[right]
        first = bisect_right(row, range_start)
        last = bisect_right(row, range_end)
        if first % 2:
            return
        boundaries = array("I", [range_start] if last % 2 else [range_start, range_end])
        self._lacking[new_state] = row[:first] + boundaries + row[last:]
        self._target[merged] = self._target[right]
        self._target[left] = new_state


def _token_order(
    base_tokens: list[int], merges: list[tuple[int, int, int]]
) -> tuple[dict[int, int], dict[int, int]]:
    """Assign each token a transition table column by preorder traversal of the merge forest.

    A merged token is a child of its left token, and the most recent merges are visited first. Also returns the
    exclusive end of the column range covered by each token's subtree.
    """
    children: dict[int, list[int]] = {base_token: [] for base_token in base_tokens}
    for left, right, merged in merges:
        if left not in children or right not in children or merged in children:
            raise ValueError(
                "every merge must make a new token from letters or the tokens of earlier merges"
            )
        children[left].append(merged)
        children[merged] = []
    columns, stack = {}, sorted(base_tokens)
    while stack:
        columns[token := stack.pop()] = len(columns)
        stack += children[token]
    range_ends: dict[int, int] = {}
    for token in reversed(columns):
        range_ends[token] = (
            range_ends[children[token][0]] if children[token] else columns[token] + 1
        )
    return columns, range_ends


def _arc_labels(tokenizer: TokenizerFile) -> tuple[pa.Array, bytes]:
    """Return each id's separator-prefixed label, and the separator. A trailing empty label handles unknown ids."""
    config = json.loads(tokenizer.source)
    decoder = (config["decoder"] or {}).get("type")
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"the decoder {decoder} isn't supported")
    separator = b"" if decoder else b" "
    char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
    token_bytes = {
        token: (
            label.translate(char_to_byte).encode("latin-1")
            if decoder
            else label.encode()
        )
        for label, token in config["model"]["vocab"].items()
    }
    token_bytes |= {token: content for content, token in tokenizer.specials.items()}
    labels = [
        separator + token_bytes[token] if token in token_bytes else b""
        for token in range(max(token_bytes) + 2)
    ]
    return pa.array(labels, pa.large_binary()), separator
