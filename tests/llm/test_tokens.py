"""Pre-tokenization, token counting, encoding and decoding tests, checked against the tokenizers library."""

import json
import struct
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.building import make_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    read_column_as_dict,
    generate_text,
    make_invalid_utf8_document,
    add_conflicting_columns,
)
from tickloom.llm import bpe, queries
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.tokenizer_file import BYTE_ALPHABET, Encoder, TokenizerFile
from tickloom.schemas import BINARY, nullable_fields

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
FRAGMENTS = [
    *"'' \n\t\xa0\x1c\x85stdmA1.\xb2\xe9",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
]


def reference_token_ids(reference_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="session")
def encoder(tokenizer):
    return Encoder(
        tokenizer, bpe.TokenAutomaton(json.loads(tokenizer.source)["model"]).path
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        packed(reference_token_ids(library, text)) for text in texts
    ]


def test_latin_lowercasing_and_character_classes_match_reference(encoder, library):
    texts = [f"a{chr(code)}b {chr(code)}1 .{chr(code)}" for code in range(0x400)]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        packed(reference_token_ids(library, text)) for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0), st.integers(0)), max_size=14))
def test_automaton_matches_reference_bpe_for_arbitrary_merges(merge_indices):
    tokens, merges = ["a", "b"], []
    for left, right in merge_indices:
        if (
            "".join(pair := (tokens[left % len(tokens)], tokens[right % len(tokens)]))
            not in tokens
        ):
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: token_id for token_id, token in enumerate([*BYTE_ALPHABET, *tokens[2:]])
    }
    automaton = bpe.TokenAutomaton({"vocab": vocabulary, "merges": merges})
    model = BPE(vocabulary, merges)
    for word in map("".join, product("ab", repeat=8)):
        assert automaton.path(word.encode()) == [
            token.id for token in model.tokenize(word)
        ]


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, library):
    input_rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    docs = add_conflicting_columns(
        make_dataframe(spark, DOCUMENT_SCHEMA, input_rows), "token_ids", "decoded"
    )
    actual = rows(
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
        "doc_id",
        "token_ids",
        "decoded",
    )
    assert actual == rows(
        bpe.round_trip(docs, tokenizer), "doc_id", "token_ids", "decoded"
    )
    encoded = [
        (doc_id, reference_token_ids(library, text)) for doc_id, text in input_rows
    ]
    assert_rows(
        actual,
        [
            (key, packed(ids), library.decode(ids, skip_special_tokens=False))
            for key, ids in encoded
        ],
    )


def test_decodes_null_unknown_and_partial_ids(spark, tokenizer, library):
    cases = [[], [64, 4_000_000_000, 65], [127], list(range(0, 49_000, 97))]
    ids = make_dataframe(
        spark, nullable_fields(token_ids=BINARY), [(None,), *zip(map(packed, cases))]
    )
    expected = [
        ("",),
        *((library.decode(case, skip_special_tokens=False),) for case in cases),
    ]
    assert_rows(rows(bpe.decode(ids, tokenizer), "decoded"), expected)


@pytest.mark.parametrize("broadcast", [0, 50])
def test_token_counts_are_independent_of_broadcast_size(
    spark, tokenizer, library, broadcast
):
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3]), (4, None)],
    )
    actual = count_tokens(
        add_conflicting_columns(docs, "n_tokens", "pre_token"),
        tokenizer,
        broadcast_pre_tokens=broadcast,
    )
    assert_rows(
        actual,
        [
            (
                doc_id,
                len((text or "").encode()),
                len(reference_token_ids(library, text)),
            )
            for doc_id, text in enumerate(TEXTS)
        ],
    )


def test_handles_empty_input_and_invalid_utf8(spark, tokenizer, library):
    assert count_tokens(make_documents(spark, []), tokenizer).isEmpty()
    assert bpe.decode(
        bpe.encode(make_documents(spark, []), tokenizer), tokenizer
    ).isEmpty()
    expected = packed(reference_token_ids(library, "a \N{REPLACEMENT CHARACTER}"))
    assert rows(
        bpe.encode(make_invalid_utf8_document(spark), tokenizer), "token_ids"
    ) == [(expected,)]


def test_rejects_unsupported_tokenizer_config(tokenizer, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(tokenizer.source) | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="known ways"):
        TokenizerFile(tmp_path / "other.json")


def test_sample_token_counts_match_reference(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_str(
        queries.load_tokenizer(queries.BYTE_TOKENIZER).source
    )
    texts = read_column_as_dict(sample_dir, "documents", "text")
    sizes = [
        (
            doc_id,
            len(text.encode()),
            len(reference_token_ids(reference_tokenizer, text)),
        )
        for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.token_counts(spark, sample_dir), [(*row, row[2] > 512) for row in sizes]
    )


def test_sample_round_trip_matches_reference(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_str(
        queries.load_tokenizer(queries.WORD_TOKENIZER).source
    )
    expected = []
    for doc_id, text in read_column_as_dict(sample_dir, "documents", "text").items():
        decoded = reference_tokenizer.decode(
            ids := reference_token_ids(reference_tokenizer, text),
            skip_special_tokens=False,
        )
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed(ids)).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected)
