"""Sequence packing tests: each token is in exactly one piece, sequences are contiguous, and padding is minimal."""

import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import make_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    read_column_as_dict,
    generate_text,
    add_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)


@pytest.fixture(scope="module")
def byte_tokenizer():
    return queries.load_tokenizer(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(byte_tokenizer):
    reference_tokenizer = Tokenizer.from_str(byte_tokenizer.source)

    def encode_to_bytes(text: str | None) -> bytes:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode_to_bytes


def concat_contiguous_pieces(pieces: list[tuple[int, int, bytes]]) -> dict[int, bytes]:
    """Concatenate (key, offset, token IDs) pieces per document or sequence, asserting that they are contiguous."""
    ids_by_key = defaultdict(bytes)
    for key, offset, ids in sorted(pieces):
        assert ids and 4 * offset == len(ids_by_key[key])
        ids_by_key[key] += ids
    return ids_by_key


def test_packs_sample_losslessly_with_minimal_padding(spark, sample_dir, ids_of):
    ids = {
        doc_id: ids_of(text)
        for doc_id, text in read_column_as_dict(sample_dir, "documents", "text").items()
    }
    document_pieces, sequence_pieces = [], []
    for doc_id, start, length, checksum, total, sequence_id, offset in rows(
        queries.packed_pieces(spark, sample_dir)
    ):
        piece = ids[doc_id][4 * start : 4 * (start + length)]
        assert (4 * length, checksum, 4 * total) == (
            len(piece),
            zlib.crc32(piece),
            len(ids[doc_id]),
        )
        document_pieces.append((doc_id, start, piece))
        sequence_pieces.append((sequence_id, offset, piece))
    assert concat_contiguous_pieces(document_pieces) == ids
    lengths = [
        len(sequence) // 4
        for sequence in concat_contiguous_pieces(sequence_pieces).values()
    ]
    assert max(lengths) == 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)


def test_packs_edge_case_rows_across_partitions(spark, byte_tokenizer, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(80))]
    docs = make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [*enumerate(texts), (None, "no id"), (3, texts[3]), (4, None)],
    ).repartition(5)
    pieces = pack_documents(
        add_conflicting_columns(docs, "start", "offset"),
        byte_tokenizer,
        sequence_length=96,
        open_sequences=3,
    )
    assert concat_contiguous_pieces(
        rows(pieces, "doc_id", "start", "token_ids")
    ) == dict(enumerate(map(ids_of, texts)))

    sequences = concat_contiguous_pieces(
        rows(pieces, "sequence_id", "offset", "token_ids")
    )
    padded = [
        (
            key,
            len(ids) // 4,
            ids if len(ids).bit_count() == 1 else ids.ljust(4 * 96, b"\0"),
        )
        for key, ids in sequences.items()
    ]
    assert_rows(assemble_sequences(pieces, sequence_length=96), padded)


def test_power_of_two_length_sequence_is_not_padded(spark, byte_tokenizer):
    sequences = assemble_sequences(
        pack_documents(make_documents(spark, 4 * [None]), byte_tokenizer)
    )
    assert rows(sequences, "n_tokens", "token_ids") == [(4, bytes(16))]


def test_empty_input_returns_no_pieces(spark, byte_tokenizer):
    assert pack_documents(make_documents(spark, []), byte_tokenizer).isEmpty()


def drain_packer_rows(packer: BestFitPacker) -> list[tuple]:
    return [row for columns in packer.take_rows() for row in zip(*columns)]


def test_packer_uses_best_fit_and_evicts_fullest_sequence():
    packer = BestFitPacker(
        sequence_length=10, open_sequences=2, max_padding=10, first_id=0
    )
    for doc_id, length in enumerate([5, 7, 2, 6]):
        packer.add(Piece(doc_id, 0, length, bytes(4 * length)))
    assert [(doc_id, offset) for doc_id, *_, offset in drain_packer_rows(packer)] == [
        (1, 0),
        (2, 7),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 3))
def test_buffer_size_and_padding_are_bounded(lengths, open_sequences, max_padding):
    packer, output_rows = BestFitPacker(32, open_sequences, max_padding, first_id=0), []
    for doc_id, length in enumerate(lengths):
        packer.add(Piece(doc_id, 0, length, bytes(4 * length)))
        output_rows += drain_packer_rows(packer)
        assert (
            sum(lengths[: doc_id + 1]) - sum(len(row[3]) // 4 for row in output_rows)
            <= 32 * open_sequences
        )
    packer.close_all()
    output_rows += drain_packer_rows(packer)
    documents = concat_contiguous_pieces(
        [(doc_id, start, ids) for doc_id, start, _, ids, _, _ in output_rows]
    )
    assert [len(ids) // 4 for ids in documents.values()] == lengths
    sequences = concat_contiguous_pieces(
        [(sequence_id, offset, ids) for *_, ids, sequence_id, offset in output_rows]
    )
    paddings = sorted(32 - len(ids) // 4 for ids in sequences.values())
    assert all(padding >= 0 for padding in paddings) and all(
        padding <= max_padding for padding in paddings[:-1]
    )
