"""Count tokens per document without materializing token IDs.

A text's token count is the sum of the subword counts of its pre-tokens. Subword counts are computed once per distinct
pre-token in the corpus, joined to the per-document pre-token frequencies, and summed. To avoid join skew, a bounded
number of the most frequent pre-tokens (the hot keys) are broadcast, and only the rest are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_list_array,
    flatten_bytes,
    offsets_to_segment_ids,
    segment_sums,
)
from tickloom.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    deduplicate_by_id,
    sanitize_text,
)
from tickloom.llm.tokenizer_file import TokenizerFile
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import materialize, scratch_tables

_PARTIAL_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token: binary, frequency: long>>"
_MAX_BROADCAST_PRE_TOKEN_LENGTH = 32
_BINS_PER_DOUBLING = 8


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, *, broadcast_pre_tokens: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document's ``text``, with no special tokens added.

    At most ``broadcast_pre_tokens`` pre-tokens of up to 32 bytes are broadcast. This limit does not affect the result.

    Null texts are treated as empty and have zero tokens. Rows with a null ID are dropped, and for duplicate IDs the
    maximum text is used. Other columns are ignored, and empty input gives empty output.
    """
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        batch_frequencies = map_batches(
            texts.select("text"),
            "pre_token binary, uses long",
            partial(_count_pre_tokens, tokenizer),
        )
        corpus_frequencies = batch_frequencies.groupBy("pre_token").agg(
            F.sum("uses").alias("uses")
        )
        schema = "pre_token binary, uses long, pieces long"
        vocabulary = checkpoint(
            map_partitions(
                corpus_frequencies, schema, partial(_count_subword_tokens, tokenizer)
            )
        )

        frequent = docs.sparkSession.sparkContext.broadcast(
            _get_frequent_token_counts(vocabulary, broadcast_pre_tokens)
        )
        partial_counts = checkpoint(
            map_batches(
                texts,
                _PARTIAL_COUNTS_SCHEMA,
                partial(_compute_document_counts, tokenizer, frequent),
            )
        )
        frequent.unpersist()

        rare_df = salted_join(
            partial_counts.select("doc_id", F.inline("rare")),
            vocabulary.drop("uses"),
            ["pre_token"],
        )
        rare_counts = rare_df.select(
            "doc_id", F.lit(0), F.col("frequency") * F.col("pieces")
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")]
        return materialize(
            partial_counts.drop("rare")
            .union(rare_counts)
            .groupBy("doc_id")
            .agg(*agg_exprs)
        )


def _get_frequent_token_counts(
    vocabulary: DataFrame, max_entries: int
) -> dict[bytes, int]:
    """Return subword counts for up to ``max_entries`` of the most frequent short pre-tokens.

    The frequency cutoff is taken from a histogram to avoid sorting the vocabulary.
    """
    frequency_bin = F.floor(_BINS_PER_DOUBLING * F.log2("uses"))
    candidates_df = vocabulary.filter(
        F.length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_LENGTH
    )
    histogram = sorted(
        candidates_df.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bin_id
            for (bin_id, _), count in zip(histogram, cumulative_counts)
            if count > max_entries
        ),
        -1,
    )
    frequent_table = candidates_df.filter(frequency_bin > cutoff).toArrow()
    return dict(
        zip(
            frequent_table["pre_token"].to_pylist(),
            frequent_table["pieces"].to_pylist(),
        )
    )


def _count_pre_tokens(tokenizer: TokenizerFile, texts: pa.Array) -> Columns:
    codes, distinct, _ = tokenizer.pre_tokens(texts)
    return [distinct, np.bincount(codes)]


def _count_subword_tokens(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    merge = tokenizer.library_merges()
    for batch in batches:
        pre_tokens = batch["pre_token"].to_pylist()
        yield [
            *batch.columns,
            [
                1 if pre_token in tokenizer.specials else len(merge(pre_token))
                for pre_token in pre_tokens
            ],
        ]


def _compute_document_counts(
    tokenizer: TokenizerFile, frequent: Broadcast, ids: pa.Array, texts: pa.Array
) -> Columns:
    """Return each document's byte count, token count from frequent pre-tokens, and rare pre-token frequencies."""
    codes, distinct, offsets = tokenizer.pre_tokens(texts)
    packed_keys, frequencies = np.unique(
        offsets_to_segment_ids(offsets) << 32 | codes, return_counts=True
    )
    codes = packed_keys & 0xFFFFFFFF
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
    get_subword_count = frequent.value.get
    subword_counts = np.array(
        [get_subword_count(pre_token, 0) for pre_token in distinct], np.int64
    )[codes]
    rare_indices = np.flatnonzero(subword_counts == 0)
    rare_entries = pa.StructArray.from_arrays(
        [
            pa.array(distinct[codes[rare_indices]], pa.binary()),
            frequencies[rare_indices],
        ],
        ["pre_token", "frequency"],
    )
    return [
        ids,
        np.diff(flatten_bytes(texts)[1]),
        segment_sums(frequencies * subword_counts, offsets),
        to_list_array(rare_entries, np.searchsorted(rare_indices, offsets)),
    ]
