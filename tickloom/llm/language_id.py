"""Compression-based language identification: a text compresses best with the dictionary of its own language.

Each language's model is a sample of its texts, which Zstandard uses as a raw-content dictionary.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, sanitize_text, with_batch_columns

UNDETERMINED = "und"

_HAS_LETTER = r"\p{L}"
_EXCERPT_LENGTH = 400
_COMPRESSION_LEVEL = 5

# Compress texts in chunks of this size. Otherwise a long text would mostly match against itself instead of the
# dictionary, and only its beginning would distinguish the languages.
_CHUNK_BYTES = 2048

# Oversample by this factor before the shuffle, to compensate for duplicates and texts without letters.
_OVERSAMPLING_FACTOR = 4

# Shorter lines, such as headings and numbers, can appear in several languages by chance.
_MIN_SHARED_LINE_LENGTH = 30

# Replace digits, punctuation and line breaks with spaces, as they reflect the document type more than the language.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def fit_dictionaries(
    labelled_df: DataFrame,
    *,
    excerpts_per_language: int = 1000,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary per ``lang`` from a bounded sample of ``text``, most frequent language first.

    Up to ``excerpts_per_language`` excerpts of 400 characters are taken from the middle of the texts and sampled by
    hash. Excerpts are deduplicated, and rows with a null language or no letters are ignored. To bound the model size,
    more than ``max_languages`` languages raises a ``ValueError``.

    Texts that share a line with another language, such as a licence or a quotation, are sampled last. Including that
    line in one language's dictionary would bias every short text that contains it towards that language.
    """
    texts_df = labelled_df.filter("lang IS NOT NULL").select("lang", sanitize_text())
    lang_counts = dict(
        texts_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not lang_counts:
        return {}

    excerpt_start = F.greatest(F.lit(1), (F.length("text") - _EXCERPT_LENGTH) / 2).cast(
        "int"
    )
    excerpts_df = texts_df.withColumn(
        "excerpt", F.substring("text", excerpt_start, _EXCERPT_LENGTH)
    )
    lang_count = F.create_map(
        *(F.lit(x) for entry in lang_counts.items() for x in entry)
    )[F.col("lang")]
    hash_bucket = F.pmod(F.xxhash64("excerpt"), lang_count)
    sampled_df = excerpts_df.filter(
        (hash_bucket < _OVERSAMPLING_FACTOR * excerpts_per_language)
        & F.col("excerpt").rlike(_HAS_LETTER)
    )
    rank_window = Window.partitionBy("lang").orderBy("borrows", hash_bucket, "excerpt")
    ranked_df = _flag_cross_language_lines(sampled_df, texts_df).withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_by_lang = ranked_df.filter(F.col("place") <= excerpts_per_language).groupBy(
        "lang"
    )
    samples = dict(
        top_by_lang.agg(
            F.sort_array(F.collect_list(F.struct("place", "excerpt")))["excerpt"]
        ).collect()
    )
    langs_by_frequency = sorted(samples, key=lambda lang: (-lang_counts[lang], lang))
    return {
        lang: b" ".join(_normalized(pa.array(samples[lang])))
        for lang in langs_by_frequency
    }


def identify_languages(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], *, min_margin: float = 0.02
) -> DataFrame:
    """Add ``best_lang`` (whose dictionary compresses the full ``text`` best), ``margin`` and ``language`` columns.

    The margin, from 0 to 1, is the fraction of bytes saved relative to the runner-up, or to no dictionary if there is
    only one. ``language`` is ``best_lang`` if the margin is at least ``min_margin``, and ``und`` otherwise. Ties go
    to the earlier dictionary, with a margin of 0.

    Null texts and texts without letters get ``und`` in both columns, as does every text if there are no dictionaries.
    Rows are classified independently, so duplicates are kept and empty input gives empty output. Other columns pass
    through; existing columns with the same names as the output columns are overwritten.
    """
    predict_batch = partial(_predict_languages, dict(dictionaries))
    predictions_df = with_batch_columns(
        docs_df, [sanitize_text()], "best_lang string, margin double", predict_batch
    )
    language = F.when(F.col("margin") >= min_margin, F.col("best_lang")).otherwise(
        UNDETERMINED
    )
    return predictions_df.withColumn("language", language)


def _flag_cross_language_lines(sampled_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return distinct excerpts, with ``borrows`` set if their source text has a line that occurs in several languages.

    Both sides of the line join have one row per line. Each line's array of excerpt hashes is bounded by the sample size.
    """
    long_lines = F.filter(
        F.split("text", "\n"),
        lambda line: F.octet_length(line) >= _MIN_SHARED_LINE_LENGTH,
    )
    line_hash = F.explode(F.transform(long_lines, lambda line: F.xxhash64(line))).alias(
        "line"
    )
    lang_lines_df = texts_df.select(F.xxhash64("lang").alias("lang"), line_hash)
    shared_df = (
        lang_lines_df.groupBy("line")
        .agg((F.min("lang") < F.max("lang")).alias("is_shared"))
        .filter("is_shared")
    )
    excerpt_hash = F.xxhash64("excerpt").alias("code")
    lines_df = (
        sampled_df.select(excerpt_hash, line_hash)
        .groupBy("line")
        .agg(F.collect_set("code").alias("codes"))
    )
    matched_df = (
        lines_df.join(shared_df, "line", "left_semi")
        .select(F.explode("codes").alias("borrower"))
        .distinct()
    )
    joined_df = (
        sampled_df.select("lang", "excerpt", excerpt_hash)
        .distinct()
        .join(matched_df, F.expr("code = borrower"), "left")
    )
    return joined_df.select(
        "lang", "excerpt", F.col("borrower").isNotNull().alias("borrows")
    )


def _normalized(texts: pa.Array) -> list[bytes]:
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [b" ".join(text.translate(_LETTERS_ONLY).split()) for text in lowercased]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with minimal frame headers and, since words are short, a minimum match of four bytes."""
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
    }
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, dict_size=len(dictionary), min_match=4, **frame_options
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    return sum(
        len(compressor.compress(text[i : i + _CHUNK_BYTES]))
        for i in range(0, len(text), _CHUNK_BYTES)
    )


def _predict_languages(dictionaries: dict[str, bytes], texts: pa.Array) -> Columns:
    best_langs = np.full(len(texts), UNDETERMINED, object)
    margins = np.zeros(len(texts))
    rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, _HAS_LETTER))
    if dictionaries and len(rows_with_letters):
        normalized = _normalized(texts.take(rows_with_letters))
        candidates = [*dictionaries.values(), b""][: max(len(dictionaries), 2)]
        sizes = np.array(
            [
                [_compressed_size(compressor, text) for text in normalized]
                for compressor in map(_make_compressor, candidates)
            ]
        )
        best_indices = sizes[: len(dictionaries)].argmin(axis=0)
        best_langs[rows_with_letters] = np.array(list(dictionaries), object)[
            best_indices
        ]
        margins[rows_with_letters] = (
            1
            - sizes[best_indices, np.arange(len(best_indices))]
            / np.sort(sizes, axis=0)[1]
        )
    return [best_langs, margins]
