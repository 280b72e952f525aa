"""Exact near-duplicate document grouping by Jaccard similarity of word shingles.

See `partition_index` for the pigeonhole filter. This module applies it at three levels:

1. Corpus. A global count of segment signatures prunes documents with enough unique signatures, which is most of them.
   The remaining documents are deduplicated to one representative per shingle set.
2. Blocks. The distinct sets are partitioned into bounded-size blocks, with similar sets mostly co-located. Each set
   spends its probe budget on the segments whose signatures occur in the fewest blocks, and probes those blocks.
3. Sets. Each task indexes one block's subsets and one-deletion neighbourhoods, probes with local and remote sets,
   verifies the candidates, and emits a spanning forest. Document pairs are never materialized as rows.

Cross-block probing runs in two passes. The first routes each signature to only one other block, which is enough to
connect a large group of near-duplicates. The second runs the remaining probes that could still merge components.
Between the passes, the filter is applied with one segment per element to separate pages that only share boilerplate.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tickloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flat_values,
    concat_ranges,
    sorted_distinct,
    span_hashes,
)
from tickloom.llm.batches import (
    Columns,
    join_by_id,
    map_batches,
    map_partitions,
    deduplicate_by_id,
    sanitize_text,
)
from tickloom.llm.partition_index import BlockIndex, Partitioning
from tickloom.llm.words import Words
from tickloom.operators.groups import connected_components
from tickloom.operators.skew import salted_join
from tickloom.sources.workspace import cached, materialize, scratch_tables

_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary, least long, shingles array<long>"
)
_INDEX_ENTRY_SCHEMA = "signature long, doc_id long, block long, band int, spare int"
_EMPTY_SET = np.empty(0, np.uint64)
_DIGEST_CACHE_SIZE = 200_000


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the document's connected component.

    Each document is represented by the distinct ``shingle_words``-word shingles of its ASCII-lowercased ``text``;
    a shorter text forms a single shingle. Shingles are compared by 64-bit hash. Two documents are connected if their
    Jaccard similarity is at least ``threshold``. ``block_shingles`` controls task size and does not affect the result.

    Null or blank texts have no shingles and match nothing. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored, and empty input returns no rows.
    """
    with _prepared(docs, shingle_words, threshold, block_shingles) as (doc_stats, join):
        candidates = salted_join(
            doc_stats.filter("digest IS NOT NULL"), join.components(), ["digest"]
        ).drop("digest")
        singletons = doc_stats.filter("digest IS NULL").select(
            "doc_id", "size", F.col("doc_id").alias("label")
        )
        return materialize(
            singletons.unionByName(candidates).toDF(
                "doc_id", "n_shingles", "component_id"
            )
        )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the minimum id in each of the `near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    representative_ids = (
        near_duplicate_groups(docs, **kwargs)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return join_by_id(docs, representative_ids, "left_semi")


def similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 250_000,
) -> tuple[DataFrame, DataFrame]:
    """Find all edges underlying `near_duplicate_groups`, representing identical shingle sets by their minimum id.

    Returns two DataFrames: edges between representatives (``doc_a`` < ``doc_b``, ``jaccard``), and the other documents
    with identical sets (``doc_id``, ``representative``). The number of edges can be quadratic in the group size.
    """
    with _prepared(docs, shingle_words, threshold, block_shingles) as (doc_stats, join):
        members = salted_join(
            doc_stats.filter("digest IS NOT NULL"), join.representatives(), ["digest"]
        )
        duplicates = members.filter("doc_id != representative").select(
            "doc_id", "representative"
        )
        return materialize(join.pairs()), materialize(duplicates)


@contextmanager
def _prepared(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> Iterator[tuple[DataFrame, "_BlockJoin"]]:
    """Yield each document's set ``size`` and ``digest`` (null if pruned), and the join over the distinct sets."""
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
    )
    partitioning = Partitioning(threshold)
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with scratch_tables(docs.sparkSession) as stored:
        sets = _prefilter_sets(texts, partitioning, width, stored)
        distinct = _deduplicate_sets(sets, block_shingles, stored)
        # The sets are joined on doc_id several times. Cache them partitioned by that key to shuffle only once.
        sets_by_id = (
            sets.select("doc_id", "shingles")
            .filter("size(shingles) > 0")
            .repartition(n_tasks, "doc_id")
        )
        with cached(sets_by_id) as cached_sets:
            join = _BlockJoin(
                cached_sets, distinct, partitioning, block_shingles, stored
            )
            yield sets.select("doc_id", "size", "digest"), join


def _prefilter_sets(
    texts: DataFrame, partitioning: Partitioning, width: int, stored: Callable
) -> DataFrame:
    """Return each document's set size, plus the set's digest and minimum hash unless the document is pruned.

    Shingles are omitted if the task has already seen the set under a smaller id, as only the minimum id represents it.
    """
    subsets = map_batches(
        texts,
        "signature long, doc_id long, band int",
        partial(_subsets, partitioning, width),
    )
    signature_counts = subsets.groupBy("signature").agg(
        F.count("*").alias("uses"),
        F.min("doc_id").alias("doc_id"),
        F.min("band").alias("band"),
    )
    unique_by_band = (
        signature_counts.filter("uses = 1").groupBy("doc_id", "band").count()
    )
    band_counts = F.map_from_entries(F.collect_list(F.struct("band", "count")))
    unique_counts = stored(
        unique_by_band.groupBy("doc_id").agg(band_counts.alias("owned"))
    )
    return stored(
        map_partitions(
            join_by_id(texts, unique_counts),
            _SHINGLE_SET_SCHEMA,
            partial(_sets, partitioning, width),
        )
    )


def _deduplicate_sets(
    sets: DataFrame, block_shingles: int, stored: Callable
) -> DataFrame:
    """Return the minimum document id, digest, size and block of each distinct candidate set.

    The minimum hash is the blocking key, since similar sets usually share it. Large groups are salted across blocks.
    """
    candidates = sets.filter("digest IS NOT NULL")
    distinct = stored(
        candidates.groupBy("digest", "size", "least").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    n_blocks = 1 + (distinct.agg(F.sum("size")).first()[0] or 0) // block_shingles
    salt_counts = distinct.groupBy("least").agg(
        F.ceil(F.sum("size") / block_shingles).alias("parts")
    )
    block = F.pmod(
        F.pmod("least", F.lit(n_blocks)) + _doc_id_salt(), F.lit(n_blocks)
    ).alias("block")
    return stored(
        salted_join(distinct, salt_counts, ["least"]).select(
            "doc_id", "digest", "size", block
        )
    )


def _doc_id_salt() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "parts")


class _BlockJoin:
    """Blocked similarity self-join over distinct sets. A ``label`` identifies a connected component found so far."""

    def __init__(
        self,
        sets: DataFrame,
        distinct: DataFrame,
        partitioning: Partitioning,
        block_shingles: int,
        stored: Callable,
    ):
        self._shingles = sets
        self._distinct = distinct
        self._partitioning = partitioning
        self._block_shingles = block_shingles
        self._stored = stored
        self._entries = stored(self._shared_entries())
        initial_probes = self._entries.filter("probes").select(
            "doc_id", F.col("first_stop").alias("block")
        )
        self._first_visits = stored(initial_probes.distinct())
        self._apart = distinct.withColumn("label", F.col("doc_id"))

    def representatives(self) -> DataFrame:
        return self._distinct.select("digest", F.col("doc_id").alias("representative"))

    def components(self) -> DataFrame:
        """Return the final component ``label`` for each ``digest``."""
        members = self._wave(self._apart, self._first_visits, residents_probe=True)
        remaining_probes = self._stored(
            self._open_visits(members).subtract(self._first_visits)
        )
        if not remaining_probes.isEmpty():
            members = self._wave(members, remaining_probes, residents_probe=False)
        return members.select("digest", "label")

    def pairs(self) -> DataFrame:
        """Return all similar pairs by running every probe in a single pass."""
        probes = self._first_visits.union(self._open_visits(self._apart)).distinct()
        find_pairs = partial(_find_block_pairs, self._partitioning)
        grouped = self._seated(self._apart, probes, residents_probe=True)
        return grouped.applyInArrow(
            lambda seated: find_pairs(seated), "doc_a long, doc_b long, jaccard double"
        )

    def _shared_entries(self) -> DataFrame:
        """Return one row per set and cross-block signature, with ``probes`` marking those the set probes with.

        Signatures confined to one block cost nothing, so they use the probe budget first. Of the cross-block ones,
        each set skips the most frequent, up to its number of spare segments.
        """
        block_sets = self._distinct.select("doc_id", "block").join(
            self._shingles, "doc_id"
        )
        entries = map_batches(
            block_sets, _INDEX_ENTRY_SCHEMA, partial(_entries, self._partitioning)
        )
        posting_stats = entries.groupBy("signature").agg(
            F.min("block").alias("first"),
            F.max("block").alias("last"),
            F.count("*").alias("cost"),
        )
        by_cost_desc = Window.partitionBy("doc_id", "band").orderBy(
            F.desc("cost"), "signature"
        )
        # Materialize first: AQE only splits skewed join partitions if neither side ends in an aggregation.
        return entries.join(
            self._stored(posting_stats.filter("first < last")), "signature"
        ).select(
            "signature",
            "doc_id",
            "block",
            F.when(F.col("block") == F.col("first"), F.col("last"))
            .otherwise(F.col("first"))
            .alias("first_stop"),
            (F.row_number().over(by_cost_desc) > F.col("spare")).alias("probes"),
            (F.col("cost") > 2).alias("may_have_more_stops"),
        )

    def _open_visits(self, members: DataFrame) -> DataFrame:
        """Find the blocks where each set's probes match sets with a different label, within the `_oddness` limit.

        Entries are bucketed by signature, block and whether they have the signature's most common label. Buckets with
        that label are never paired with each other, which avoids quadratic row growth in already connected components.
        """
        multi_label = self._stored(self._contested_entries(members))
        limit = self._partitioning.most_oddness
        eligible = multi_label.join(
            self._oddness(multi_label).filter(F.col("oddness") <= limit), "doc_id"
        )
        buckets = self._stored(
            eligible.groupBy("signature", "block", "is_usual").agg(
                F.min("oddness").alias("least"),
                F.collect_list(
                    F.when(F.col("probes"), F.struct("doc_id", "oddness"))
                ).alias("probers"),
            )
        )
        min_ratios = buckets.groupBy("signature").agg(
            F.min("least").alias("of_all"),
            F.min(F.when(~F.col("is_usual"), F.col("least"))).alias("of_unusual"),
        )
        min_target_ratio = F.when(F.col("is_usual"), F.col("of_unusual")).otherwise(
            F.col("of_all")
        )
        candidates = salted_join(buckets, min_ratios, ["signature"]).filter(
            F.col("least") + min_target_ratio <= limit
        )
        return _route_probes(self._stored(candidates.select(buckets.columns)), limit)

    def _contested_entries(self, members: DataFrame) -> DataFrame:
        """Return entries for probed signatures with multiple labels. ``is_usual`` marks the most common label."""
        labelled = self._entries.filter("may_have_more_stops").join(
            members.select("doc_id", "label"), "doc_id"
        )
        counts = labelled.groupBy("signature", "label").agg(
            F.count("*").alias("votes"), F.max("probes").alias("probed")
        )
        signature_stats = counts.groupBy("signature").agg(
            F.max(F.struct("votes", "label"))["label"].alias("usual"),
            (F.max("probed") & (F.count("*") > 1)).alias("is_contested"),
        )
        multi_label = labelled.join(
            self._stored(signature_stats.filter("is_contested")), "signature"
        )
        is_most_common = (F.col("label") == F.col("usual")).alias("is_usual")
        return multi_label.select(
            "signature", "doc_id", "label", "block", "probes", is_most_common
        )

    def _oddness(self, entries: DataFrame) -> DataFrame:
        """Compute each set's ratio of label-exclusive to cross-label shingles, omitting sets that share none."""
        candidate_sets = (
            entries.select("doc_id", "label").distinct().join(self._shingles, "doc_id")
        )
        elements = candidate_sets.select(
            "doc_id", "label", F.explode("shingles").alias("shingle")
        )
        shingle_flags = elements.groupBy("shingle").agg(
            (F.min("label") < F.max("label")).alias("is_common")
        )
        shared = salted_join(
            elements,
            self._stored(shingle_flags.filter("is_common")),
            ["shingle"],
            "left_semi",
        )
        shared_counts = shared.groupBy("doc_id").count().join(self._distinct, "doc_id")
        return shared_counts.select(
            "doc_id", (F.col("size") / F.col("count") - 1).alias("oddness")
        )

    def _wave(
        self, members: DataFrame, probes: DataFrame, residents_probe: bool
    ) -> DataFrame:
        """Run one probe pass and relabel the members with their merged components."""
        find_edges = partial(_find_block_edges, self._partitioning)
        grouped = self._seated(members, probes, residents_probe)
        merged = connected_components(
            grouped.applyInArrow(
                lambda seated: find_edges(seated), "one long, other long"
            )
        )
        relabelled = salted_join(
            members, merged.toDF("label", "component"), ["label"], "left"
        )
        return self._stored(
            relabelled.withColumn("label", F.coalesce("component", "label")).select(
                members.columns
            )
        )

    def _seated(
        self, members: DataFrame, probes: DataFrame, residents_probe: bool
    ) -> GroupedData:
        """Group each block's local sets with the remote sets probing it, replicating hot blocks across salts."""
        probe_docs = self._stored(
            probes.join(members.select("doc_id", "size", "label"), "doc_id")
        )
        salt_counts = probe_docs.groupBy("block").agg(
            F.ceil(F.sum("size") / self._block_shingles).alias("parts")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
        local = members.join(
            salt_counts, "block", "left" if residents_probe else "inner"
        ).withColumn("part", all_salts)
        local_flags = {
            "resides": F.lit(True),
            "probes": (F.col("part") == 0) & residents_probe,
        }
        remote = salted_join(probe_docs, salt_counts, ["block"])
        assignments = (
            local.select("doc_id", "label", "block", "part")
            .withColumns(local_flags)
            .union(
                remote.select(
                    "doc_id",
                    "label",
                    "block",
                    _doc_id_salt(),
                    F.lit(False),
                    F.lit(True),
                )
            )
        )
        return assignments.join(self._shingles, "doc_id").groupBy("block", "part")


def _route_probes(buckets: DataFrame, max_diff_ratio: float) -> DataFrame:
    """Route probes to same-signature buckets in other blocks whose lowest-``oddness`` set could still match."""
    targets = F.when(F.col("is_usual"), F.lit([False])).otherwise(F.lit([False, True]))
    outgoing = buckets.filter("size(probers) > 0").select(
        "signature",
        F.col("block").alias("home"),
        "probers",
        F.explode(targets).alias("is_usual"),
    )
    routes = outgoing.join(buckets.drop("probers"), ["signature", "is_usual"]).filter(
        "home != block"
    )
    eligible_ids = F.filter(
        "probers", lambda probe: probe["oddness"] + F.col("least") <= max_diff_ratio
    )["doc_id"]
    routed = routes.select("home", "block", eligible_ids.alias("docs")).filter(
        "size(docs) > 0"
    )
    by_route = routed.groupBy("home", "block").agg(
        F.array_distinct(F.flatten(F.collect_list("docs"))).alias("docs")
    )
    return by_route.select(F.explode("docs").alias("doc_id"), "block")


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = span_hashes(words.hashes(), starts, starts + np.repeat(widths, counts))
    return [
        sorted_distinct(doc_shingles)
        for doc_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1])
    ]


def _unpack_shingle_sets(shingles: pa.Array) -> list[np.ndarray]:
    elements, offsets = flat_values(shingles)
    return np.split(elements.view(np.uint64), offsets[1:-1])


def _assign_size_bands(
    partitioning: Partitioning, sets: list[np.ndarray]
) -> list[tuple[int, int]]:
    """Return a (set index, band) pair for every size band of each non-empty set."""
    return [
        (idx, band)
        for idx, hashes in enumerate(sets)
        if len(hashes)
        for band in partitioning.bands(len(hashes))
    ]


def _subsets(
    partitioning: Partitioning, width: int, ids: pa.Array, texts: pa.Array
) -> Columns:
    """Compute the signatures of non-empty segment subsets. Empty subsets never count as unique to a document."""
    sets = _build_shingle_sets(texts, width)
    set_bands = _assign_size_bands(partitioning, sets)
    segmented = (partitioning.signatures(sets[idx], band) for idx, band in set_bands)
    non_empty = [signatures[sizes > 0] for signatures, sizes in segmented]
    indices, bands = np.repeat(
        np.array(set_bands, np.int32).reshape(-1, 2),
        [len(s) for s in non_empty],
        axis=0,
    ).T
    return [
        np.concatenate([_EMPTY_SET, *non_empty]).view(np.int64),
        ids.take(indices),
        bands,
    ]


def _sets(
    partitioning: Partitioning, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    min_ids: dict[bytes, int] = {}

    def is_candidate(size: int, unique_counts: dict[int, int]) -> bool:
        required = {
            band: partitioning.units_to_probe(size, band)
            for band in partitioning.bands(size)
        }
        required[max(required)] = partitioning.units_to_clear(size)
        return any(
            unique_counts.get(band, 0) < units for band, units in required.items()
        )

    def summarize(
        doc_id: int, hashes: np.ndarray, counts: list | None
    ) -> tuple[bytes | None, int | None, np.ndarray]:
        if not len(hashes) or not is_candidate(len(hashes), dict(counts or ())):
            return None, None, _EMPTY_SET
        digest = xxh3_128_digest(hashes.tobytes())
        min_ids[digest] = min(doc_id, min_ids.get(digest, doc_id))
        return (
            digest,
            int(hashes[0]) >> 1,
            hashes if min_ids[digest] == doc_id else _EMPTY_SET,
        )

    for ids, texts, band_counts in (batch.columns for batch in batches):
        if len(min_ids) > _DIGEST_CACHE_SIZE:
            min_ids.clear()
        sets = _build_shingle_sets(texts, width)
        digests, min_hashes, retained = zip(
            *map(summarize, ids.to_pylist(), sets, band_counts.to_pylist())
        )
        shingles = to_list_array(
            np.concatenate(retained).view(np.int64),
            lengths_to_offsets([len(s) for s in retained]),
        )
        yield [ids, [len(s) for s in sets], digests, min_hashes, shingles]


def _entries(
    partitioning: Partitioning, ids: pa.Array, blocks: pa.Array, shingles: pa.Array
) -> Columns:
    sets = _unpack_shingle_sets(shingles)
    set_bands = _assign_size_bands(partitioning, sets)
    signatures = [
        partitioning.signatures(sets[idx], band)[0] for idx, band in set_bands
    ]
    counts = np.array([len(s) for s in signatures])
    spare_segments = counts - [
        partitioning.units_to_probe(len(sets[idx]), band) for idx, band in set_bands
    ]
    indices, bands = np.repeat(set_bands, counts, axis=0).T
    doc_columns = [ids.take(indices), blocks.take(indices)]
    return [
        np.concatenate(signatures).view(np.int64),
        *doc_columns,
        bands,
        np.repeat(spare_segments, counts),
    ]


def _build_block_index(
    partitioning: Partitioning, seated: pa.Table
) -> tuple[BlockIndex, list, np.ndarray, np.ndarray]:
    """Return an index of the local sets, all sets and their labels (local first), and the probing sets' positions."""
    seated = seated.sort_by([("resides", "descending"), ("doc_id", "ascending")])
    sets = _unpack_shingle_sets(seated["shingles"].combine_chunks())
    index = BlockIndex(partitioning, sets[: pc.sum(seated["resides"]).as_py()])
    return (
        index,
        sets,
        seated["label"].to_numpy().copy(),
        np.flatnonzero(seated["probes"]),
    )


def _find_block_pairs(partitioning: Partitioning, seated: pa.Table) -> pa.Table:
    """Find similar pairs of probing and local sets. Equal-size sets match both ways, so only the larger id emits."""
    index, sets, ids, probe_indices = _build_block_index(partitioning, seated)
    pairs = [np.empty((0, 2), np.int64)]
    similarities = [np.empty(0)]
    for idx in probe_indices:
        query = sets[idx]
        matches = index.candidates(sets[idx])
        matches = index.verified(
            query,
            matches[(index.sizes[matches] < len(query)) | (ids[matches] < ids[idx])],
        )
        overlaps = index.overlaps(query, matches)
        pairs.append(
            np.column_stack(
                [np.minimum(ids[matches], ids[idx]), np.maximum(ids[matches], ids[idx])]
            )
        )
        similarities.append(overlaps / (len(query) + index.sizes[matches] - overlaps))
    return pa.table(
        [*np.concatenate(pairs).T, np.concatenate(similarities)],
        names=["doc_a", "doc_b", "jaccard"],
    )


def _find_block_edges(partitioning: Partitioning, seated: pa.Table) -> pa.Table:
    """Return a spanning forest over labels with the same components as all similar pairs of probing and local sets."""
    index, sets, labels, probe_indices = _build_block_index(partitioning, seated)
    edges = []
    for idx in probe_indices:
        # Verify a small batch first: one edge to a component lets us skip all its other members.
        pending = index.candidates(sets[idx])
        batch_size = 4
        while len(pending := pending[labels[pending] != labels[idx]]):
            for label in set(labels[index.verified(sets[idx], pending[:batch_size])]):
                edges.append((label, labels[idx]))
                labels[labels == label] = labels[idx]
            pending = pending[batch_size:]
            batch_size = batch_size * 8
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )
