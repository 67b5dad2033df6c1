"""Near-duplicate text detection using an inverted index over MinHash signature coordinates.

Each distinct text is indexed by its (coordinate, value) pairs. Two signatures that agree on ``t`` of ``m``
coordinates share one of their ``m - t + 1`` rarest postings, so only that prefix is joined (prefix filtering).
Collisions are counted within each posting list, skipping duplicate lists and pairs that are already connected.
Candidate clusters that reach the match threshold are then split into connected components by exact Jaccard
similarity on the full shingle sets.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import arrays
from tastemill.llm.batches import map_slices, split_batches, prepare_texts
from tastemill.llm.components import connected_components_in_groups
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.workspace import materialize_as_parquet

_CHUNK_SIZE = 4096
_COMPARISON_BATCH_ROWS = 64


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    coordinates: int = 64,
    miss_rate: float = 1e-4,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicate texts and return ``doc_id, n_shingles, component_id, kept, digest`` for each row.

    Texts are linked if their sets of ``width``-word shingles (as 64-bit hashes) have a Jaccard similarity of at
    least ``percent``. A pair exactly at the threshold is missed with probability at most ``miss_rate``. A text
    shorter than ``width`` words is a single shingle; texts that are null or have no words are never linked.
    ``digest`` is the hash of the text. Duplicate input rows are preserved in the output. ``component_id`` is null
    only if the component has no non-null id.
    """
    schema = "doc_id long, digest binary, n_shingles long, signature binary"
    signatures_df = materialize_as_parquet(
        map_slices(
            prepare_texts(docs, _text_digest()),
            partial(_compute_signatures, width, coordinates),
            schema,
        )
    )
    distinct_df = (
        signatures_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("first"))
    )
    distinct_df = materialize_as_parquet(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )

    min_matches = match_threshold(coordinates, percent / 100, miss_rate)
    postings_df = _build_prefix_postings(distinct_df, coordinates, min_matches)
    clusters_df = connected_components_in_groups(
        postings_df, partial(_signatures_match, min_matches), tile_rows
    )
    roots_df = connected_components_in_groups(
        _collect_candidate_texts(docs, distinct_df, clusters_df),
        partial(_verify_jaccard, width, percent),
        tile_rows,
    )

    components_df = distinct_df.join(roots_df, "node", "left").select(
        "digest", "first", F.coalesce("root", "node").alias("root")
    )
    min_ids_df = components_df.groupBy("root").agg(F.min("first").alias("lowest"))
    components_df = skew_aware_join(
        components_df, measure_table_size(min_ids_df), "root"
    ).select("digest", "lowest")
    component_id = F.coalesce("lowest", "doc_id")
    is_canonical = F.col("doc_id").eqNullSafe(component_id)
    joined_df = skew_aware_join(
        signatures_df.drop("signature"), measure_table_size(components_df), "digest"
    )
    return joined_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
        "digest",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the lowest-id row in each ``find_near_duplicates`` component."""
    key_counts_df = (
        find_near_duplicates(docs, **options)
        .groupBy(_row_key(F.col("digest")), "kept")
        .count()
    )
    duplicate_keys = measure_table_size(
        key_counts_df.filter(~F.col("kept") | (F.col("count") > 1)).select(
            "key", "kept"
        )
    )
    joined_df = skew_aware_join(
        docs.select(_row_key(_text_digest()), F.struct("*").alias("row")),
        duplicate_keys,
        "key",
    )
    unaffected_df = joined_df.filter(F.col("kept").isNull())
    if duplicate_keys.frame.filter("kept").isEmpty():
        return unaffected_df.select("row.*")
    return unaffected_df.union(joined_df.filter("kept").dropDuplicates(["key"])).select(
        "row.*"
    )


def match_threshold(coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    miss_probability = 0.0
    for matches in range(coordinates):
        miss_probability += (
            math.comb(coordinates, matches)
            * similarity**matches
            * (1 - similarity) ** (coordinates - matches)
        )
        if miss_probability > miss_rate:
            return max(matches, 1)
    return coordinates


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")


def _row_key(digest: Column) -> Column:
    return F.concat_ws(":", F.base64(digest), "doc_id").alias("key")


def _build_prefix_postings(
    distinct_df: DataFrame, coordinates: int, matches: int
) -> DataFrame:
    """Return deduplicated posting lists (``group, node, payload``) for each signature's rarest coordinate values."""
    posting_keys = (
        F.xxhash64(F.lit(i), F.substring("signature", 4 * i + 1, 4))
        for i in range(coordinates)
    )
    postings_df = distinct_df.select(
        "node", F.explode(F.array(*posting_keys)).alias("group")
    )
    shared_groups = measure_table_size(
        postings_df.groupBy("group").count().filter(F.col("count") > 1)
    )
    groups_by_frequency = F.array_sort(F.collect_list(F.struct("count", "group")))[
        "group"
    ]
    ranked_df = (
        skew_aware_join(postings_df, shared_groups, "group", how="inner")
        .groupBy("node")
        .agg(groups_by_frequency.alias("groups"))
    )
    # Singleton postings were filtered out but would sort first, so they still count toward the prefix length.
    prefix = F.slice("groups", 1, F.greatest(F.size("groups") - matches + 1, F.lit(0)))
    prefixes_df = materialize_as_parquet(
        ranked_df.select("node", F.explode(prefix).alias("group"))
    )
    fingerprint = F.struct(
        F.count("*").alias("n"), F.min("node"), F.bit_xor(F.xxhash64("node"))
    )
    posting_lists_df = (
        prefixes_df.groupBy("group")
        .agg(fingerprint.alias("content"))
        .filter(F.col("content.n") > 1)
    )
    posting_lists_df = (
        posting_lists_df.groupBy("content")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members_df = skew_aware_join(
        prefixes_df, measure_table_size(posting_lists_df), "group", how="semi"
    )
    return materialize_as_parquet(
        members_df.join(
            distinct_df.select("node", F.col("signature").alias("payload")), "node"
        )
    )


def _collect_candidate_texts(
    docs: DataFrame, distinct_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Return one ``group, node, payload`` row per distinct text that belongs to a candidate cluster."""
    members = clusters_df.union(clusters_df.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    members = members.join(
        distinct_df.select("node", "digest", F.col("first").alias("doc_id")), "node"
    )
    members = measure_table_size(
        members.select(_row_key(F.col("digest")), "group", "node")
    )
    texts_df = docs.select(_row_key(_text_digest()), F.col("text").alias("payload"))
    return materialize_as_parquet(
        skew_aware_join(texts_df, members, "key", how="inner")
        .drop("key")
        .dropDuplicates(["node"])
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the count per text."""
    words = arrays.hash_whitespace_tokens(texts)
    n_words = np.diff(words.offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    starts = np.repeat(words.offsets[:-1], counts) + arrays.element_positions(counts)
    text_lengths = np.repeat(n_words, counts)
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(width):
        shingles = shingles * arrays.GOLDEN_RATIO_64 + words.hashes.take(
            starts + position, mode="clip"
        ) * (position < text_lengths)
    offsets = arrays.lengths_to_offsets(counts)
    row_indices = arrays.element_row_indices(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return shingles[is_first], np.bincount(row_indices[is_first], minlength=len(texts))


def _compute_signatures(width: int, coordinates: int, part: pa.RecordBatch) -> tuple:
    shingles, sizes = _shingle_sets(part["text"], width)
    hashes = arrays.splitmix64(shingles)
    has_shingles = sizes > 0
    starts = arrays.lengths_to_offsets(sizes)[:-1][has_shingles]
    min_hashes = np.zeros((len(part), coordinates), np.uint64)
    for i, multiplier in enumerate(
        arrays.splitmix64(np.arange(1, coordinates + 1, dtype=np.uint64)) | 1
    ):
        min_hashes[has_shingles, i] = np.minimum.reduceat(hashes * multiplier, starts)
    signatures = arrays.splitmix64(min_hashes).astype(np.uint32)
    return part["doc_id"], part["digest"], sizes, [row.tobytes() for row in signatures]


def _signatures_match(
    matches: int, payloads: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    signatures = (
        arrays.to_byte_buffer(payloads)[0].view(np.uint32).reshape(len(payloads), -1)
    )
    batches = (
        signatures[left[start : start + _COMPARISON_BATCH_ROWS], None]
        for start in range(0, len(left) + 1, _COMPARISON_BATCH_ROWS)
    )
    return np.vstack(
        [
            (batch == signatures[right]).sum(axis=2, dtype=np.uint16) >= matches
            for batch in batches
        ]
    )


def _verify_jaccard(
    width: int, percent: int, texts: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity is at least ``percent``.

    Intersection sizes are computed as chunked products of the incidence matrix of shingles that occur more than once.
    """
    shingle_batches = (
        _shingle_sets(batch["text"], width)
        for batch in split_batches([pa.record_batch({"text": texts})])
    )
    shingles, sizes = map(np.concatenate, zip(*shingle_batches))
    _, col_indices = arrays.factorize(shingles)
    is_shared = np.bincount(col_indices) > 1
    row_indices = arrays.element_row_indices(sizes)[is_shared[col_indices]]
    col_indices = (np.cumsum(is_shared) - 1)[col_indices[is_shared[col_indices]]]
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, is_shared.sum(), _CHUNK_SIZE):
        in_chunk = (col_indices >= start) & (col_indices < start + _CHUNK_SIZE)
        incidence = np.zeros(
            (len(texts), min(_CHUNK_SIZE, is_shared.sum() - start)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return 100 * intersection_sizes >= percent * (
        sizes[left, None] + sizes[right] - intersection_sizes
    )
