"""Detect and remove documents that contain benchmark items.

Item sketches are computed on the executors and materialized. The corpus is then scanned once,
regardless of benchmark size, and a Bloom filter reduces each text to the few MinHash keys and
shingles it may share with an item. A join on the keys generates candidate pairs, and a join on the
shingles computes their exact containment. Document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array, lengths_to_segment_ids
from halfstar.llm.bloom import BloomFilter, build_bloom_filter
from halfstar.llm.containment import ContainmentConfig, get_window_size
from halfstar.llm.frames import (
    store_join_keys,
    map_slices,
    null_safe_filter_join,
    sanitize_text,
)
from halfstar.llm.shingles import hash_shingles, hash_words
from halfstar.operators.lookup import join_null_safe, prepare_lookup
from halfstar.operators.relational import aggregate
from halfstar.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_measured,
)

_HASHES_SCHEMA = "keys array<long>, shingles array<long>"


@keeps_only_result
def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, containment, is_phrase`` for each document-item match.

    Long texts are never truncated. In scripts without spaces, each character counts as a word.
    Documents and items that are null, empty or have no words never match. An item shorter than a
    shingle is flagged ``is_phrase`` and matches wherever all its words appear consecutively.
    Duplicate items are deduplicated, duplicate documents each produce their own rows, and null ids
    are reported as null. If either input is empty, so is the result. Extra columns are ignored.
    """
    sketches, metrics = materialize_measured(
        _build_item_sketches(items, rule),
        "items",
        partitions="collect_set(array(width, window))",
        n_hashes="nvl(sum(size(keys) + size(shingles)), 0)",
    )
    hashes = sketches.selectExpr("explode(concat(keys, shingles))")
    bloom_filter = build_bloom_filter(hashes, metrics["n_hashes"], rule.filter_bytes)
    partitions = [tuple(partition) for partition in metrics["partitions"]]
    candidates = materialize(
        _find_candidate_docs(docs, bloom_filter, partitions, rule), "suspects"
    )
    matches = materialize(_matches(candidates, sketches, rule), "matches")
    doc_keys = candidates.select("doc_id", "text_hash")
    leaks = prepare_lookup(doc_keys, matches, "text_hash").attach(doc_keys)
    return leaks.select("doc_id", *matches.columns)


def contamination_report(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, containment`` per distinct id, including null.

    ``item_ids`` is the sorted list of items matched by :func:`find_leaks`, including phrases.
    ``containment`` is the maximum over those items, or null for a clean document.
    """
    leaks_by_doc = aggregate(
        find_leaks(docs, items, rule),
        ["doc_id"],
        "array_sort(collect_set(item_id)) AS item_ids",
        "max(containment) AS containment",
    )
    all_doc_ids = docs.select(F.col("doc_id").cast("long")).distinct()
    return join_null_safe(all_doc_ids, leaks_by_doc, ["doc_id"], "left").selectExpr(
        "doc_id",
        "containment IS NOT NULL AS contaminated",
        "nvl(item_ids, array()) AS item_ids",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentConfig = ContainmentConfig(),
    phrases: bool = False,
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks`, preserving all columns.

    Short phrases such as "The" or "New York" occur by chance, so items shorter than a shingle are
    ignored unless ``phrases`` is true.
    """
    leaks = find_leaks(docs, items, rule).filter(F.lit(phrases) | ~F.col("is_phrase"))
    contaminated_keys = store_join_keys(leaks.select("doc_id", "text_hash"))
    return null_safe_filter_join(
        docs, [docs["doc_id"], F.xxhash64(docs["text"])], contaminated_keys, "anti"
    )


def _build_item_sketches(items: DataFrame, rule: ContainmentConfig) -> DataFrame:
    """Compute the size partition, MinHash keys and shingles of each distinct item with words."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, sizes, widths = rule.item_shingles(batch["text"])
        return {
            "item": batch["item"],
            "item_id": batch["item_id"],
            "width": widths,
            "window": get_window_size(sizes),
            "keys": _distinct_hashes_by_group(
                rule.item_keys(shingles, sizes), len(batch)
            ),
            "shingles": to_list_array(shingles.view(np.int64), sizes),
        }

    distinct_items = items.select(
        F.col("item_id").cast("long"), sanitize_text()
    ).distinct()
    keyed_items = distinct_items.withColumn("item", F.xxhash64("item_id", "text"))
    schema = f"item long, item_id long, width long, window long, {_HASHES_SCHEMA}"
    return map_slices(keyed_items, sketch_batch, schema).filter("width > 0")


def _find_candidate_docs(
    docs: DataFrame,
    bloom_filter: BloomFilter,
    partitions: list[tuple[int, int]],
    rule: ContainmentConfig,
) -> DataFrame:
    """Return rows with a key that passes the Bloom filter, with the keys and shingles that pass."""

    def filter_hashes(
        doc_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hits = bloom_filter.passing(hashes)
        return doc_indices[hits], hashes[hits]

    def probe_batch(batch: pa.RecordBatch) -> dict:
        words = hash_words(batch["text"], keep_punctuation=False)
        key_hits = []
        shingle_hits = []
        for width in {width for width, _ in partitions}:
            shingles, sizes = hash_shingles(*words, width)
            shingle_hits.append(filter_hashes(lengths_to_segment_ids(sizes), shingles))
            for window in (
                window for item_width, window in partitions if item_width == width
            ):
                key_hits += (
                    filter_hashes(*band)
                    for band in rule.window_keys(shingles, sizes, window)
                )
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "keys": _distinct_hashes_by_group(key_hits, len(batch)),
            "shingles": _distinct_hashes_by_group(shingle_hits, len(batch)),
        }

    id_cols = F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")
    schema = f"doc_id long, text_hash long, {_HASHES_SCHEMA}"
    return map_slices(
        docs.select(*id_cols, sanitize_text()), probe_batch, schema
    ).filter("size(keys) > 0")


def _matches(
    candidates: DataFrame, sketches: DataFrame, rule: ContainmentConfig
) -> DataFrame:
    """Return ``text_hash, item_id, containment, is_phrase``, verifying each distinct text once."""
    texts = materialize(candidates.drop("doc_id").distinct(), "texts")
    text_keys = texts.selectExpr("text_hash", "explode(keys) AS key")
    item_keys = sketches.selectExpr("item", "explode(keys) AS key")
    pairs = materialize(
        prepare_lookup(text_keys, item_keys, "key")
        .attach(text_keys)
        .drop("key")
        .distinct(),
        "pairs",
    )
    enriched_pairs = prepare_lookup(pairs, sketches.drop("keys"), "item").attach(pairs)
    pair_cols = ["text_hash", "item", "item_id", "width"]
    item_shingles = enriched_pairs.selectExpr(
        *pair_cols, "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    text_shingles = texts.selectExpr("text_hash", "explode(shingles) AS shingle")
    shared_shingles = item_shingles.join(text_shingles, text_shingles.columns, "semi")
    scores = aggregate(
        shared_shingles, [*pair_cols, "size"], "count(*) / size AS containment"
    )
    return scores.filter(F.col("containment") >= rule.threshold).selectExpr(
        "text_hash",
        "item_id",
        "containment",
        f"width < {rule.shingle_words} AS is_phrase",
    )


def _distinct_hashes_by_group(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], n_groups: int
) -> pa.ListArray:
    """Collect the distinct hashes of each group from ``(group_ids, hashes)`` array pairs."""
    empty_part = np.empty(0, np.int64), np.empty(0, np.uint64)
    group_ids, hashes = map(np.concatenate, zip(empty_part, *parts, strict=True))
    order = np.lexsort((hashes, group_ids))
    group_ids = group_ids[order]
    hashes = hashes[order].view(np.int64)
    is_first = (np.diff(group_ids, prepend=-1) != 0) | (hashes != np.roll(hashes, 1))
    return to_list_array(
        hashes[is_first], np.bincount(group_ids[is_first], minlength=n_groups)
    )
