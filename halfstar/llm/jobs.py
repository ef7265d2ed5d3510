"""Corpus job entry points. Each takes a SparkSession and a folder of ``<table>.parquet`` tables.

Tokenization jobs import their operators lazily, so other jobs do not require tokenizer packages.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.chat import format_chats
from halfstar.llm.decontamination import contamination_report
from halfstar.llm.embedding_duplicates import GraphSearchConfig, embedding_components
from halfstar.llm.html_text import extract_text
from halfstar.llm.katz import fit_and_score
from halfstar.llm.manifest import build_manifest, proof_digest
from halfstar.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from halfstar.llm.sharding import assign_shards, record_size
from halfstar.llm.toxicity import fit_toxicity, score_toxicity
from halfstar.sources.scratch import materialize, resolve_output_folder
from halfstar.sources.tables import read_table

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster ``embeddings`` by cosine similarity within each label, keeping one per cluster."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), GraphSearchConfig(threshold)
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ``chat_events`` log and render each conversation as text with a loss mask."""
    return format_chats(read_table(spark, data_dir, "chat_events"))


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode ``documents``, returning checksums of the token ids and decoded text."""
    from halfstar.llm import pieces

    docs = read_table(spark, data_dir, "documents")
    return pieces.round_trip(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).drop("ids")


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score all ``documents`` with a Katz backoff model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model, scores = fit_and_score(docs, ~held_out, order)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "spelling_score",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign ``documents``, ordered by id, to contiguous shards of roughly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would shift
    every shard boundary.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", checksum, record_size().alias("size")), "sizes"
    )
    assignments = assign_shards(
        sizes, n_shards, ["doc_id", "text_crc32"], F.col("size")
    )
    shard_exprs = "'bytes' AS law", "shard", "slot", "int(null) AS grown_shard"
    return assignments.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate ``documents``, keeping one per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, SimilarityConfig(threshold)).drop("n_rows")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` for toxicity. ``held_out`` flags those whose labels were not used."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", predicted)


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Write the token ids of ``documents`` to ORC and summarize the stored ids per document."""
    from halfstar.llm.token_files import write_tokens

    files = write_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        resolve_output_folder(spark, output_dir, "token_id_files"),
        eos_id,
    )
    schema = "doc_id long, offset long, n_tokens long, block long, ids_crc32 long"
    checksummed = files.with_start(files.documents().mapInArrow(_checksum_ids, schema))
    return checksummed.select("doc_id", "start", "n_tokens", "ids_crc32")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of ``pages``, preserving paragraphs, lists and tables."""
    extracted = extract_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ``benchmark`` items appear in each row of ``documents``."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, items)


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of ``documents`` and score the token links by corpus frequency."""
    from halfstar.llm import alignment

    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE)
    )
    aligned = alignment.align_tokens(read_table(spark, data_dir, "documents"), *paths)
    aligned = materialize(aligned, "aligned", compression="zstd")
    scored = alignment.score_links(aligned, alignment.count_links(aligned))
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return scored.select(
        "doc_id", *count_cols, alignment.groups_digest().alias("groups_sha256")
    )


def verified_copy(original_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Verify every document in ``copy_df`` against the Merkle root of ``original_df``."""
    results = (
        build_manifest(original_df)
        .verify(copy_df)
        .withColumn("proof_sha256", proof_digest())
    )
    digest_cols = "leaf", "subroot", "root", "proof_sha256", "folded_root"
    return results.select("doc_id", *digest_cols, "verified", "n_rows")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode ``documents`` with BPE ranks, returning checksums of the ids and text."""
    from halfstar.llm import byte_pairs

    docs = read_table(spark, data_dir, "documents")
    return byte_pairs.round_trip(
        docs, resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def _checksum_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``ids`` with the CRC-32 of their little-endian uint32 encoding."""
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
