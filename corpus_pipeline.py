"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination and tokenization.

Every stage takes the session, the previous stage's output and the input directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.jobs import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from halfstar.llm.near_duplicates import drop_near_duplicates
from halfstar.llm.toxicity import drop_toxic, fit_toxicity
from halfstar.sources.scratch import keeps_only_result, release, scratch_scope
from halfstar.sources.tables import read_table, read_or_create_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier trained on ``labels`` predicts to be non-toxic.

    Null text is scored as an empty string, long text is not truncated, and a score of exactly 0.5
    is dropped. Rows with identical text are kept or dropped together, and all columns are
    preserved. If there are no labels, every row is kept. Empty input returns an empty result.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster, and long text is not truncated. Ties on id,
    including duplicate rows, are broken by text order; rows with a null id are always kept. All
    columns are preserved. Empty input returns an empty result.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a ``benchmark`` item of five or more words.

    Null and empty texts are kept, and long text is not truncated. Rows with identical text are
    kept or dropped together regardless of id, and all columns are preserved. If the benchmark is
    empty, every row is kept. Empty input returns an empty result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, with checksums of the ids and decoded text.

    Null or empty text encodes to just the BOS and EOS ids, and long text is not truncated. Every
    input row produces one output row, including duplicates and rows with a null id. Other columns
    are dropped. Empty input returns an empty result.
    """
    from halfstar.llm import pieces

    return pieces.round_trip(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet.

    If ``output_dir`` is set, the outputs are kept there and an interrupted run resumes after the
    last completed stage. New input therefore requires a new output directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dfs = []
    for name, stage in STAGES:
        if output_dir:
            run_stage = partial(stage, spark, docs, sf_dir)
            with scratch_scope():
                docs = read_or_create_table(spark, f"{output_dir}/{name}", run_stage)
        else:
            docs = keeps_only_result(stage)(spark, docs, sf_dir)
            release(*previous_dfs)
            previous_dfs = [docs]
    return docs
