"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the output of the previous stage. All stages except the last preserve the columns of
``docs``, including any extra ones. Empty input produces empty output. See
:mod:`lectern.llm.documents` for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.decontamination import find_benchmark_matches, drop_contaminated
from lectern.llm.documents import KEY_COLUMNS
from lectern.llm.jaccard import keep_one_per_cluster, find_near_duplicate_documents
from lectern.llm.languages import fit_languages, filter_by_language_confidence
from lectern.llm.lines import drop_lines, find_duplicate_lines
from lectern.llm.packing import count_tokens, plan_sequences
from lectern.llm.tokens import Tokenizer
from lectern.plans.lineage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop low-confidence documents.

    Documents whose text is null or has no letters are dropped. Documents with a null ``lang`` are
    excluded from training but still classified. If no document is labelled, all documents that
    contain a letter are kept.
    """
    return filter_by_language_confidence(docs, fit_languages(docs))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left blank by deduplication are dropped. Null and empty texts are kept unchanged.
    """
    deduped_df = drop_lines(docs, find_duplicate_lines(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster and deduplicate repeated rows.

    Texts with no words, including nulls, never match as near-duplicates and are kept.
    """
    return keep_one_per_cluster(docs, find_near_duplicate_documents(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Null and empty benchmark items never match.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, find_benchmark_matches(docs, benchmark_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into sequences, returning one row per document chunk.

    A null or empty text counts as one end-of-text token. Uses the default vocabulary in
    ``TOKENIZER_DIR``.
    """
    return plan_sequences(count_tokens(docs, Tokenizer.load(spark))).drop(*KEY_COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_duplicate_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
