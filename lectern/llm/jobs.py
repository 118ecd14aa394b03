"""Jobs that run the operators on the tables in an input folder, with default parameters.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, and ``lang`` for language
identification), ``benchmark.parquet`` (``item_id``, ``text``) and ``embeddings.parquet``
(``vec_id``, ``embedding``). Each job returns flat rows that are easy to audit and compare; the
underlying operators return the full texts, spans and sequences.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.chunks import remove_duplicate_chunks
from lectern.llm.decontamination import find_benchmark_matches, measure_contamination
from lectern.llm.documents import KEY_COLUMNS
from lectern.llm.embeddings import find_near_duplicate_vectors
from lectern.llm.jaccard import find_near_duplicate_documents
from lectern.llm.languages import fit_languages, identify_languages
from lectern.llm.licenses import scan_licenses
from lectern.llm.lines import find_duplicate_lines, summarise_line_removals
from lectern.llm.packing import count_tokens, plan_sequences
from lectern.llm.patterns import PII_KINDS
from lectern.llm.personal_data import sanitise
from lectern.llm.repeats import remove_repeats
from lectern.llm.tokens import Tokenizer
from lectern.sources.inputs import InputSource, Inputs


def suffix_array_dedup(
    spark: SparkSession, data: InputSource, min_length: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    deduplicated = remove_repeats(_read_table(spark, data, "documents"), min_length)
    return deduplicated.select("doc_id", *_removal_stats(F.col("kept")))


def benchmark_decontamination(
    spark: SparkSession, data: InputSource, width: int = 10, slop: int = 0
) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    docs = _read_table(spark, data, "documents")
    matches = find_benchmark_matches(
        docs, _read_table(spark, data, "benchmark"), width, slop
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(docs, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(
    spark: SparkSession, data: InputSource, min_coverage: float = 0.85
) -> DataFrame:
    """Detect each document's license and list all its notices as ``license:start:end``."""
    licenses = scan_licenses(
        _read_table(spark, data, "documents"), min_coverage=min_coverage
    )
    return licenses.withColumn(
        "notices", _format_spans(F.col("notices"), "license", "start", "end")
    )


def language_id(spark: SparkSession, data: InputSource) -> DataFrame:
    """Predict document languages, with a quarter ``held_out`` from training for evaluation."""
    docs = _read_table(spark, data, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def best_fit_packing(
    spark: SparkSession, data: InputSource, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document segment to a training sequence and a position within it."""
    token_counts = count_tokens(
        _read_table(spark, data, "documents"), Tokenizer.load(spark, vocabulary)
    )
    return plan_sequences(token_counts).drop(*KEY_COLUMNS)


def personal_data_scan(
    spark: SparkSession, data: InputSource, max_disclosure: float = 0.9
) -> DataFrame:
    """Report the PII in each document and the terms that disclose it, as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(_read_table(spark, data, "documents"), max_disclosure).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        F.sha2(
            _format_spans(filter_spans(*PII_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def embedding_dedup(
    spark: SparkSession, data: InputSource, threshold: float = 0.9
) -> DataFrame:
    """Report each vector's near-duplicate count and component, marking the lowest id as kept."""
    return find_near_duplicate_vectors(
        _read_table(spark, data, "embeddings"), threshold
    )


def fuzzy_line_dedup(
    spark: SparkSession, data: InputSource, min_similarity: float = 0.8
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    docs = _read_table(spark, data, "documents")
    summary = summarise_line_removals(docs, find_duplicate_lines(docs, min_similarity))
    n_removed = F.size("removed").cast("long")
    return summary.select("doc_id", "n_lines", n_removed.alias("n_removed"), "text")


def chunk_dedup(
    spark: SparkSession, data: InputSource, min_run: int = 100
) -> DataFrame:
    """Remove runs of previously seen content-defined chunks from each document."""
    deduplicated = remove_duplicate_chunks(
        _read_table(spark, data, "documents"), min_run
    )
    return deduplicated.select("doc_id", *_removal_stats(F.col("text")), "text")


def jaccard_join(
    spark: SparkSession, data: InputSource, threshold: float = 0.8
) -> DataFrame:
    """Report each document's near-duplicate cluster and link count, based on word 5-grams."""
    return find_near_duplicate_documents(
        _read_table(spark, data, "documents"), threshold
    ).drop(*KEY_COLUMNS)


def _read_table(spark: SparkSession, data: InputSource, name: str) -> DataFrame:
    inputs = Inputs.of(data)
    files = {name: f"{inputs.folder or '.'}/{name}.parquet", **inputs.files}
    return spark.read.parquet(Inputs(files=files).locate(spark, name))


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
    )
    return F.array_join(formatted, ",")


def _removal_stats(kept: Column) -> list[Column]:
    return [
        F.col("n_bytes"),
        (F.col("n_bytes") - F.octet_length(kept)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    ]
