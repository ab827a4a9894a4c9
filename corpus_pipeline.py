"""Five-stage pipeline that filters, deduplicates and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where `docs` is the previous stage's output and `sf_dir`
is the directory containing the ``documents`` and ``benchmark`` tables. All stages but the last
preserve their input columns, including extra columns of any name. Every stage processes texts
without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size, struct, when

from riskloom.llm.byte_bpe import Tokenizer
from riskloom.llm.decontamination import mark_benchmark_overlap
from riskloom.llm.frames import (
    null_to_empty,
    stored,
    unique_column_name,
    with_struct_fields,
)
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.language_id import LanguageModel
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``.

    Unlabeled rows are filtered the same way. If no row is labeled, all texts with a letter are kept.
    """
    classified_df = LanguageModel.fit(docs).identify(_pack_original_row(docs))
    return classified_df.filter("NOT rejected").select("row.*")


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of at least 40 characters that occur in five or more documents.

    Each such line is kept only in the document with the highest id. A modified document has its
    ``n_chars`` recomputed and is dropped if only whitespace remains. Other documents, including
    null and empty texts, are unchanged. Duplicate rows count as one document.
    """
    deduped_df = drop_repeated_lines(
        _pack_original_row(docs), min_chars=40, min_docs=5, keep="last"
    )
    is_unchanged = col("n_dropped") == 0
    row = col("row")
    new_row = row.withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new_row = new_row.withField("n_chars", length)
    valid_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return valid_df.select(
        when(is_unchanged, row).otherwise(new_row).alias("row")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Rows
    with no words or a null id are not clustered, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a ten-word n-gram with a benchmark item. Null texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    overlap_df = mark_benchmark_overlap(
        _pack_original_row(docs), benchmark_df, window_words=10
    )
    return overlap_df.filter(size("hit_words") == 0).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip flag ``decode_exactly``.

    All rows are kept, and a null text yields no tokens. Existing columns with these three names
    are overwritten.
    """
    temp_col = unique_column_name(docs, "_encoded")
    token_ids = col(temp_col)["token_ids"]
    decoded_hash = col(temp_col)["decoded_sha256"]
    token_fields = struct(
        token_ids.alias("token_ids"),
        size(token_ids).cast("long").alias("n_tokens"),
        (decoded_hash == sha2(null_to_empty("text"), 256)).alias("decode_exactly"),
    )
    encoded_df = docs.withColumn(temp_col, Tokenizer.load(spark).round_trip("text"))
    return with_struct_fields(encoded_df, token_fields).drop(temp_col, "text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the
    next has been written. The final output is retained until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    previous_table = None
    for _, stage in STAGES:
        table = stored(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs, previous_table = table.rows, table
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the full row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
