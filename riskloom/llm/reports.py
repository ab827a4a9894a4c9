"""Reports that run each text operator on a full table from a data directory.

Long values are replaced with digests so that runs or systems are cheap to compare. The operators
themselves return the actual texts, spans and ids.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32

from riskloom.llm import warc
from riskloom.llm.byte_bpe import Tokenizer
from riskloom.llm.chat_format import format_conversations
from riskloom.llm.decontamination import mark_benchmark_overlap
from riskloom.llm.frames import stored, with_struct_fields
from riskloom.llm.jaccard_join import similar_groups
from riskloom.llm.language_id import LanguageModel
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.repeated_spans import remove_repeated_spans
from riskloom.llm.url_filter import Rule, UrlClassifier, apply_rules, classify_urls
from riskloom.operators.joins import attach
from riskloom.runtime import checkpoint, scratch_folder
from riskloom.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each page's record.

    Identical payloads of at least 1,000 bytes are stored once, under the largest page id. A
    revisit record reports the length and digest of the response it refers to.
    """
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = warc.build_response_chunks(read_table(spark, data_dir, "pages"), now)
    page_id = col("headers")[warc.SOURCE_ID_HEADER].cast("long").alias("page_id")
    with scratch_folder(spark, "archives") as warc_dir:
        warc.write_archives(
            chunks, warc_dir, warc.find_revisits(chunks, page_id, min_bytes=1000)
        )
        response_id = coalesce("refers_to", "record_id").alias("holder")
        last_chunks = warc.read_chunks(spark, warc_dir).filter("is_last")
        metadata_df = last_chunks.select(
            page_id, "record_type", response_id, "payload_bytes", "running_digest"
        )
        stored_metadata = stored(metadata_df)
    with stored_metadata as records:
        responses = records.filter("record_type = 'response'")
        resolved_df = attach(
            records, responses, "holder", suffix="_held", hot_keys=True
        ).selectExpr(
            "page_id",
            "payload_bytes_held AS payload_bytes",
            "running_digest_held AS payload_digest",
            "record_type",
            "IF(record_type = 'revisit', page_id_held, NULL) AS refers_to",
        )
        return checkpoint(resolved_df)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the removal of 50-byte substrings also found in a document with a smaller id."""
    deduped_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return with_struct_fields(
        docs, Tokenizer.load(spark).round_trip("text")
    ).selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "ids_sha256", "decoded_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's words covered by benchmark 10-grams, and the matching items."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_benchmark_overlap(docs, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line deduplication per document.

    Long lines that appear in at least five documents are retained only in the last one.
    """
    docs = read_table(spark, data_dir, "documents", spread=True)
    deduped_df = drop_repeated_lines(docs, min_chars=40, min_docs=5, keep="last")
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    classifier = UrlClassifier.fit(
        apply_rules(urls, URL_RULES), col("verdict") == "block"
    )
    classified_df = classify_urls(urls, URL_RULES, classifier)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents", spread=True).withColumn(
        "held_out", held_out
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate conversations, drop any that are a prefix of another, and render as ChatML."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 85% Jaccard similarity over four-word shingles."""
    return similar_groups(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )
