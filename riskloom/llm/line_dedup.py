"""Cross-document line deduplication using only DataFrame operations.

Only line hashes are sorted. They are range-partitioned by hash, document and position, so even a
line that appears in every document is spread over many tasks. The result is one small bitmap per
affected document, which can be stored and applied to the texts later.
"""

from __future__ import annotations

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    asc_nulls_last,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    first,
    flatten,
    get,
    getbit,
    lag,
    length,
    lit,
    posexplode,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from riskloom.llm.frames import (
    ascii_lower,
    let,
    null_to_empty,
    stored,
    unique_column_name,
    with_struct_fields,
)
from riskloom.runtime import checkpoint

KEEP_ALL = -1


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    keep: Literal["first", "last"] = "first",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the duplicate lines found by `keep_bitmaps`; see `apply_bitmaps` for the output."""
    bitmaps = keep_bitmaps(docs, min_chars, min_docs, keep, id_col, text_col)
    return apply_bitmaps(docs, bitmaps, id_col, text_col)


def keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    keep: Literal["first", "last"] = "first",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep)`` for every document with at least one line to drop.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least `min_chars` characters and appears in at least `min_docs`
    documents, only the document with the first or last id (per `keep`) retains its occurrences.

    The ``keep`` column is a run-length encoded bitmap with one bit per line. Each entry is a count
    of ``full`` 64-bit words followed by one word of ``bits``. Lines beyond its end are retained.

    A null text is treated as one empty line. Rows with the same id count as one document, as do
    all rows with a null id, which sorts last. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    if keep not in ("first", "last"):
        raise ValueError('keep must be "first" or "last"')
    sort_fn, agg_fn = (
        (asc_nulls_last, F.min) if keep == "first" else (desc_nulls_last, F.max)
    )
    sort_cols = [col("key"), sort_fn("doc_id"), col("line_no")]

    # Materialize because sampling range bounds reads the input, and a rerun would pick new bounds.
    with stored(_line_keys(docs, min_chars, id_col, text_col)) as keys:
        sorted_df = keys.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        partitioned_df = stored(sorted_df.withColumn("range", spark_partition_id()))
    with partitioned_df as lines:
        stats_df = _with_line_key_stats(lines, sort_fn("doc_id"), agg_fn("doc_id"))
        is_duplicate = ~col("doc_id").eqNullSafe(col("holders.keeper"))
        return checkpoint(
            _encode_keep_bitmaps(
                stats_df.filter((col("holders.docs") >= min_docs) & is_duplicate)
            )
        )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Filter each text's lines by its bitmap and add ``n_lines`` and ``n_dropped``.

    All rows are retained. The text is empty if it was null or all its lines were dropped. The two
    counts overwrite existing columns with the same names. A bitmap applies only to the exact text
    it was built from.
    """
    temp_col = unique_column_name(docs, "_bitmap")
    bitmap = col(temp_col)
    join_condition = col(id_col).eqNullSafe(bitmap["doc_id"]) & (
        xxhash64(text_col) == bitmap["text_hash"]
    )
    joined_df = docs.join(
        bitmaps.select(struct("*").alias(temp_col)), join_condition, "left"
    )

    def decode_entry(entry: Column) -> Column:
        full_words = array_repeat(lit(KEEP_ALL).cast("long"), entry["full"])
        return array_append(full_words, entry["bits"])

    def filter_lines(lines: Column, words: Column) -> Column:
        def is_kept(_: Column, line_no: Column) -> Column:
            word = coalesce(get(words, shiftright(line_no, 6)), lit(KEEP_ALL))
            return getbit(word, line_no % 64) == 1

        return F.filter(lines, is_kept)

    def build_result(lines: Column, kept_lines: Column) -> Column:
        return struct(
            array_join(kept_lines, "\n").alias(text_col),
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size(kept_lines)).cast("long").alias("n_dropped"),
        )

    def rewrite_text(lines: Column) -> Column:
        words = flatten(transform(bitmap["keep"], decode_entry))
        kept_lines = let(words, lambda words: filter_lines(lines, words))
        return let(kept_lines, lambda kept_lines: build_result(lines, kept_lines))

    return with_struct_fields(
        joined_df, let(_split_lines(text_col), rewrite_text)
    ).drop(temp_col)


def _split_lines(text_col: str) -> Column:
    return split(null_to_empty(text_col), "\n")


def _line_keys(
    docs: DataFrame, min_chars: int, id_col: str, text_col: str
) -> DataFrame:
    """Compute a 128-bit hash of every normalized line with at least `min_chars` characters."""
    texts = docs.select(
        col(id_col).alias("doc_id"),
        xxhash64(text_col).alias("text_hash"),
        _split_lines(text_col).alias("lines"),
    )
    lines = texts.select(
        "doc_id", "text_hash", posexplode("lines").alias("line_no", "line")
    )
    stripped = btrim("line", lit(string.whitespace))
    key = substring(unhex(sha2(ascii_lower(stripped), 256)), 1, 16)
    eligible_df = lines.filter(length(stripped) >= min_chars)
    return eligible_df.select(key.alias("key"), "doc_id", "text_hash", "line_no")


def _with_line_key_stats(
    lines: DataFrame, id_order: Column, first_id: Column
) -> DataFrame:
    """Add ``holders``: each key's document count (``docs``) and first document id (``keeper``).

    One sorted pass handles keys contained in a single range partition. Only a partition's first
    and last keys can span partitions, so those (at most two per partition) are aggregated
    separately and broadcast.
    """
    key_window = Window.partitionBy("range", "key").orderBy(id_order, "line_no")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_key = struct("doc_id")
    is_new_doc = ~lag(doc_key).over(key_window).eqNullSafe(doc_key)
    partition_stats = struct(
        count_if("opens").over(full_window).alias("docs"),
        first("doc_id").over(full_window).alias("keeper"),
    )

    bounds_df = lines.groupBy("range").agg(
        array(F.min("key"), F.max("key")).alias("keys")
    )
    boundary_keys_df = bounds_df.select(explode("keys").alias("key"))
    boundary_stats_df = (
        lines.join(broadcast(boundary_keys_df), "key", "left_semi")
        .select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(
            struct(count("*").alias("docs"), first_id.alias("keeper")).alias("overall")
        )
    )
    return (
        lines.withColumn("opens", is_new_doc)
        .withColumn("holders", partition_stats)
        .join(broadcast(boundary_stats_df), "key", "left")
        .withColumn("holders", coalesce("overall", "holders"))
    )


def _encode_keep_bitmaps(dropped_df: DataFrame) -> DataFrame:
    """Convert dropped line numbers into one run-length encoded keep bitmap per document."""
    words_df = dropped_df.groupBy(
        "doc_id", "text_hash", shiftright("line_no", 6).alias("word_no")
    ).agg(expr("~bit_or(shiftleft(1L, line_no % 64))").alias("bits"))
    doc_words_df = words_df.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_list(struct("word_no", "bits"))).alias("words")
    )

    def encode_entry(word: Column, index: Column) -> Column:
        previous = coalesce(get("words", index - 1)["word_no"], lit(-1))
        return struct(
            (word["word_no"] - previous - 1).alias("full"), word["bits"].alias("bits")
        )

    return doc_words_df.select(
        "doc_id", "text_hash", transform("words", encode_entry).alias("keep")
    )
