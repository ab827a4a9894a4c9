"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character n-grams. Each language is clustered
into a few centroids to cover different writing styles. A text is rejected if it is much further
from its nearest centroid than that centroid's training texts of similar size. Near-duplicates
count as one training text, so frequently crawled pages do not bias the model.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from riskloom.functions.batches import Batches, iter_slices
from riskloom.llm import arrays
from riskloom.llm.frames import (
    sliced_udf,
    stored,
    unique_column_name,
    with_struct_fields,
)
from riskloom.operators.ranking import top_n_per_group
from riskloom.runtime import collect_at_most, ship_package
from riskloom.sources.tables import local_table

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, size_class int, centroid int"
)
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
NUM_SIZE_CLASSES = FEATURE_BITS + 2
MAX_NGRAM_LENGTH = 4
CHARS_PER_SCAN = 1 << 20
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 10
# Drop clusters below this share so that a few mislabelled texts cannot form their own centroid.
MIN_CLUSTER_SHARE = 0.05
# Leave a text unassigned if its similarity to other members is below this fraction of the median.
MIN_MEMBER_SIMILARITY = 0.1
# A size class with fewer training texts derives its threshold from a neighbouring class.
MIN_CLASS_TEXTS = 5
# Near-duplicates match in at least one band. Each band combines MinHashes of 8-character shingles.
LSH_BANDS = 16
HASHES_PER_BAND = 3
SHINGLES_PER_SCAN = 1 << 13
BLANK = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Column `c` of `centroids` and row `c` of `min_scores` correspond to ``languages[c]``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    min_scores: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        centroids_per_language: int = 4,
        texts_per_language: int = 900,
        tolerance: float = 0.5,
    ) -> LanguageModel:
        """Fit on rows with a language label and at least one letter, ignoring other columns.

        Document frequencies and rejection thresholds use all such rows after exact and near
        deduplication within each language. Centroids are fitted on a hash-based sample of at most
        `texts_per_language` deduplicated, untruncated texts per language. The rejection threshold
        is `tolerance` times the median training score for a text's nearest centroid and size
        class. Exceeding `MAX_CENTROIDS` raises an error, which bounds the model size. Empty input
        produces a model with no languages.
        """
        ship_package(labelled_df.sparkSession)
        rows = labelled_df.select(
            col(text_col).alias("text"),
            col(lang_col).cast("string").alias("lang"),
            xxhash64(text_col).alias("text_hash"),
        ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        max_languages = MAX_CENTROIDS // centroids_per_language
        with stored(_deduplicate_texts(rows)) as deduped_df:
            sample_df = _sample_per_language(
                rows, deduped_df, texts_per_language, max_languages
            )
            idf = _inverse_document_frequencies(rows, deduped_df)
            languages, centroids = _fit_centroids(
                sample_df, idf, centroids_per_language
            )
            model = cls(
                languages, idf, centroids, np.zeros((len(languages), NUM_SIZE_CLASSES))
            )
            return replace(
                model, min_scores=tolerance * model._median_scores(rows, deduped_df)
            )

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Classify each full text, adding ``lang_pred``, ``score``, ``rejected``, ``size_class``.

        ``score`` is the cosine similarity to the nearest centroid, from 0 to 1. ``lang_pred`` is
        that centroid's language, even if the text is rejected; ties are broken alphabetically.
        ``size_class`` is the bit length of the number of distinct n-grams.

        Null texts and texts without letters are labelled ``und``, scored 0 and rejected. A model
        with no languages also labels all other texts ``und`` but does not reject them. Every row
        is scored independently and retained. Existing columns with these names are overwritten.
        """
        temp_col = unique_column_name(docs, "_prediction")
        scored_df = docs.withColumn(temp_col, self._prediction(docs, text_col))
        return with_struct_fields(scored_df, col(temp_col).dropFields("centroid")).drop(
            temp_col
        )

    def _prediction(self, docs: DataFrame, text_col: str) -> Column:
        ship_package(docs.sparkSession)
        model = docs.sparkSession.sparkContext.broadcast(self)
        return sliced_udf(lambda texts: model.value._predict(texts), PREDICTION_SCHEMA)(
            text_col
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
            "size_class": pa.int32(),
            "centroid": pa.int32(),
        }
        return pa.array(
            map(self._nearest, arrays.iter_strings(texts)), pa.struct(fields)
        )

    def _nearest(self, text: str) -> tuple[str, float, bool, int, int | None]:
        features, counts = ngram_counts(text)
        size_class = len(features).bit_length()
        if not size_class or not self.languages:
            return UNDETERMINED, 0.0, not size_class, size_class, None
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        best_idx = int(cosines.argmax())
        score = min(float(cosines[best_idx]), 1.0)
        rejected = bool(score < self.min_scores[best_idx, size_class])
        return self.languages[best_idx], score, rejected, size_class, best_idx

    def _median_scores(self, rows: DataFrame, deduped_df: DataFrame) -> np.ndarray:
        """Return the median training score per centroid and size class.

        A centroid with too few texts falls back to its language's medians.
        """
        # Rounding leaves about 1,000 distinct scores, which bounds the state of an exact median.
        medians_df = (
            with_struct_fields(rows, self._prediction(rows, "text"))
            .filter("lang = lang_pred")
            .groupBy("lang", "text_hash", "centroid", "size_class")
            .agg(F.min(F.round("score", 3)).alias("score"))
            .join(deduped_df, ["lang", "text_hash"], "semi")
            .withColumn("centroid", explode(array("centroid", lit(None))))
            .groupBy("lang", "centroid", "size_class")
            .agg(F.median("score").alias("median"), count("*").alias("texts"))
            .filter(col("texts") >= MIN_CLASS_TEXTS)
        )
        medians = defaultdict(dict)
        for language, centroid, size_class, median, _ in medians_df.collect():
            medians[language, centroid][size_class] = median
        scores = np.zeros_like(self.min_scores)
        for centroid, (language, row) in enumerate(zip(self.languages, scores)):
            medians_by_class = medians[language, centroid] or medians[language, None]
            for size_class, median in sorted(medians_by_class.items()):
                if not row.any():
                    # For short texts, similarity scales with the square root of the n-gram count.
                    row[:] = median * 2.0 ** (
                        (np.arange(NUM_SIZE_CLASSES) - size_class) / 2
                    )
                row[size_class:] = median
        return scores


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of a text's lowercased words and their counts."""
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    code_points = _normalized_code_points(text)
    if len(code_points) <= CHARS_PER_SCAN:
        return np.unique(
            _ngram_hashes(code_points, len(code_points)), return_counts=True
        )
    counts = np.zeros(NUM_FEATURES, np.int64)
    for chunk in iter_slices(len(code_points), CHARS_PER_SCAN):
        hashes = _ngram_hashes(code_points[chunk.start :], CHARS_PER_SCAN)
        counts += np.bincount(hashes, minlength=NUM_FEATURES)
    return np.flatnonzero(counts).astype(np.uint32), counts[counts > 0]


def _normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, separated and padded by single spaces."""
    code_points = _letter_table().take(
        np.frombuffer(f"  {text} ".encode("utf-32-le"), "<u4")
    )
    keep_mask = (code_points[1:] != BLANK) | (code_points[:-1] != BLANK)
    keep_mask[0] = True
    return code_points[1:][keep_mask]


def _ngram_hashes(code_points: np.ndarray, num_starts: int) -> np.ndarray:
    """Return the feature indices of all n-grams starting in the first `num_starts` positions."""
    hashes = np.zeros(num_starts, np.uint32)
    hashes_by_length = []
    for offset in range(MAX_NGRAM_LENGTH):
        next_chars = code_points[offset : offset + num_starts]
        hashes = (hashes[: len(next_chars)] ^ next_chars) * np.uint32(0x9E3779B1)
        hashes_by_length.append(hashes)
    return np.concatenate(hashes_by_length) >> (32 - FEATURE_BITS)


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to lowercase, the rest to spaces."""
    chars = map(chr, range(sys.maxunicode + 1))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in chars
    )
    return np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(rows: DataFrame, deduped_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over the texts identified by `deduped_df`.

    Each task emits a partial count per feature, with its total document count at the last index.
    """

    def count_doc_freqs(batches: Batches) -> Batches:
        freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            freqs[NUM_FEATURES] += batch.num_rows
            for text in arrays.iter_strings(batch["text"]):
                freqs[ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(freqs), "texts": freqs[freqs > 0]}
        )

    texts = rows.dropDuplicates(deduped_df.columns).join(
        deduped_df, deduped_df.columns, "semi"
    )
    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    freqs = np.zeros(NUM_FEATURES + 1)
    freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + freqs[NUM_FEATURES]) / (1 + freqs[:NUM_FEATURES]))).astype(
        np.float32
    )


def _lsh_keys(texts: pa.Array) -> pa.ListArray:
    """Return `LSH_BANDS` MinHash band keys per full text. More similar texts share more keys."""
    seeds = arrays.mix64(np.arange(1, LSH_BANDS * HASHES_PER_BAND + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32)[:, None] | 1
    signatures = np.full((len(texts), len(seeds)), np.iinfo(np.uint32).max, np.uint32)
    for signature, text in zip(signatures, arrays.iter_strings(texts)):
        shingles = _normalized_code_points(text)
        for width in (1, 2, 4):
            mixed = shingles * np.uint32(0x9E3779B1)
            mixed ^= mixed >> 15
            mixed[:-width] += shingles[width:] * np.uint32(2 * width + 1)
            shingles = mixed
        for chunk in iter_slices(len(shingles), SHINGLES_PER_SCAN):
            np.minimum(
                signature, (multipliers * shingles[chunk]).min(axis=1), out=signature
            )
    keys = arrays.mix64(signatures + seeds).reshape(-1, HASHES_PER_BAND).sum(axis=1)
    return arrays.to_list_array(
        keys.view(np.int64), np.arange(len(texts) + 1) * LSH_BANDS
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return ``lang`` and ``text_hash`` for texts that have no near-duplicate with a lower hash.

    An edit changes some band keys but rarely all of them, so a text is retained only if it has
    the lowest hash in every one of its buckets.
    """
    keys = sliced_udf(_lsh_keys, "array<long>")("text")
    return (
        rows.select("lang", "text_hash", keys.alias("keys"))
        .select("lang", "text_hash", explode("keys").alias("key"))
        .groupBy("lang", "key")
        .agg(F.min("text_hash").alias("text_hash"))
        .groupBy("lang", "text_hash")
        .count()
        .filter(col("count") == LSH_BANDS)
        .drop("count")
    )


def _sample_per_language(
    rows: DataFrame, deduped_df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return n-gram counts for each language's deduplicated texts with the lowest ``draw``."""
    # Rehash to avoid sampling bias: the representative of a large duplicate group has a low hash.
    draws_df = deduped_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text_hash"), 11) / 2.0**53
    )
    counts_df = draws_df.groupBy("lang").count()
    fractions = [
        (language, (1.2 * sample_size + 20) / num_texts)
        for language, num_texts in collect_at_most(
            counts_df, max_languages, "languages"
        )
    ]
    fractions_df = local_table(
        rows.sparkSession, fractions, "lang string, share double"
    )
    candidates_df = draws_df.join(broadcast(fractions_df), "lang").filter(
        "draw < share"
    )
    sample_df = rows.join(broadcast(candidates_df), ["lang", "text_hash"]).distinct()

    def vectorize(texts: pa.Array) -> pa.ListArray:
        vectors = [
            np.column_stack(ngram_counts(text)) for text in arrays.iter_strings(texts)
        ]
        offsets = arrays.lengths_to_offsets([pairs.size for pairs in vectors])
        return arrays.to_list_array(
            np.concatenate(vectors).ravel().astype(np.int32), offsets
        )

    pairs = sliced_udf(vectorize, "array<int>")("text")
    ngrams = sample_df.select("lang", "draw", pairs.alias("pairs"))
    return top_n_per_group(ngrams, ["lang"], [col("draw")], sample_size).filter(
        size("pairs") > 0
    )


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, centroids_per_language: int
) -> tuple[tuple[str, ...], np.ndarray]:
    """Cluster each language's sample in a separate task."""

    def fit_group(texts: pa.Table) -> pa.Table:
        lists = texts.sort_by("rank")["pairs"].combine_chunks()
        features, counts = lists.flatten().to_numpy().reshape(-1, 2).T
        bounds = np.cumsum(lists.value_lengths().to_numpy() // 2)[:-1]
        count_vectors = zip(np.split(features, bounds), np.split(counts, bounds))
        vectors = [
            (indices, _normalized_tfidf(indices, tf, idf))
            for indices, tf in count_vectors
        ]
        centroids = pa.array(
            [_spherical_k_means(vectors, centroids_per_language).T.ravel()]
        )
        return pa.table({"lang": texts["lang"][:1], "centroids": centroids})

    fitted_df = sample_df.groupBy("lang").applyInArrow(
        fit_group, "lang string, centroids array<float>"
    )
    table = fitted_df.toArrow().sort_by("lang")
    lists = table["centroids"].combine_chunks()
    languages = np.repeat(
        table["lang"].to_numpy(), lists.value_lengths().to_numpy() // NUM_FEATURES
    )
    return (
        tuple(languages),
        lists.flatten().to_numpy().reshape(-1, NUM_FEATURES).T.copy(),
    )


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Return up to `k` unit-norm centroids as matrix columns.

    The vectors must be in random order, because the first `k` seed the clusters.
    """
    members = np.eye(len(vectors), k, dtype=bool)
    for _ in range(KMEANS_ITERATIONS):
        sizes = members.sum(axis=0)
        members = members[:, sizes >= min(MIN_CLUSTER_SHARE * sizes.sum(), sizes.max())]
        sums = np.zeros((NUM_FEATURES, members.shape[1]), np.float32)
        for text_idx, cluster_idx in zip(*members.nonzero()):
            features, weights = vectors[text_idx]
            sums[features, cluster_idx] += weights
        norms = np.linalg.norm(sums, axis=0)

        products = np.array(
            [weights @ sums.take(indices, axis=0) for indices, weights in vectors]
        )
        nearest = np.eye(len(norms), dtype=bool)[(products / norms).argmax(axis=1)]
        similarity = (np.maximum(products - members, 0) / norms).max(
            axis=1, keepdims=True
        )
        members = nearest & (
            similarity >= MIN_MEMBER_SIMILARITY * np.median(similarity)
        )
    return sums / norms
