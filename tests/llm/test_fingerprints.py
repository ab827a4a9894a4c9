import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from riskloom.llm.fingerprints import MinHasher
from riskloom.sources.tables import local_table
from tests.helpers import rows
from tests.llm.corpora import make_docs, random_text


@pytest.mark.parametrize("hasher", [MinHasher(), MinHasher(words=2, bins=32, bits=2)])
def test_bin_minima_densification_and_bit_packing(spark, hasher):
    texts = [
        random_text(1, 1),
        random_text(2, 9),
        random_text(3, 90),
        random_text(4, 3000),
        "again and " * 50,
    ]
    candidates_sql = "transform(array_compact(minima), donor -> xxhash64(donor, place))"
    steps_df = (
        make_docs(spark, enumerate(texts))
        .select(
            hasher.shingle_hashes("text").alias("hashes"), hasher.fingerprint("text")
        )
        .withColumn("minima", hasher.bin_minima(col("hashes")))
        .withColumn("values", hasher.densify(col("minima")))
        .withColumn(
            "offers", expr(f"transform(minima, (own, place) -> {candidates_sql})")
        )
    )
    for hashes, fingerprint, minima, values, candidates in steps_df.collect():
        min_by_bin = {
            value * hasher.bins >> 63: value for value in sorted(hashes, reverse=True)
        }
        assert minima == [min_by_bin.get(bin_index) for bin_index in range(hasher.bins)]
        for bin_index, value in enumerate(values):
            assert (
                value == min_by_bin[bin_index]
                if bin_index in min_by_bin
                else value in candidates[bin_index]
            )
        bits = "".join(f"{value % 2**hasher.bits:0{hasher.bits}b}" for value in values)
        assert fingerprint == f"{int(bits, 2):0{len(bits) // 4}x}"


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("size", [6, 600])
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(spark, bits, size):
    def make_text(pair_id, start):
        return " ".join(f"w{pair_id}-{i}" for i in range(start, start + size))

    hasher = MinHasher(words=1, bits=bits)
    texts = [
        (make_text(pair_id, 0), make_text(pair_id, size // 3)) for pair_id in range(200)
    ]
    pairs_df = local_table(spark, texts, "a string, b string")
    fingerprints_df = pairs_df.select(
        hasher.fingerprint("a").alias("a"), hasher.fingerprint("b").alias("b")
    )
    estimates = np.array(rows(fingerprints_df.select(hasher.similarity("a", "b"))))
    assert estimates.mean() == pytest.approx(0.5, abs=0.04)
    assert estimates.std() < (0.1 if size > 128 else 0.15)


def test_similarity_edge_cases(spark):
    hasher = MinHasher()
    long_text = random_text(5, 200_000)
    pairs = [
        (None, ""),
        (" \n", ""),
        ("Two  Words", "two words"),
        (long_text, long_text),
        ("", long_text),
    ]
    pairs += [(long_text, long_text[: len(long_text) // 2])]
    pairs_df = local_table(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        hasher.fingerprint("a").alias("a"), hasher.fingerprint("b").alias("b")
    )
    estimates = [
        value for (value,) in rows(fingerprints_df.select(hasher.similarity("a", "b")))
    ]
    assert (
        estimates[:4] == [1.0] * 4
        and 0 <= estimates[4] < 0.05
        and 0.35 < estimates[5] < 0.65
    )
    null_similarity = hasher.similarity(
        lit(None).cast("string"), hasher.fingerprint(lit("a"))
    )
    assert rows(spark.range(1).select(null_similarity)) == [(None,)]
    assert rows(pairs_df.limit(0).select(hasher.fingerprint("a"))) == []
