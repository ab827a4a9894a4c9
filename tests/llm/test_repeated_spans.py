import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskloom.llm.repeated_spans import longest_previous_factors, remove_repeated_spans
from riskloom.llm.reports import repeated_span_removal
from tests.helpers import rows
from tests.llm.corpora import (
    make_docs,
    replace_random_words,
    random_text,
    read_stored_rows,
)


def reference_span_dedup(records, size):
    """Yield (id, length, removed ranges, retained bytes), removing byte windows seen in an earlier document."""
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (t or "").encode())
        for doc_id, t in records
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(texts, key=lambda record: record[1]):
        for start in range(len(text) - size + 1):
            min_rank_by_window.setdefault(text[start : start + size], rank)
    for doc_id, rank, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if min_rank_by_window[text[start : start + size]] < rank:
                removal_mask[start : start + size] = b"\1" * size
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_reference(docs, records, size, **options):
    result = remove_repeated_spans(docs, size, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert Counter(actual) == Counter(reference_span_dedup(records, size))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 255]), st.integers(0, 6)),
        min_size=6,
        max_size=80,
    )
)
def test_longest_previous_factors_match_brute_force(byte_rank_pairs):
    content, ranks = np.array(byte_rank_pairs, np.uint8).T.copy()
    positions = np.arange(len(content) - 4)

    def common_prefix_length(a, b):
        return next((n for n in range(5) if content[a + n] != content[b + n]), 5)

    expected = [
        max(
            [0] + [common_prefix_length(a, b) for b in positions if ranks[b] < ranks[a]]
        )
        for a in positions
    ]
    assert (
        longest_previous_factors(content, positions, ranks[positions], 5).tolist()
        == expected
    )


def test_edge_cases_match_reference(spark):
    passage = random_text(1, 30)
    other_passage = random_text(2, 30)
    min_length_span = "".join(random.Random(3).choices("abcdefghij", k=50))
    records = [
        (-5, f"{other_passage} {other_passage}"),
        (1, None),
        (2, ""),
        (3, min_length_span),
        (4, min_length_span[:49]),
        (5, min_length_span[49:] + "!" * 60),
        (6, f"<{min_length_span}>"),
        (7, passage),
        (7, passage),
        (7, f"é{passage}"),
        (8, passage + min_length_span),
        (None, passage),
        (None, random_text(4, 20)),
        (None, random_text(4, 20)),
        (2**62, "\0" * 70),
        (2**62 + 1, "\0" * 55),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("id", "shard", "kept", "address")
    }
    assert_matches_reference(
        make_docs(spark, records).withColumns(conflicting_columns), records, 50
    )


@pytest.mark.parametrize("size, hot_anchor_count", [(50, 3), (9, 1000), (33, 20)])
def test_results_are_independent_of_partitioning(spark, size, hot_anchor_count):
    rng = random.Random(size)
    base_text = random_text(5, 120)
    footer = random_text(6, 12)
    texts = [replace_random_words(base_text, seed, seed % 7) for seed in range(40)]
    texts += [
        f"{random_text(seed, 15)} {footer} {random_text(-seed - 999, 5)}"
        for seed in range(10, 90)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(30)]
    records = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = make_docs(spark, records)
    assert_matches_reference(
        docs, records, size, shard_bytes=2000, hot_anchor_count=hot_anchor_count
    )


def test_very_long_and_periodic_texts(spark):
    long_text = random_text(7, 60_000)
    records = [
        (1, long_text),
        (2, "a" * 400_000),
        (3, long_text[1000:] + "ab" * 90_000),
        (4, "a" * 200_000),
    ]
    assert_matches_reference(make_docs(spark, records), records, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_docs(spark, [])).count() == 0


def test_report_matches_reference_for_all_documents(spark, data_dir):
    records = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_span_dedup(records, 50)
    ]
    assert sorted(rows(repeated_span_removal(spark, data_dir))) == sorted(expected)
