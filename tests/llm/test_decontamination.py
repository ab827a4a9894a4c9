import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error

from riskloom.llm import decontamination
from riskloom.llm.decontamination import WuManber, mark_benchmark_overlap
from riskloom.sources.tables import local_table
from tests.helpers import rows
from tests.llm.corpora import make_docs, random_text, random_words

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        size = min(10, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=40), min_size=1),
    st.text("ab", max_size=200),
)
def test_wu_manber_finds_all_occurrences(patterns, filler):
    text = (filler.join(sorted(patterns)) * 5).encode()
    patterns = [pattern.encode() for pattern in patterns]
    expected = [
        (start, p)
        for start in range(len(text))
        for p in patterns
        if text.startswith(p, start)
    ]
    assert sorted(WuManber(patterns).find(text)) == sorted(expected)


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_edge_cases_match_reference_with_one_or_many_benchmark_partitions(
    spark, part_bytes
):
    question = random_words(1, 25)
    items = [
        (2, " ".join(question)),
        (2, " ".join(question)),
        (10, "; ".join(question[5:18]).title()),
        (3, "Short item"),
        (3, "x"),
        (4, "Éa"),
        (5, None),
        (6, "?!"),
        (None, "nameless entry"),
    ]
    texts = [
        None,
        "",
        "...",
        " ".join(question[:9]),
        " ".join(question[9:18]),
        "_".join(question[3:20]),
        "a SHORT\n\nitem, a short items, short",
        "item x x",
        "éa ÉA",
        "one nameless entry",
        "one nameless entry",
        f"{random_text(2, 400_000)} {' '.join(question[-10:])}",
    ]
    conflicting_columns = {
        name: lit(0) for name in ("items", "_known", "_found", "_fields")
    }
    docs = (
        make_docs(spark, enumerate(texts)).coalesce(1).withColumns(conflicting_columns)
    )
    marked_df = mark_benchmark_overlap(
        docs, local_table(spark, items, ITEMS_SCHEMA), part_bytes=part_bytes
    )
    assert sorted(marked_df.columns) == sorted([*docs.columns, "n_words", "hit_words"])
    actual = sorted(rows(marked_df.select("doc_id", "n_words", "hit_words", "items")))
    assert actual == [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("gathered_bytes", [1, 1 << 20])
def test_builds_matchers_on_executors_and_scans_documents_lazily(
    spark, monkeypatch, gathered_bytes
):
    # The patch only breaks WuManber on the driver; workers import an unpatched copy.
    monkeypatch.setattr(WuManber, "__init__", lambda *_: 1 / 0)
    monkeypatch.setattr(decontamination, "GATHERED_BYTES", gathered_bytes)
    items = [(item_id, random_text(item_id, 30)) for item_id in range(6)]
    texts = [random_text(9, 30), " ".join(text for _, text in items)]
    docs = make_docs(spark, enumerate(texts))
    benchmark_df = local_table(spark, items, ITEMS_SCHEMA)
    marked_df = mark_benchmark_overlap(docs, benchmark_df, part_bytes=200)
    actual = sorted(rows(marked_df.select("doc_id", "n_words", "hit_words", "items")))
    assert actual == [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]

    unreadable_df = docs.withColumn(
        "text", raise_error("read too early").cast("string")
    )
    assert (
        mark_benchmark_overlap(unreadable_df, benchmark_df, part_bytes=200).columns
        == marked_df.columns
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs = make_docs(spark, [(None, "two words")])
    benchmark_df = local_table(spark, [(1, "two")], ITEMS_SCHEMA)
    assert rows(mark_benchmark_overlap(docs, benchmark_df.limit(0))) == [
        (None, "two words", 2, [], [])
    ]
    assert rows(mark_benchmark_overlap(docs.limit(0), benchmark_df)) == []
