from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from riskloom.llm.line_dedup import drop_repeated_lines, keep_bitmaps
from tests.helpers import rows
from tests.llm.corpora import make_docs, random_text

BOILERPLATE_LINE = "Every page of this invented site says thïs"


def reference_line_dedup(records, choose):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in records:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_id_by_line = {
        line: choose(doc_ids - {None})
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(doc_ids) >= 5
    }
    for doc_id, text in records:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("keep, choose", [("first", min), ("last", max)])
def test_edge_cases_and_line_spanning_range_partitions_match_reference(
    spark, keep, choose
):
    in_four_docs = random_text(1, 12)
    in_five_docs = "é" * 40
    records = [
        (i, f"{random_text(i, 9)}\n{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}")
        for i in range(100, 900)
    ]
    boundary_text = (
        f"{in_four_docs}\n{in_four_docs}\n{in_five_docs}\n{in_five_docs[1:]}\n"
    )
    records += [(doc_id, boundary_text) for doc_id in (1, 2, 3, 4, 4)]
    records += [
        (5, None),
        (6, ""),
        (107, f"\t {BOILERPLATE_LINE.replace('page', 'PAGE')}\x0b\r"),
        (108, f"{BOILERPLATE_LINE.upper()}\n\xa0{BOILERPLATE_LINE}"),
        (None, f"{in_five_docs}\n{in_five_docs[1:]}"),
        (None, BOILERPLATE_LINE),
        (
            109,
            "\n".join(
                BOILERPLATE_LINE if n % 997 in (0, 63, 64) else f"line {n}"
                for n in range(50_000)
            ),
        ),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("n_lines", "key", "keep", "text_hash", "_bitmap")
    }
    deduped_df = drop_repeated_lines(
        make_docs(spark, records).withColumns(conflicting_columns), keep=keep
    )
    assert deduped_df.columns == ["doc_id", "text", *conflicting_columns, "n_dropped"]
    actual = rows(deduped_df.select("doc_id", "text", "n_lines", "n_dropped"))
    assert Counter(actual) == Counter(reference_line_dedup(records, choose))


def test_bitmaps_omit_words_with_no_dropped_lines(spark):
    docs = make_docs(
        spark,
        [
            (1, BOILERPLATE_LINE),
            (2, "\n" * 641 + BOILERPLATE_LINE + "\n" * 500),
            (3, "other"),
        ],
    )
    bitmaps = keep_bitmaps(docs, min_docs=2)
    assert rows(bitmaps.select("doc_id", "keep")) == [(2, [(10, ~0b10)])]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_docs(spark, [])).count() == 0
