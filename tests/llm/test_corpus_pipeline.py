import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from riskloom.sources.tables import local_table
from tests.helpers import rows
from tests.llm.corpora import replace_random_words, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "rejected",
    "n_dropped",
    "hit_words",
    "component_id",
    "_key",
    "a.b",
]


def write_tables(spark, output_dir, texts):
    records = [
        (doc_id, t, None if doc_id == 3 else "xx", None, len(t or ""))
        for doc_id, t in texts
    ]
    docs = local_table(spark, records, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    benchmark_df = local_table(
        spark, [(1, random_text(900, 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return docs


def test_pipeline_applies_all_filters_and_keeps_clean_documents(spark, tmp_path):
    footer = random_text(901, 10)
    clean_texts = {doc_id: random_text(doc_id, 120) for doc_id in range(30)}
    clean_texts[29] = random_text(29, 40_000)
    texts = [
        (doc_id, f"{text}\n{footer}" if doc_id >= 24 else text)
        for doc_id, text in clean_texts.items()
    ]
    texts += [
        (-1, footer),
        (0, clean_texts[0]),
        (40, None),
        (41, ""),
        (42, "это придуманный текст на совсем другом языке"),
        (43, clean_texts[1]),
        (44, replace_random_words(clean_texts[2], 0, 2)),
        (45, f"{random_text(45, 100)} {random_text(900, 12)}"),
        (None, random_text(46, 100)),
    ]
    write_tables(spark, tmp_path, texts)
    result = corpus_pipeline.run(spark, str(tmp_path))

    clean_texts[29] += f"\n{footer}"
    expected = [
        (None, len(random_text(46, 100))),
        *((doc_id, len(text)) for doc_id, text in clean_texts.items()),
    ]
    assert rows(result.select("doc_id", "n_chars"), "doc_id") == expected
    for row in result.collect():
        assert row.decode_exactly and row.n_tokens == len(row.token_ids) > 0
        assert [row[name] for name in CONFLICTING_COLUMNS] == ["own"] * len(
            CONFLICTING_COLUMNS
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_and_null_row(spark, tmp_path, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = write_tables(spark, tmp_path, [(None, None)])
    assert rows(stage(spark, docs.limit(0), str(tmp_path))) == []
    result = stage(spark, docs, str(tmp_path))
    if name == "byte_bpe":
        assert rows(result.select("token_ids", "n_tokens", "decode_exactly")) == [
            ([], 0, True)
        ]
    else:
        assert result.dtypes == docs.dtypes
        assert rows(result) == ([] if name == "language_id" else rows(docs))
