import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from riskloom.llm import language_id
from riskloom.llm.language_id import LanguageModel, ngram_counts
from riskloom.llm.reports import language_predictions
from riskloom.sources.tables import local_table, read_table
from tests.helpers import rows
from tests.llm.corpora import make_docs, random_text, read_stored_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return LanguageModel.fit(
        read_table(spark, data_dir, "documents"), texts_per_language=80
    )


def test_ngram_counts_are_invariant_to_case_symbols_and_chunk_size(monkeypatch):
    text = random_text(1, 300)
    expected = ngram_counts(text)
    np.testing.assert_array_equal(
        expected, ngram_counts(f"1. {text.upper().replace(' ', ', ')}!")
    )
    monkeypatch.setattr(language_id, "CHARS_PER_SCAN", 37)
    np.testing.assert_array_equal(expected, ngram_counts(text))
    assert ngram_counts("ab")[1].sum() == 4 + 3 + 2 + 1


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert (
        sorted(set(model.languages)) == ["de", "en", "es", "fr"]
        and len(model.languages) > 8
    )
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-4)


def test_identify_handles_edge_cases_and_unseen_languages(spark, data_dir, model):
    texts_by_lang = {"en": [], "fr": []}
    for text, lang in read_stored_rows(data_dir, "documents", "text", "lang"):
        texts_by_lang.get(lang, []).append(text)
    mostly_french = " ".join(texts_by_lang["en"][:3] + texts_by_lang["fr"] * 4)
    texts = [
        None,
        "",
        "12 + 3 = 15 \u0301",
        "это придуманный текст на другом языке",
        random_text(2, 300),
    ]
    docs = make_docs(
        spark, [*enumerate(texts), (None, mostly_french), (None, mostly_french)]
    )
    result = model.identify(docs.withColumn("score", lit("x"))).collect()
    predictions = [(row.lang_pred, row.score, row.rejected) for row in result]
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert all(
        lang in model.languages and rejected for lang, _, rejected in predictions[3:5]
    )
    assert predictions[5] == predictions[6] and predictions[5][::2] == ("fr", False)
    assert model.identify(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("copies_per_text", [0.5, 20])
def test_short_near_duplicates_in_training_data_do_not_change_rejections(
    spark, data_dir, copies_per_text
):
    stored_rows = read_stored_rows(data_dir, "documents", "text", "lang")
    english_docs = [
        text.split() for text, lang in stored_rows if lang == "en" and len(text) > 1_000
    ]
    base_words, *snippets = [words[-20:] for words in english_docs[:100]]
    clean_rows = stored_rows + [(" ".join(words), "en") for words in snippets]
    # Synthetic data: near-duplicates with one word replaced by a random one, and a text in an unseen language.
    near_duplicates = [
        (
            " ".join(
                [
                    *base_words[: seed % 20],
                    random_text(seed, 1),
                    *base_words[seed % 20 + 1 :],
                ]
            ),
            "en",
        )
        for seed in range(int(copies_per_text * len(clean_rows)))
    ]
    russian_text = "это придуманный текст на другом языке, примерно такой же длины, как и все эти копии"
    docs = make_docs(
        spark, enumerate([russian_text, *(text for text, _ in clean_rows)])
    )

    def get_rejected_ids(labelled):
        model = LanguageModel.fit(local_table(spark, labelled, LABELLED_SCHEMA))
        return {row.doc_id for row in model.identify(docs).filter("rejected").collect()}

    baseline_rejected_ids = get_rejected_ids(clean_rows)
    assert 0 in baseline_rejected_ids and len(baseline_rejected_ids) < 0.01 * len(
        clean_rows
    )
    assert get_rejected_ids(clean_rows + near_duplicates) == baseline_rejected_ids


def test_skips_invalid_training_rows_and_breaks_ties_alphabetically(spark):
    labelled = [
        ("same words", "b"),
        ("same words", "a"),
        ("same words", "a"),
        ("other", None),
    ]
    model = LanguageModel.fit(
        local_table(spark, [*labelled, (None, "c"), ("1", "d")], LABELLED_SCHEMA)
    )
    assert model.languages == ("a", "b")
    row = model.identify(make_docs(spark, [(1, "Same words!")])).first()
    assert (row.lang_pred, row.score, row.rejected) == (
        "a",
        pytest.approx(1, abs=1e-5),
        False,
    )


def test_empty_model_rejects_only_texts_without_letters(spark):
    model = LanguageModel.fit(local_table(spark, [], LABELLED_SCHEMA))
    predictions_df = model.identify(make_docs(spark, [(1, "word"), (2, None)]))
    assert rows(predictions_df.select("lang_pred", "rejected")) == [
        ("und", False),
        ("und", True),
    ]


def test_report_is_accurate_with_held_out_labels_masked(spark, data_dir, tmp_path):
    masked_lang = expr("IF(crc32(string(doc_id)) % 3 = 1, 'hidden', lang)")
    docs = read_table(spark, data_dir, "documents").withColumn("lang", masked_lang)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    true_labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, str(tmp_path)).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.96
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01
