import base64
import hashlib
import os
import random
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.byte_bpe import (
    DEFAULT_RANK_FILE,
    SPLIT_PATTERN,
    RankQueue,
    Tokenizer,
    Vocabulary,
)
from riskloom.llm.reports import bpe_round_trip
from riskloom.sources.tables import local_table
from tests.helpers import rows
from tests.llm.corpora import make_docs, read_stored_rows


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


def assert_round_trip(vocabulary, reference, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    mismatches = [
        t
        for t, actual in zip(texts, ids.to_pylist())
        if actual != reference.encode_ordinary(t)
    ]
    assert not len(mismatches), ascii(mismatches[0][:40])
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 9))))
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(300_000)
    for entry in entries * 2:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries * 2)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab 1'st\n\t\x1c\x85\xa0é—")))
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert_round_trip(vocabulary, library, texts)


def test_pre_tokenization_matches_tiktoken_for_all_assigned_characters(
    vocabulary, library
):
    # Regex engines disagree on characters that exist only in the latest Unicode versions.
    chars = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char for char in chars if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    assert_round_trip(vocabulary, library, [f"{char}'s" for char in assigned])


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_supports_ranks_out_of_merge_order(tokens, text):
    all_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(all_tokens)}
    assert_round_trip(Vocabulary(ranks), make_tiktoken_encoding(ranks), [text])


def test_round_trips_very_long_pre_tokens(vocabulary, library):
    letters = "".join(random.Random(0).choices("etaoinshré", k=300_000))
    assert_round_trip(
        vocabulary, library, [letters[:20_000], "a" * 20_001, " " * 5000 + "x"]
    )
    assert (
        vocabulary.decode(vocabulary.encode(pa.array([letters])))[0].as_py()
        == letters.encode()
    )


def test_decode_rejects_unknown_or_null_token_ids(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))
    with pytest.raises(ValueError):
        vocabulary.decode(pa.array([[1, None]]))


def test_tokenizer_handles_edge_case_rows(spark, library):
    texts = [None, "", "Hello, world", "Hello, world", "<|endoftext|>", "\0😀"]
    tokenizer = Tokenizer.load(spark)
    docs = make_docs(spark, enumerate(texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = rows(docs.select("doc_id", "ids", tokenizer.decode("ids")), "doc_id")
    filled = [text or "" for text in texts]
    assert actual == [
        (i, library.encode_ordinary(t), t.encode()) for i, t in enumerate(filled)
    ]

    # The text deliberately contains an invalid UTF-8 byte.
    invalid_df = local_table(spark, [(None, b"a\xff")], "ids array<int>, text binary")
    result_df = invalid_df.select(
        tokenizer.decode("ids"), tokenizer.encode(invalid_df.text.cast("string"))
    )
    assert rows(result_df) == [(b"", library.encode_ordinary("a\ufffd"))]
    assert rows(make_docs(spark, []).select(tokenizer.round_trip("text"))) == []


def test_round_trip_report_covers_all_documents(spark, data_dir, library):
    def build_expected_row(doc_id, text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        return doc_id, len(ids), *digests

    records = sorted(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    assert sorted(rows(bpe_round_trip(spark, data_dir))) == [
        build_expected_row(*r) for r in records
    ]
