from collections import Counter

import pyarrow as pa
import pytest

from riskloom.llm.jaccard_join import similar_groups
from riskloom.llm.repeated_spans import remove_repeated_spans
from riskloom.llm.shards import ROW_BYTES, ShardedCorpus
from tests.helpers import rows
from tests.llm.corpora import make_docs, replace_random_words, random_text

PASSAGE = random_text(1, 100)
SHARD_BYTES = 40_000
# Skewed input: two groups of duplicate rows, each making up over a third of the table.
RECORDS = [
    *[(7, PASSAGE)] * 1_500,
    *[(None, None)] * 1_700,
    (8, replace_random_words(PASSAGE, 1, 1)),
    *[(doc_id, random_text(doc_id, 20)) for doc_id in range(10, 200)],
]


def collect_rows_by_shard(docs):
    """Return row counts keyed by (shard, id, size in bytes)."""

    def list_shard_rows(shard):
        sizes = shard.offsets[1:] - shard.offsets[:-1]
        return pa.table(
            {"shard": [shard.number] * len(sizes), "id": shard.ids, "size": sizes}
        )

    corpus = ShardedCorpus(docs, "doc_id", "text", SHARD_BYTES)
    return Counter(rows(corpus.map(list_shard_rows, "shard long, id long, size long")))


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark, RECORDS)


def test_duplicate_rows_are_sharded_evenly_and_deterministically(docs):
    shard_rows = collect_rows_by_shard(docs)
    shard_sizes = Counter()
    row_counts = Counter()
    for (shard, doc_id, size), count in shard_rows.items():
        shard_sizes[shard] += count * (size + ROW_BYTES)
        row_counts[doc_id, size] += count
    assert row_counts == Counter(
        (doc_id, len((text or "").encode())) for doc_id, text in RECORDS
    )
    assert max(shard_sizes.values()) < 3 * SHARD_BYTES
    assert len({shard for shard, doc_id, _ in shard_rows if doc_id is None}) > 1
    assert collect_rows_by_shard(docs.repartition(5)) == shard_rows


def test_duplicate_rows_across_shards_do_not_trigger_span_removal(docs):
    deduped_df = remove_repeated_spans(docs, shard_bytes=SHARD_BYTES)
    actual = Counter(rows(deduped_df.selectExpr("doc_id", "size(removed) > 0")))
    assert actual == Counter((doc_id, doc_id == 8) for doc_id, _ in RECORDS)


def test_duplicate_rows_across_shards_form_one_cluster(docs):
    groups_df = similar_groups(docs, shard_bytes=SHARD_BYTES)
    actual = Counter(rows(groups_df.select("doc_id", "component_id")))
    assert actual == Counter(
        (doc_id, 7 if doc_id == 8 else doc_id) for doc_id, _ in RECORDS
    )
