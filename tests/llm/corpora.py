"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

from riskloom.sources.tables import local_table

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ra", "sü", "ti", "vo", "xe"]


def make_docs(spark, records):
    return local_table(spark, records, DOCS_SCHEMA)


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)
