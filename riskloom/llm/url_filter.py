"""Judging URLs by rules, and where no rule fits, by gradient-boosted trees on their spelling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    get,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.functions.scalar import ratio_or_zero
from riskloom.llm.frames import (
    ascii_lower,
    let,
    null_to_empty,
    stored,
    unique_column_name,
    with_struct_fields,
)
from riskloom.runtime import checkpoint

URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# A suffix's block rate is pulled towards the overall rate as if by this many further URLs.
PRIOR_URLS = 20
TRAINING_URLS_PER_TASK = 25_000


class Rule(NamedTuple):
    """Fits `host` and all its subdomains, if the path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    return ascii_lower(regexp_extract(null_to_empty(url), URL_PARTS, 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), URL_PARTS, 2)


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` that fits with its ``verdict``, or two nulls.

    The longest rule wins, and of equally long ones the first. A URL that is null or lacks ``://``
    has an empty host and path. The four columns replace any of their names.
    """
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best = coalesce(*fitting, lit(None)).cast("struct<rule: string, verdict: string>")
    parts = {"host": host_of(col(url_col)), "path": path_of(col(url_col))}
    return with_struct_fields(df.withColumns(parts), best)


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    block_above: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """`apply_rules` and `UrlClassifier.score`; where no rule fits, the score gives the verdict.

    Every row is kept and judged on its whole URL alone, so equal URLs get equal verdicts.
    """
    scored = classifier.score(apply_rules(df, rules, url_col), url_col)
    predicted = when(col("block_probability") > block_above, "block").otherwise("allow")
    return scored.withColumn("verdict", coalesce("verdict", predicted))


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is spelt; a null URL is empty."""
    url = null_to_empty(url)
    host = host_of(url)
    path = path_of(url)
    query = regexp_extract(url, URL_PARTS, 3)

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count(host, "[^.]+"),
        "path_depth": count(path, "[^/]+"),
        "host_hyphens": count(host, "-"),
        "digit_ratio": ratio_or_zero(count(url, "[0-9]"), length(url)),
        "entropy": _entropy(url),
        "parameters": count(query, "[^&;]+"),
        "parameter_values": count(query, "=[^&;]+"),
    }


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted trees over `lexical_features` and the block rates of a URL's suffixes.

    `suffixes` stays a table and is joined, since it grows with the labelled hosts. It is kept for
    two halves of the labelled URLs, and each URL is described by the half that it is not in, so
    that the trees never see a URL's own label in its features.
    """

    block_rate: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None = None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        blocked: Column,
        url_col: str = "url",
        trees: int = 20,
        depth: int = 4,
        max_training_urls: int = 200_000,
    ) -> UrlClassifier:
        """Learn from the rows in which the condition `blocked` is not null.

        Suffix statistics cover all labelled URLs; the trees are fitted on at most
        `max_training_urls` of them, drawn by a hash. A repeated URL counts once per label. With
        only one class, every URL is given to that class, and with no rows none is blocked.
        """
        examples = labelled.select(null_to_empty(url_col), blocked.cast("int")).toDF(
            "url", "label"
        )
        with stored(examples.dropna().distinct()) as urls:
            total, block_rate = urls.agg(F.count("*"), avg("label")).first()
            keys = explode(array(*_suffix_keys(col("url"), own_half=True))).alias("key")
            counts = [F.count("*").alias("urls"), F.sum("label").alias("blocked")]
            suffixes = checkpoint(
                urls.select(keys, "label").groupBy("key").agg(*counts)
            )
            untrained = cls(block_rate or 0.0, suffixes)
            if untrained.block_rate in (0.0, 1.0):
                return untrained

            # The filter leaves the exact cut little to sort, however many URLs there are.
            draw = shiftrightunsigned(xxhash64("url", "label"), 11) / 2.0**53
            drawn = urls.filter(draw < 1.1 * max_training_urls / total)
            described = untrained._with_features(drawn, "url", "features")
            sample = described.orderBy(draw).limit(max_training_urls)
            tasks = min(total, max_training_urls) // TRAINING_URLS_PER_TASK + 1
            booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=0)
            return cls(
                block_rate, suffixes, booster.fit(checkpoint(sample.repartition(tasks)))
            )

    def score(self, df: DataFrame, url_col: str = "url") -> DataFrame:
        """Add ``block_probability``, replacing any column of that name."""
        if self.trees is None:
            return df.withColumn("block_probability", lit(self.block_rate))
        features = unique_column_name(df, "_features")
        chances = unique_column_name(df, "_chances")
        trees = self.trees.copy().setFeaturesCol(features).setProbabilityCol(chances)
        trees.setRawPredictionCol("").setPredictionCol("")
        scored = trees.transform(self._with_features(df, url_col, features))
        probability = vector_to_array(col(chances))[1]
        return scored.withColumn("block_probability", probability).drop(
            features, chances
        )

    def _with_features(self, df: DataFrame, url_col: str, name: str) -> DataFrame:
        values, working = list(lexical_features(col(url_col)).values()), []
        for key in _suffix_keys(col(url_col), own_half=False):
            working.append(unique_column_name(df, "_suffix"))
            seen = col(working[-1])
            # Joined on an expression, both sides get a shuffle in which a hot suffix can be split.
            lookup = self.suffixes.select(struct("*").alias(working[-1]))
            df = df.join(lookup, key.eqNullSafe(seen["key"]), "left")
            urls = zeroifnull(seen["urls"])
            blocked = zeroifnull(seen["blocked"])
            rate = (blocked + PRIOR_URLS * self.block_rate) / (urls + PRIOR_URLS)
            values += [rate, log1p(urls)]
        vector = array_to_vector(array(*[value.cast("double") for value in values]))
        return df.withColumn(name, vector).drop(*working)


def _suffix_keys(url: Column, own_half: bool) -> list[Column]:
    """The last label of the host, its last two labels and the file extension, in one half."""
    half = (pmod(xxhash64(null_to_empty(url)), lit(2)) == 0) == lit(own_half)
    suffixes = {
        "top": substring_index(host_of(url), ".", -1),
        "site": substring_index(host_of(url), ".", -2),
        "file": ascii_lower(regexp_extract(path_of(url), r"\.([A-Za-z0-9]{1,8})\z", 1)),
    }
    return [
        concat_ws(":", half, lit(kind), suffix) for kind, suffix in suffixes.items()
    ]


def _entropy(text: Column) -> Column:
    """Bits per character, from the runs of the sorted characters."""

    def run_ends(chars: Column) -> Column:
        def end(char: Column, at: Column) -> Column:
            return when(~char.eqNullSafe(get(chars, at + 1)), at + 1)

        return array_compact(transform(chars, end))

    def bits(ends: Column) -> Column:
        def share(end: Column, at: Column) -> Column:
            return (end - zeroifnull(get(ends, at - 1))) / element_at(ends, -1)

        return aggregate(transform(ends, share), lit(0.0), lambda h, p: h - p * log2(p))

    return let(let(sort_array(split(text, "")), run_ends), bits)
