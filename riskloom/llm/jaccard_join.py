"""Exact groups of near-duplicate documents, by a Jaccard join on adaptive multi-match prefixes.

Two sets can only be similar if their shortest prefixes meet in some *list*: the postings of one
shingle. Such a candidate must then share several shingles of the lengthened prefixes (see
`shingle_sets`) before the whole sets are fetched and compared.

A large group of near copies has far more similar pairs than it takes to connect it. So each set is
first tried against a single leader of its lists, and the exhaustive join that follows pairs only
sets that are not yet connected. No link that could change a group is skipped.
"""

from __future__ import annotations

from contextlib import ExitStack
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_prepend,
    call_function,
    ceil,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm import shards
from riskloom.llm.components import connected_components, replace_with_root
from riskloom.llm.frames import stored, unique_column_name
from riskloom.llm.shingle_sets import ordered_sets
from riskloom.operators.joins import attach
from riskloom.runtime import checkpoint

# Leaders are tried again while the open pairs exceed this many per posting and keep halving.
PAIRS_PER_POSTING = 16
PROBES_PER_TILE = 1024
GROUP_COLUMNS = ("group", "other_group")


def similar_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = shards.SHARD_BYTES,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are split at ASCII white space, with A to Z in lower case. A document's set holds its
    distinct runs of `words` words, or all its words as one run if it has fewer. Documents link if
    the Jaccard similarity of their sets reaches `threshold`, in exact arithmetic on 64-bit
    shingle hashes. ``component_id`` is the smallest id reachable by links.

    A null or blank text has an empty set and links with nothing, nor does a row with a null id,
    whose component is null. Rows with the same id share their component. Texts of any length are
    compared in full, other columns are ignored, and no rows give no rows.
    """
    ratio = _to_fraction(threshold)
    corpus = shards.ShardedCorpus(docs, id_col, text_col, shard_bytes)
    with ExitStack() as scratch:
        rows, sets, members = _distinct_sets(corpus, words, ratio, scratch)
        links = [members, *_connecting_links(sets, ratio, scratch)]
        roots = scratch.enter_context(
            connected_components(reduce(DataFrame.union, links))
        )
        alone = rows.selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS component_id"
        )
        return checkpoint(replace_with_root(alone, "component_id", roots))


def similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = shards.SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """The links behind `similar_groups`, for when each of them matters: links and members.

    Documents with equal sets form a class, named by its smallest id. The links are ``(class_id,
    other_class_id, similarity)`` for every two similar classes, the smaller id first. The members
    are ``(doc_id, class_id)`` for the other documents of each class. Odd rows are treated as in
    `similar_groups`, which is the cheaper way to deduplicate: the links among many different near
    copies are quadratic in number.
    """
    ratio = _to_fraction(threshold)
    corpus = shards.ShardedCorpus(docs, id_col, text_col, shard_bytes)
    with ExitStack() as scratch:
        _, sets, members = _distinct_sets(corpus, words, ratio, scratch)
        lists = scratch.enter_context(
            stored(_multi_group_postings(_prefix_postings(sets, ratio)))
        )
        links = _verify(_cross_group_candidates(lists, ratio), sets, ratio).select(
            least(*GROUP_COLUMNS).alias("class_id"),
            greatest(*GROUP_COLUMNS).alias("other_class_id"),
            "similarity",
        )
        return checkpoint(links), checkpoint(members.distinct())


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep, with all its columns, the document with the smallest id in each of `similar_groups`.

    Rows that repeat both an id and a text are kept once. Otherwise rows with a null id all stay.
    Only the rows of repeated ids are compared for that, and each task first drops its own repeats,
    so a mass of equal rows never meets in one place.
    """
    groups = similar_groups(docs, words, threshold, id_col, text_col)
    ids = groups.groupBy("doc_id").agg(
        expr("count(*) > 1").alias("repeated"),
        expr("count_if(doc_id > component_id) > 0").alias("later"),
    )
    single = _filter_by_ids(docs, id_col, ids.filter("repeated OR later"), "left_anti")
    repeated_ids = ids.filter("repeated AND NOT later")
    if repeated_ids.isEmpty():
        return single
    repeated = _filter_by_ids(docs, id_col, repeated_ids, "left_semi")
    return single.union(repeated.dropDuplicates([id_col, text_col]))


def _filter_by_ids(docs: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """A semi or anti join in which null is an id like any other, and a hot one can be split."""
    listed = unique_column_name(docs, "_listed")
    same_id = col(id_col).cast("long").eqNullSafe(col(listed))
    return docs.join(ids.select(col("doc_id").alias(listed)), same_id, how)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < (ratio := Fraction(threshold).limit_denominator(1_000_000)) <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return ratio


def _distinct_sets(
    corpus: shards.ShardedCorpus, words: int, ratio: Fraction, scratch: ExitStack
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All `ordered_sets`, the distinct linkable ones with their first ``owner``, and the copies."""
    rows = scratch.enter_context(stored(ordered_sets(corpus, words, ratio)))
    linkable = rows.filter("set_key IS NOT NULL AND doc_id IS NOT NULL")
    details = [
        first(name).alias(name) for name in ("size", "matches", "prefix", "shared")
    ]
    distinct = linkable.groupBy("set_key").agg(F.min("doc_id").alias("owner"), *details)
    sets = scratch.enter_context(stored(distinct))
    owned = attach(linkable, sets.select("set_key", "owner"), "set_key", hot_keys=True)
    return (
        rows,
        sets,
        owned.filter("doc_id != owner").selectExpr("doc_id", "owner AS class_id"),
    )


def _connecting_links(
    sets: DataFrame, ratio: Fraction, scratch: ExitStack
) -> list[DataFrame]:
    """Tables of pairs of owners that connect exactly what all similar pairs would connect."""
    postings = _prefix_postings(sets, ratio)
    links = []
    earlier_pairs = float("inf")
    for attempt in count():
        similar = _verify(_leader_pairs(postings, attempt), sets, ratio)
        roots = scratch.enter_context(
            connected_components(similar.select(*GROUP_COLUMNS))
        )
        links.append(roots)
        regrouped = replace_with_root(postings, "group", roots)
        lists = scratch.enter_context(stored(_multi_group_postings(regrouped)))
        size, pairs = lists.agg(
            F.count("*"), F.sum(_candidate_pair_count().cast("double"))
        ).first()
        if not size:
            return links
        if pairs <= PAIRS_PER_POSTING * size or pairs > earlier_pairs / 2:
            return [
                *links,
                _verify(_cross_group_candidates(lists, ratio), sets, ratio).select(
                    *GROUP_COLUMNS
                ),
            ]
        postings = lists.select(*postings.columns)
        earlier_pairs = pairs


def _min_overlap(size: Column, other_size: Column, ratio: Fraction) -> Column:
    """The fewest common shingles with which sets of these sizes are similar."""
    share = ratio / (1 + ratio)
    rounded_up = (size + other_size) * share.numerator + share.denominator - 1
    return call_function("div", rounded_up, lit(share.denominator))


def _prefix_postings(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """A row for each shingle of a shortest prefix, with the number of shingles ``left`` from it.

    It is ``indexed`` if a match could begin there with a set that is no smaller.
    """
    shortest = F.slice("prefix", 1, F.size("prefix") - col("matches") + 1)
    before = array_prepend("prefix", lit(None).cast("long"))
    steps = zip_with(
        shortest, before, lambda a, b: struct(a.alias("at"), b.alias("after"))
    )
    listed = sets.withColumn("left", F.size("shared")).select(
        "set_key", "owner", "size", "left", posexplode(steps).alias("place", "step")
    )
    left = col("left") - col("place")
    return listed.filter("step.at IS NOT NULL").select(
        col("step.at").alias("shingle"),
        col("step.after").alias("previous"),
        "set_key",
        col("owner").alias("group"),
        "size",
        left.alias("left"),
        (left >= _min_overlap(col("size"), col("size"), ratio)).alias("indexed"),
    )


def _leader_pairs(postings: DataFrame, attempt: int) -> DataFrame:
    """Each set with the set of another group that leads most of its lists.

    At first a list is led by the set with the fewest rarer shingles, as an original has among its
    edited copies. Later leaders are drawn by a hash.
    """
    merit = xxhash64("set_key", lit(attempt)) if attempt else col("left") / col("size")
    leader = F.max(struct(merit.alias("merit"), "set_key", "group")).alias("leader")
    leaders = postings.filter("indexed").groupBy("shingle").agg(leader)
    led = attach(postings, leaders, "shingle", hot_keys=True).filter(
        "group != leader.group"
    )
    other = [
        col("leader.set_key").alias("other_key"),
        col("leader.group").alias("other_group"),
    ]
    votes = led.groupBy("set_key", "group", *other).count()
    best = F.max(struct("count", "other_key", "other_group")).alias("best")
    chosen = votes.groupBy("set_key", "group").agg(best)
    return chosen.select("set_key", "group", "best.other_key", "best.other_group")


def _multi_group_postings(postings: DataFrame) -> DataFrame:
    """The postings of lists that hold several groups, marked ``inside`` their largest or not."""
    groups = postings.groupBy("shingle", "group").agg(
        F.count("*").alias("members"), F.max("indexed").alias("indexed")
    )
    lists = groups.groupBy("shingle").agg(
        F.max(struct("members", "group")).alias("largest"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max("indexed").alias("has_index"),
    )
    marked = attach(
        postings, lists.filter("outsiders > 0 AND has_index"), "shingle", hot_keys=True
    )
    return marked.filter("has_index").select(
        *postings.columns,
        (col("group") == col("largest.group")).alias("inside"),
        col("largest.members").alias("insiders"),
        "outsiders",
    )


def _candidate_pair_count() -> Column:
    """How many postings the exhaustive join would hold against this one."""
    return expr("IF(indexed, outsiders + IF(inside, 0, insiders), 0)")


def _cross_group_candidates(lists: DataFrame, ratio: Fraction) -> DataFrame:
    """All sets of different groups whose first common shingle leaves room for enough more.

    Postings inside a list's largest group never meet each other, and a long list is cut into
    tiles, each of which gets a copy of the indexed postings that it has to meet.
    """

    def tiles(inside: Column) -> Column:
        probes = when(inside, col("insiders")).otherwise(col("outsiders"))
        return ceil(probes / PROBES_PER_TILE)

    lane = col("lane")
    posting = struct("size", "set_key", "group", "left", "previous")
    own_tile = pmod(xxhash64("set_key"), tiles(lane))
    probes = lists.withColumn("lane", col("inside")).select(
        "shingle", lane, own_tile.alias("tile"), posting.alias("a")
    )
    lanes = explode(expr("IF(inside, array(false), array(false, true))"))
    every_tile = explode(sequence(lit(0), tiles(lane) - 1))
    index = (
        lists.filter("indexed")
        .withColumn("lane", lanes)
        .select("shingle", lane, every_tile.alias("tile"), posting.alias("b"))
    )
    overlap = _min_overlap(col("a.size"), col("b.size"), ratio)
    return (
        probes.join(index, ["shingle", "lane", "tile"])
        .filter(
            "a.group != b.group AND a > b AND (a.previous = b.previous) IS NOT TRUE"
        )
        .filter(least("a.left", "b.left") >= overlap)
        .selectExpr(
            "a.set_key", "a.group", "b.set_key AS other_key", "b.group AS other_group"
        )
        .distinct()
    )


def _verify(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """The groups and ``similarity`` of pairs that pass the prefix test and then prove similar."""
    head = struct("size", "matches", "prefix", F.size("shared").alias("left"))
    ours = sets.select("set_key", head.alias("a"))
    theirs = sets.select(col("set_key").alias("other_key"), head.alias("b"), "shared")
    overlap = _min_overlap(col("a.size"), col("b.size"), ratio)
    matches = least("a.matches", "b.matches")

    def prefix(side: Column) -> Column:
        # The first `matches` common shingles leave room for the rest of the overlap behind them.
        return F.slice(
            side["prefix"], 1, greatest(side["left"] - overlap + matches, lit(0))
        )

    promising = (
        pairs.join(ours, "set_key")
        .join(theirs, "other_key")
        .filter(F.size(array_intersect(prefix(col("a")), prefix(col("b")))) >= matches)
        .withColumns({"overlap": overlap, "sizes": col("a.size") + col("b.size")})
    )
    return (
        promising.join(sets.selectExpr("set_key", "shared AS own"), "set_key")
        .withColumn("common", F.size(array_intersect("own", "shared")))
        .filter("common >= overlap")
        .selectExpr(*GROUP_COLUMNS, "common / (sizes - common) AS similarity")
    )
