"""Short fingerprints from which the similarity of two texts can be estimated, in SQL functions.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each word shingle once and keeps the
least hash of every bin. Empty bins borrow from filled ones by optimal densification (Shrivastava,
2017). Only the lowest bits of each bin are stored, and the estimate is corrected for the matches
that these have by chance (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.scalar import array_literal
from riskloom.llm.frames import let, null_to_empty

HASHED_PROBES = 12


@dataclass(frozen=True)
class MinHasher:
    """Column functions for fingerprints of `bins` times `bits` bits, over shingles of `words`.

    Only fingerprints made with the same settings can be compared. Each row is handled on its own
    without a shuffle, so other rows and columns never matter.
    """

    words: int = 5
    bins: int = 128
    bits: int = 8

    def __post_init__(self):
        if self.words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("words must be at least 1, and bits 1, 2, 4, 8 or 16")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 32:
            raise ValueError("bins must be a power of two and fill at least 32 bits")

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of a whole text, of any length, in lower-case hex.

        Words are split at ASCII white space and compared in lower case. A text with too few words
        for a shingle is one shingle, so null, empty and blank texts share one fingerprint.
        """
        return let(
            let(self.bin_minima(self.shingle_hashes(text)), self.densify), self._pack
        )

    def similarity(self, first: Column | str, second: Column | str) -> Column:
        """The estimated Jaccard similarity, from 0 to 1; null if a fingerprint is null."""
        lowest_bits = sum(1 << at for at in range(0, 32, self.bits))

        def unequal_bins(at: Column) -> Column:
            a, b = (
                conv(substring(f, at, 8), 16, 10).cast("long") for f in (first, second)
            )
            return let(a.bitwiseXOR(b), count_unequal)

        def count_unequal(difference: Column) -> Column:
            shifted = [shiftright(difference, by) for by in range(self.bits)]
            return bit_count(reduce(Column.bitwiseOR, shifted).bitwiseAND(lowest_bits))

        places = array_literal(range(1, self.bins * self.bits // 4, 8), "int")
        unequal = aggregate(places, lit(0), lambda total, at: total + unequal_bins(at))
        estimate = 1 - unequal / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def shingle_hashes(self, text: Column | str) -> Column:
        """One hash of 63 bits per shingle; the highest bits are its bin."""

        def shingles(words: Column) -> Column:
            def shingle(at: Column) -> Column:
                members = [get(words, at + offset) for offset in range(self.words)]
                return shiftrightunsigned(xxhash64(*members), 1)

            last = greatest(size(words) - self.words, lit(0))
            return transform(sequence(lit(0), last), shingle)

        return let(
            regexp_extract_all(lower(null_to_empty(text)), lit(r"\S+"), 0), shingles
        )

    def bin_minima(self, hashes: Column) -> Column:
        """The least hash of each bin, or null for an empty bin.

        The lowest value of each bin is added as its marker. In sorted order a marker is followed
        by the bin's least hash, or by the next marker.
        """
        width = (1 << 63) // self.bins

        def minima(ordered: Column) -> Column:
            def after(marker_at: Column) -> Column:
                value = get(ordered, marker_at + 1)
                return when(value.bitwiseAND(width - 1) != 0, value)

            def is_marker(at: Column) -> Column:
                value = get(ordered, at)
                is_last = ~value.eqNullSafe(get(ordered, at + 1))
                return (value.bitwiseAND(width - 1) == 0) & is_last

            places = sequence(lit(0), size(ordered) - 1)
            return transform(F.filter(places, is_marker), after)

        markers = array_literal(range(0, 1 << 63, width), "long")
        return let(sort_array(concat(markers, hashes)), minima)

    def densify(self, minima: Column) -> Column:
        """Give each empty bin the value of the first filled bin in a probe order of its own.

        That order is the same for all texts: a few hashed probes, and then all bins sorted by a
        hash, so that the search ends even if a single bin is filled. A borrowed value is hashed
        with its new bin, or else two short texts whose lowest bits agree by chance would agree in
        every bin that borrows them.
        """
        every_bin = array_literal(range(self.bins), "int")

        def value_of(own: Column, filled: Column) -> Column:
            probes = [
                get(minima, F.hash(own, lit(attempt)).bitwiseAND(self.bins - 1))
                for attempt in range(HASHED_PROBES)
            ]

            def turn_of(other: Column) -> Column:
                return xxhash64(own, other).bitwiseAND(-self.bins).bitwiseOR(other)

            first = array_min(transform(filled, turn_of)).bitwiseAND(self.bins - 1)
            borrowed = coalesce(*probes, get(minima, first.cast("int")))
            return coalesce(get(minima, own), xxhash64(borrowed, own))

        return let(
            F.filter(every_bin, lambda at: get(minima, at).isNotNull()),
            lambda filled: transform(every_bin, lambda own: value_of(own, filled)),
        )

    def _pack(self, values: Column) -> Column:
        """The lowest bits of every bin, 32 bits at a time."""
        per_word = 32 // self.bits

        def word(first: Column) -> Column:
            fields = [
                shiftleft(
                    get(values, first + place).bitwiseAND((1 << self.bits) - 1),
                    32 - self.bits * (place + 1),
                )
                for place in range(per_word)
            ]
            return lpad(F.hex(reduce(add, fields)), 8, "0")

        words = transform(array_literal(range(0, self.bins, per_word), "int"), word)
        return lower(array_join(words, ""))
