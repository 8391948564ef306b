"""MinHash signatures and Jaccard similarity for lines, implemented with native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import odd_multipliers

RANK_BITS = 29
BITMAP_WORDS = 32
PROBES = 9
DIVIDER = 2**62


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, regardless of how often its lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def _encode_fixed_width(line_col: str, width: int) -> Column:
    """Encode a line so that all shingles have the same byte length and can be sliced without scanning the line.

    The default encoding is UTF-16. A line with surrogate pairs is encoded as its concatenated shingles
    instead, with each oversized shingle replaced by a digest. A trailing byte makes the length odd to mark this format.
    """

    def encode_as_shingles(encoded: Column) -> Column:
        def is_char_boundary(offset: Column) -> Column:
            return ~F.substring(encoded, offset, 1).between(
                F.lit(b"\xdc"), F.lit(b"\xdf")
            )

        def encode_shingle(start: Column, end: Column) -> Column:
            shingle = F.substring(encoded, start, end - start)
            return F.when(
                end - start > 2 * width,
                F.rpad(F.unhex(F.md5(shingle)), 2 * width, F.lit(b"\0")),
            ).otherwise(shingle)

        def concat_shingles(boundaries: Column) -> Column:
            count = F.greatest(F.size(boundaries) - width, F.lit(1))
            shingles = F.zip_with(
                F.slice(boundaries, 1, count),
                F.slice(boundaries, -count, count),
                encode_shingle,
            )
            return F.concat(
                F.array_join(shingles.cast("array<string>"), "").cast("binary"),
                F.lit(b"\0"),
            )

        return let(
            F.filter(
                F.sequence(F.lit(1), F.length(encoded) + 1, F.lit(2)), is_char_boundary
            ),
            concat_shingles,
        )

    def choose_encoding(encoded: Column) -> Column:
        return F.when(F.length(encoded) == 2 * F.length(line_col), encoded).otherwise(
            encode_as_shingles(encoded)
        )

    return let(F.encode(line_col, "UTF-16BE"), choose_encoding)


def _shingle_offsets(encoded: Column, width: int) -> Column:
    stride = F.when(F.length(encoded) % 2 == 1, 2 * width).otherwise(2)
    return F.sequence(
        F.lit(1), F.greatest(F.length(encoded) - 2 * width + 1, F.lit(1)), stride
    )


def _hash_shingle(encoded: Column, start: Column, width: int) -> Column:
    return F.xxhash64(F.substring(encoded, start, 2 * width))


def _shingle_hashes(line_col: str, width: int) -> Column:
    """Return the hashes of a line's shingles."""

    def hash_shingles(encoded: Column) -> Column:
        return F.transform(
            _shingle_offsets(encoded, width),
            lambda start: _hash_shingle(encoded, start, width),
        )

    return let(_encode_fixed_width(line_col, width), hash_shingles)


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are similar if the Jaccard similarity of their ``width``-character shingles is at least ``threshold``."""

    threshold: float = 0.8
    width: int = 8
    bands: int = 10
    band_rows: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.band_rows not in (1, 2, 4, 8):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a band have 1, 2, 4 or 8 rows"
            )

    @property
    def bins(self) -> int:
        return self.bands * self.band_rows

    def allows(self, total_size: Column, diff_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return diff_size.cast("long") * (denominator + numerator) <= total_size.cast(
            "long"
        ) * (denominator - numerator)

    def _lowest_ranks(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` with ``lowest``, the minimum shingle rank per bin (null for an empty bin)."""
        encoded = F.col("units")
        shingle_hash = F.col("hash")
        hashes = (
            nodes.select(
                "node", "line", _encode_fixed_width("line", self.width).alias("units")
            )
            .select(
                "node",
                encoded,
                F.explode(_shingle_offsets(encoded, self.width)).alias("start"),
            )
            .select(
                "node", _hash_shingle(encoded, F.col("start"), self.width).alias("hash")
            )
        )
        band = F.shiftright(F.shiftrightunsigned(shingle_hash, 48) * self.bands, 16)
        row = F.shiftright(shingle_hash, RANK_BITS).bitwiseAND(self.band_rows - 1)
        rank = shingle_hash.bitwiseAND(2**RANK_BITS - 1).alias("rank")
        binned_ranks = hashes.select(
            "node", (band * self.band_rows + row).alias("bin"), rank
        )
        # All shingles of a line update one aggregation buffer, which stays in the CPU cache. Each updates only one bin.
        min_ranks = [
            F.expr(f"min(rank) FILTER (WHERE bin = {bin_index})")
            for bin_index in range(self.bins)
        ]
        return binned_ranks.groupBy("node").agg(F.array(*min_ranks).alias("lowest"))

    def _probes(self) -> list[list[int]]:
        """Return each band row's probe sequence as offsets from the band's first bin: its own bin, then other bands' bins."""
        sort_keys = odd_multipliers(
            self.band_rows * (self.bins - self.band_rows)
        ).reshape(self.band_rows, -1)
        return [
            [row, *offsets[:PROBES]]
            for row, offsets in enumerate(
                (self.band_rows + sort_keys.argsort()).tolist()
            )
        ]

    def buckets(self, nodes: DataFrame) -> DataFrame:
        """Compute one LSH ``bucket`` per ``node`` and band with densified one-permutation MinHash (Shrivastava, 2017).

        Each shingle is hashed to one bin (one row of one band), and each bin keeps its minimum rank. An
        empty bin takes the value of the first non-empty bin in its probe sequence, falling back to the
        overall minimum. Buckets therefore depend only on the shingle set, and each shingle is hashed once.
        """

        def rank_at(probe: int) -> Column:
            return F.get("lowest", (F.col("first_bin") + probe) % self.bins)

        first_bins = F.lit(list(range(0, self.bins, self.band_rows)))
        bands = self._lowest_ranks(nodes).withColumn("first_bin", F.explode(first_bins))
        band_values = [
            F.coalesce(*map(rank_at, probes), F.array_min("lowest"))
            for probes in self._probes()
        ]
        return bands.select(
            "node", F.xxhash64("first_bin", *band_values).alias("bucket")
        )

    def sets(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` with ``shingles``, the distinct shingle hashes of its line."""
        return nodes.select(
            "node",
            F.array_distinct(_shingle_hashes("line", self.width)).alias("shingles"),
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the rows where the exact Jaccard similarity of ``line`` and ``other_line`` meets the threshold."""
        line_cols = ("line", "other_line")
        # Generator functions stop Spark from recomputing these expressions for each predicate that uses them.
        shingles = F.struct(
            *(
                _shingle_hashes(line_col, self.width).alias(line_col)
                for line_col in line_cols
            )
        )
        pairs = pairs.select(
            *pairs.drop(*line_cols).columns, F.inline(F.array(shingles))
        )
        # array_union preserves order, so a sentinel between the lines also gives the first line's distinct shingle count.
        union_with_sentinel = F.array_union(
            F.array_append("line", F.lit(DIVIDER)), "other_line"
        )
        pairs = pairs.withColumn("either", F.explode(F.array(union_with_sentinel)))

        def is_similar(other_size: Column) -> Column:
            total_size = F.array_position("either", DIVIDER) - 1 + other_size
            return self.allows(
                total_size, 2 * (F.size("either").cast("long") - 1) - total_size
            )

        # Counting duplicate shingles gives an upper bound on the similarity, which rejects most non-matches early.
        return pairs.filter(
            is_similar(F.size("other_line"))
            & is_similar(F.size(F.array_distinct("other_line")))
        )

    def bitmaps(self, nodes: DataFrame) -> DataFrame:
        """Return each ``node`` with its shingle set ``size`` and an XOR ``bitmap`` in which each shingle flips one bit.

        Shared shingles cancel out, so the Hamming distance of two bitmaps is a lower bound on the number of differing shingles.
        """
        shingles = self.sets(nodes).select(
            "node", F.explode_outer("shingles").alias("shingle")
        )
        bit_masks = shingles.selectExpr(
            "node",
            f"(shingle >> 6) & {BITMAP_WORDS - 1} AS word",
            "1L << int(shingle & 63) AS bit",
        )
        words = [
            F.expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {word}), 0)")
            for word in range(BITMAP_WORDS)
        ]
        return bit_masks.groupBy("node").agg(
            F.count("*").alias("size"), F.array(*words).alias("bitmap")
        )
