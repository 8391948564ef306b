"""Remove near-duplicate lines using MinHash LSH. No Python runs on the executors.

Identical lines collapse into one *node*, identified by a 64-bit hash. Nodes whose signatures match in
a band share a *bucket*. Instead of expanding a bucket into all pairs, its lines are verified against
its *pivot*, so the number of comparisons is linear in the number of variants of a line. Only the
*unmatched* nodes (``is_stray``), which remain outside the pivot's component, are compared with the
bucket's other lines. This runs in tiles of bounded size, with a bitmap filter that prunes most pairs
without false negatives. In buckets with many unmatched nodes, such as templated lines, a prefix filter
compares each only with lines that share one of its rarest shingles. No link within a bucket is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.line_similarity import BITMAP_WORDS, LineSimilarity, let
from wardline.llm.prefix_filter import PrefixFilter
from wardline.llm.rows import (
    IDENTITY_COLUMNS,
    enrich_documents,
    first_by_identity,
    identity_columns,
    text,
)
from wardline.llm.scratch import ScratchDir, keep
from wardline.llm.tiles import TILE_KEYS, tiled
from wardline.llm.union_find import union_find, with_root
from wardline.workspace import configured

SAMPLED_EVERY = 128
HOT_SAMPLE_LINES = 8
MAX_HOT_BUCKETS = 10_000
LINES_PER_BLOCK = 512
BITMAP_TESTS_PER_TILE_ROW = 32

# Spark aggregates a task's first groups in a fast codegen hash map. Enlarge it, as signatures need one group per line.
QUICK_GROUPS = ("spark.sql.codegen.aggregate.fastHashMap.capacityBit", 18)


def _explode_lines(docs: DataFrame) -> DataFrame:
    docs = docs.select(*identity_columns(), text())
    lines = docs.select(
        *IDENTITY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Trimming spaces is cheap, but trimming other characters scans the whole line.
    line = F.trim("line")
    is_padded = (
        line.startswith("\t")
        | line.startswith("\r")
        | line.endswith("\t")
        | line.endswith("\r")
    )
    lines = lines.withColumn(
        "line", F.when(is_padded, F.btrim(line, F.lit(" \t\r"))).otherwise(line)
    )
    return lines.filter(F.col("line") != "").withColumn("node", F.xxhash64("line"))


def _count_distinct_lines(docs: DataFrame) -> DataFrame:
    return (
        _explode_lines(docs)
        .groupBy("node")
        .agg(F.first("line").alias("line"), F.count("*").alias("copies"))
    )


def _get_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return every occurrence of each ``node``. ``line`` is populated for sampled nodes and null otherwise."""
    return _explode_lines(docs).withColumn(
        "line", F.when(F.col("node") % SAMPLED_EVERY == 0, F.col("line"))
    )


def _find_hot_buckets(places: DataFrame, similarity: LineSimilarity) -> list[int]:
    """Estimate from a sample which buckets are too large for one task. This affects performance, never the result."""
    sample = places.select("node", "line").dropna().dropDuplicates(["node"])
    bucket_sizes = (
        similarity.buckets(sample)
        .groupBy("bucket")
        .count()
        .filter(F.col("count") >= HOT_SAMPLE_LINES)
    )
    return [
        row.bucket
        for row in bucket_sizes.orderBy(F.desc("count")).take(MAX_HOT_BUCKETS)
    ]


def _find_duplicate_candidates(
    docs: DataFrame, hot_buckets: list[int], similarity: LineSimilarity
) -> DataFrame:
    """Return each ``node`` that has multiple ``copies`` or shares ``buckets``. Other lines are never removed.

    Nodes that share buckets also include their ``line`` and ``company``, the estimated total size of those buckets.
    """
    # Spark reuses the scan and shuffle for both consumers of the nodes only if both read all columns.
    nodes = _count_distinct_lines(docs).filter("copies > 0")
    is_hot = F.col("bucket").isin(hot_buckets)
    bucket_size = F.count("*").over(
        Window.partitionBy(F.when(is_hot, F.col("node")).otherwise(F.col("bucket")))
    )
    collisions = (
        similarity.buckets(nodes)
        .withColumn("size", bucket_size)
        .filter((F.col("size") > 1) | is_hot)
    )
    total_bucket_size = F.sum(
        F.when(is_hot, SAMPLED_EVERY * HOT_SAMPLE_LINES).otherwise(F.col("size"))
    ).alias("company")
    collisions = collisions.groupBy("node").agg(
        total_bucket_size, F.collect_list("bucket").alias("buckets")
    )
    has_collision = F.col("company").isNotNull()
    candidates = nodes.join(collisions.hint("shuffle_hash"), "node", "left").filter(
        has_collision | (F.col("copies") > 1)
    )
    return candidates.withColumn("line", F.when(has_collision, F.col("line")))


def _pair_members_with_pivots(candidates: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Pair each bucket's ``pivot`` (its top node by ``company``, then ``copies``) with the bucket's other nodes."""
    members = candidates.withColumn("bucket", F.explode("buckets"))
    pivot = F.max(F.struct("company", "copies", "node")).node.alias("pivot")
    pivots = members.groupBy("bucket").agg(pivot, F.count("*").alias("bucket_size"))
    members = members.select("bucket", "node").join(
        scratch.table(pivots).hint("shuffle_hash"), "bucket"
    )
    return scratch.table(members.filter("node != pivot"))


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full shingle sets meet the similarity threshold."""
    lines = candidates.select(F.col("node").alias("id"), "line").hint("merge")
    # Rename the columns after the joins so that both joins reuse one shuffle of the lines.
    joined = pairs.join(lines.alias("a"), F.expr("node = a.id")).join(
        lines.alias("b"), F.expr("other = b.id")
    )
    joined = joined.selectExpr(*pairs.columns, "a.line", "b.line AS other_line")
    return similarity.verified(joined).select(*pairs.columns)


def _build_unmatched_tiles(
    members: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Build tiles that pair each unmatched node with every potentially similar line in its buckets."""
    members = members.filter("bucket_size > 2").selectExpr(
        "bucket AS group", "node", "pivot"
    )
    members = with_root(
        with_root(members, roots, "node", "root"), roots, "pivot", "pivot"
    )
    members = scratch.table(
        members.selectExpr("group", "node", "root != pivot AS is_stray")
    )

    def get_shingle_sets(nodes: DataFrame) -> DataFrame:
        return similarity.sets(candidates.join(nodes.hint("shuffle_hash"), "node"))

    prefix_filter = PrefixFilter(
        get_shingle_sets, similarity.threshold, BITMAP_TESTS_PER_TILE_ROW
    )
    join_sides = prefix_filter.regroup(members, members.filter("is_stray"), scratch)
    weighted_sides = (side.withColumn("weight", F.lit(1)) for side in join_sides)
    return scratch.table(tiled(*weighted_sides, LINES_PER_BLOCK, LINES_PER_BLOCK))


def _find_cross_component_pairs(
    tiles: DataFrame,
    roots: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the pairs within each tile that span two components and pass the bitmap filter."""
    lines = candidates.join(
        tiles.select("node").distinct().hint("shuffle_hash"), "node"
    )
    # Every pair reads every bitmap word, and non-nullable scalar columns are much faster to read than an array.
    word_columns = {
        f"word{word}": F.coalesce(F.col("bitmap")[word], F.lit(0))
        for word in range(BITMAP_WORDS)
    }
    bitmaps = with_root(similarity.bitmaps(lines), roots, "node", "root")
    tiles = (
        scratch.table(tiles.join(bitmaps.hint("shuffle_hash"), "node"))
        .withColumns(word_columns)
        .drop("bitmap")
    )

    pairs = (
        tiles.filter("is_query")
        .alias("a")
        .join(tiles.filter("NOT is_query").alias("b").hint("merge"), list(TILE_KEYS))
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in word_columns
    )
    may_match = similarity.allows(
        F.expr("a.size + b.size"), F.expr(hamming_distance_sql)
    )
    # The lambda stops whole-stage codegen from generating the join as one method, which is too large to compile.
    roots_differ = let(F.col("a.root"), lambda root: root != F.col("b.root"))
    endpoints = [F.struct(f"{side}.node", f"{side}.root") for side in "ab"]
    pairs = pairs.filter(may_match & roots_differ).select(
        F.least(*endpoints).alias("one"), F.greatest(*endpoints).alias("other")
    )
    return (
        pairs.select("one.*", "other.*")
        .toDF("node", "root", "other", "other_root")
        .distinct()
    )


def _find_duplicate_lines(
    places: DataFrame, candidates: DataFrame, roots: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the line numbers to remove from each document: all but the first occurrence in each component."""
    candidates = scratch.table(
        with_root(candidates.select("node"), roots, "node", "root")
    )
    places = scratch.table(
        places.join(candidates.hint("shuffle_hash"), "node").drop("node")
    )
    first_occurrences = places.groupBy("root").agg(
        first_by_identity("line_no").alias("first"), F.count("*").alias("lines")
    )
    first_occurrences = scratch.table(
        first_occurrences.filter(F.col("lines") > 1).select("root", "first")
    )
    is_first = F.struct(F.isnull("doc_id"), *IDENTITY_COLUMNS, "line_no").eqNullSafe(
        F.col("first")
    )
    duplicates = places.join(first_occurrences.hint("shuffle_hash"), "root").filter(
        ~is_first
    )
    return duplicates.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )


def _drop_lines(surplus: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), surplus.removed_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return F.struct(
        F.when(surplus.isNull(), text())
        .otherwise(let(F.split(text(), "\n"), join_remaining_lines))
        .alias("text"),
        F.coalesce(surplus.removed_lines, F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def remove_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate the lines of ``text`` across the corpus, keeping one per connected component of similar lines.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns.
    A line shorter than a shingle is treated as a single shingle. With the default bands, candidate recall is
    100% for identical lines and 99.5% for pairs with a similarity of 0.8 (99% for lines under 40 characters).
    The retained line is the first one in the document with the lowest id. ``removed_lines`` lists the
    zero-based numbers of the lines removed from each document.

    Every input row is returned, and empty input gives empty output. Blank lines and null or empty texts are
    unchanged, and long lines are not truncated. Null ids sort last. Rows with the same id and text are one
    document and get the same result; different texts with the same id are separate documents, ordered by hash.
    """
    with ScratchDir(docs.sparkSession, "similar-lines") as scratch:
        occurrences = scratch.table(_get_line_occurrences(docs))
        with configured(docs.sparkSession, *QUICK_GROUPS):
            all_candidates = scratch.table(
                _find_duplicate_candidates(
                    docs, _find_hot_buckets(occurrences, similarity), similarity
                )
            )
        lsh_candidates = all_candidates.filter(F.col("company").isNotNull())
        members = _pair_members_with_pivots(lsh_candidates, scratch)
        pivot_pairs = members.select("node", F.col("pivot").alias("other")).distinct()
        roots = union_find(
            _verify_pairs(pivot_pairs, lsh_candidates, similarity), scratch
        )
        tiles = _build_unmatched_tiles(
            members, roots, lsh_candidates, similarity, scratch
        )
        cross_links = _verify_pairs(
            _find_cross_component_pairs(
                tiles, roots, lsh_candidates, similarity, scratch
            ),
            lsh_candidates,
            similarity,
        )
        roots = union_find(
            cross_links.select("root", "other_root").toDF("node", "other"),
            scratch,
            roots,
        )
        duplicate_lines = keep(
            _find_duplicate_lines(
                occurrences.drop("line"), all_candidates, roots, scratch
            ),
            "surplus-lines",
        )
    return enrich_documents(docs, duplicate_lines, _drop_lines)
