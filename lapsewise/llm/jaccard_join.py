"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Implements the size-aware join of Deng, Tao and Li ("Overlap Set Similarity Joins with Theoretical
Guarantees", SIGMOD 2018) with prefix filtering. With shingles sorted by ascending frequency, two
similar sets share at least two shingles in their short prefixes. Small sets find candidates by
enumerating the two-shingle subsets of their prefix; large sets scan one posting list per shingle
and count matches. The boundary between small and large is chosen to minimize estimated cost.

Three optimizations keep the cost near linear without changing the result. Documents that provably
have no match are pruned first. Identical sets are deduplicated before the join. Large groups of
near-duplicates are connected through pivots, after which only sets in different clusters are
compared.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.components import connected_components
from lapsewise.llm.frames import text_variant, unwrap_columns, workspace, wrap_columns
from lapsewise.llm.shingles import shingle_sets
from lapsewise.operators.joins import join_lookup
from lapsewise.schema import ColumnTypes, to_ddl
from lapsewise.sources.scratch import materialize

SUBSET_SIZE = 2

# Approximate cost of writing and shuffling one posting, relative to scanning one.
_ENTRY_COST = 50
# Scan the posting lists in full once that takes at most this many comparisons per posting.
_FULL_SCAN_BUDGET = 4
# The prefilter requires one shared shingle per this many shingles.
_SCREENING_STEP = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in words and the minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0.5, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so ties are resolved in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes meet the threshold with ``overlap`` shared shingles."""
        numerator, denominator = self.ratio
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )


class _SimilarityIndex(NamedTuple):
    """Per-row set sizes, the duplicate mapping, and the remaining sets' prefixes and postings."""

    screened: DataFrame
    copies: DataFrame
    prefixes: DataFrame
    entries: DataFrame


def find_similarity_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    size_boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``doc_id, text``.

    ``component_id`` is the minimum id in the document's connected component, including its own.
    The threshold is inclusive. Shingles cover the full text and are compared by 64-bit hash.
    ``size_boundary`` overrides the set size at which per-shingle posting lists are used, which
    only affects performance.

    Text that is null or has no words has no shingles and no matches. A row with a null id has no
    matches and a null component. Rows with a duplicate id are all returned, and are treated as one
    document that can match on any of its texts. Other columns are ignored. Empty input produces
    empty output.
    """
    with workspace(docs.sparkSession, "classes") as save_result:
        index = _build_index(docs, config, size_boundary)
        roots = _link_components(index.copies, index.entries, index.prefixes, config)
        clustered = index.screened.join(roots, F.col("doc_id") == F.col("node"), "left")
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return save_result(clustered.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    size_boundary: int | None = None,
) -> DataFrame:
    """Return the pairs behind ``find_similarity_clusters``: ids ``left`` < ``right`` and ``jaccard``.

    Documents with identical sets are represented by their minimum id. Each of the others is paired
    only with that representative, with a similarity of 1. All matching pairs of representatives
    are returned, so cost grows with their number. Prefer ``find_similarity_clusters`` for groups
    of thousands of near-duplicates.

    Null ids and texts with no words produce no pairs. Rows with a duplicate id are treated as one
    document, using the maximum similarity across its texts. Other columns are ignored. Empty input
    produces empty output.
    """
    with workspace(docs.sparkSession, "links") as save_result:
        index = _build_index(docs, config, size_boundary)
        postings = index.entries.withColumn("class", F.col("id"))
        pairs = _find_candidate_pairs(
            _postings_outside_largest_cluster(postings, config), postings, config
        )
        duplicates = index.copies.select("id", "doc_id", F.lit(1.0))
        edges = _verify_pairs(pairs, index.prefixes, config).union(duplicates)
        return save_result(
            edges.groupBy("left", "right").agg(F.max("jaccard").alias("jaccard"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, with its columns unchanged.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    clusters = find_similarity_clusters(docs, config)
    duplicate_ids = clusters.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    docs_with_id = wrap_columns(
        docs, doc_id=F.col("doc_id"), variant=text_variant()
    ).dropna(subset="doc_id")
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("variant"))
    deduped = (
        docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_num)
        .where("place = 1")
    )
    return unwrap_columns(deduped).union(docs.where(F.col("doc_id").isNull()))


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Choose the power-of-two size below which sets enumerate subsets instead of scanning lists.

    In both strategies, a set's cost covers the postings it writes and those it is compared with.
    A shingle's posting list is at most as long as its frequency. A subset's list length is
    estimated by counting the sets whose prefixes have the same smallest hashes, which amounts to
    sampling one subset at random.
    """
    prefix_length = F.size("prefix").cast("double")
    scan_cost = F.aggregate("prefix.frequency", F.lit(0.0), lambda acc, x: acc + x)
    sampled_subset = F.slice(F.sort_array("prefix.shingle"), 1, SUBSET_SIZE)
    group_costs = prefixes.groupBy(
        F.floor(F.log2("size")).alias("octave"), sampled_subset
    ).agg(
        (
            F.sum(prefix_length * (prefix_length - 1) / 2)
            * (_ENTRY_COST + F.count("*"))
        ).alias("as_small"),
        F.sum(prefix_length * _ENTRY_COST + scan_cost).alias("as_large"),
    )
    cost_deltas = group_costs.groupBy("octave").agg(
        F.sum(F.col("as_small") - F.col("as_large"))
    )
    costs, cumulative_delta = {0: 0.0}, 0.0
    for log2_size, delta in sorted(cost_deltas.collect()):
        costs[2 << log2_size] = cumulative_delta = cumulative_delta + delta
    return min(costs, key=costs.get)


def _build_index(
    docs: DataFrame, config: SimilarityConfig, size_boundary: int | None
) -> _SimilarityIndex:
    texts = docs.select("doc_id", text_variant().alias("variant"), "text")
    sketches = materialize(
        _add_surrogate_key(_sketch_shingle_sets(texts, config)), "screened"
    )
    candidates = texts.join(
        _hint_shuffle_hash(_find_candidate_docs(sketches)),
        ["doc_id", "variant"],
        "left_semi",
    )
    doc_sets = materialize(_build_shingle_sets(candidates, config), "members")
    sets = doc_sets.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("shingles").alias("shingles")
    )
    sets = materialize(
        _add_surrogate_key(sets).withColumn("size", F.size("shingles")), "sets"
    )
    duplicates = doc_sets.join(sets.select("digest", "id"), "digest").select(
        "doc_id", "id"
    )
    duplicates = materialize(duplicates.where("doc_id != id"), "copies")

    prefixes = materialize(_build_prefixes(sets, config), "prefixes")
    size_boundary = (
        choose_size_boundary(prefixes) if size_boundary is None else size_boundary
    )
    postings = materialize(_build_postings(prefixes, size_boundary, config), "entries")
    return _SimilarityIndex(sketches, duplicates, prefixes, postings)


def _add_surrogate_key(df: DataFrame) -> DataFrame:
    """Add a compact surrogate key, ``number``. It is nondeterministic, so materialize before use."""
    return df.withColumn("number", F.monotonically_increasing_id())


def _hint_shuffle_hash(keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus.

    This avoids both broadcasting the keys and sorting the wide side of the join.
    """
    return keys.hint("shuffle_hash")


def _map_shingle_sets(
    texts: DataFrame,
    shingle_words: int,
    map_fn: Callable[[np.ndarray], tuple],
    schema: ColumnTypes,
) -> DataFrame:
    """Replace each text with the columns that ``map_fn`` computes from its shingle set."""

    @F.arrow_udf(to_ddl(schema))
    def map_batch(texts: pa.Array) -> pa.Array:
        rows = map(map_fn, shingle_sets(texts, shingle_words))
        return pa.StructArray.from_arrays(list(map(pa.array, zip(*rows))), list(schema))

    return texts.withColumn("set", map_batch("text")).select(
        "doc_id", "variant", "set.*"
    )


def _sketch_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each set's size, a sample of its smallest hashes, and how many a match may lack.

    If a matching set may lack m of a set's shingles, their first k common shingles are among the
    set's first m + k. Requiring a large k prevents boilerplate, such as a shared footer, from
    making a document a candidate.
    """
    numerator, denominator = config.ratio

    def build_sketch(shingles: np.ndarray) -> tuple[int, int, np.ndarray]:
        size = len(shingles)
        min_overlap = -(-size * numerator // denominator)
        sample = shingles[: size - min_overlap + size // _SCREENING_STEP + 1].copy()
        return size, len(sample) - (min_overlap // _SCREENING_STEP + 1), sample

    schema = {"n_shingles": "long", "max_lone": "long", "sample": "array<long>"}
    return _map_shingle_sets(texts, config.shingle_words, build_sketch, schema)


def _find_candidate_docs(sketches: DataFrame) -> DataFrame:
    """Return the documents whose samples have few enough singleton shingles to allow a match."""
    by_shingle = sketches.select(
        "number", F.explode("sample").alias("shingle")
    ).groupBy("shingle")
    frequencies = by_shingle.agg(
        F.count("*").alias("holders"), F.min("number").alias("number")
    )
    singleton_counts = sketches.join(
        frequencies.where("holders = 1").groupBy("number").count(), "number", "left"
    )
    candidates = singleton_counts.where(F.zeroifnull("count") <= F.col("max_lone"))
    return materialize(candidates.select("doc_id", "variant").distinct(), "suspects")


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def add_digest(shingles: np.ndarray) -> tuple[bytes, np.ndarray]:
        return xxhash.xxh3_128_digest(shingles), shingles

    schema = {"digest": "binary", "shingles": "array<long>"}
    return _map_shingle_sets(texts, config.shingle_words, add_digest, schema)


def _build_prefixes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each set's ``prefix``, its ``shingles`` found in other sets, and their count, ``shared``.

    Shingles unique to one set sort first. They count toward the prefix length but are not stored.
    """
    postings = sets.select("number", F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    ranked = (
        join_lookup(postings, frequencies.where("frequency > 1"), "shingle")
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "ranked"
            )
        )
        .join(sets.select("number", "id", "size"), "number")
        .withColumns({"shared": F.size("ranked"), "shingles": F.col("ranked.shingle")})
    )
    numerator, denominator = config.ratio
    min_overlap = F.expr(f"(size * {numerator}L + {denominator - 1}) div {denominator}")
    prefix_length = (F.col("shared") - min_overlap + SUBSET_SIZE).cast("int")
    prefix = F.slice("ranked", 1, prefix_length).alias("prefix")
    return ranked.where(prefix_length >= SUBSET_SIZE).select(
        "id", "size", "shared", "shingles", prefix
    )


def _build_postings(
    prefixes: DataFrame, size_boundary: int, config: SimilarityConfig
) -> DataFrame:
    """Build the inverted index, with a ``list`` per subset for small sets and per shingle for large.

    A small set that could match a large one is indexed both ways. ``evidence`` is the number of
    common shingles implied by co-occurring in the list. ``room`` is the upper bound on the overlap
    if the list's last shingle is only the second one in common.
    """
    size, n_shared, shingle, position = map(
        F.col, ("size", "shared", "shingle", "place")
    )
    postings = prefixes.select(
        "*", F.posexplode("prefix.shingle").alias("place", "shingle")
    )
    can_match_large = (size >= size_boundary) | config.is_met(
        size, size, F.lit(size_boundary)
    )
    shingle_postings = postings.where(can_match_large).withColumns(
        {"list": shingle, "evidence": F.lit(1)}
    )
    subset_postings = (
        postings.where(size < size_boundary)
        .withColumn("earlier", F.explode(F.slice("prefix.shingle", 1, position)))
        .withColumns(
            {"list": F.xxhash64("earlier", shingle), "evidence": F.lit(SUBSET_SIZE)}
        )
    )
    max_overlap = F.least(n_shared, n_shared - position + 1).alias("room")
    columns = ("list", "evidence", "id", "size", "shared", max_overlap)
    return shingle_postings.select(*columns).union(subset_postings.select(*columns))


def _link_components(
    edges: DataFrame, postings: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add the matches found in the posting lists to ``edges`` and return the connected components.

    While a full scan is too expensive, each list is probed with a single pivot. Every match merges
    clusters and reduces the cost of the full scan, which runs once it is within budget or an
    iteration fails to halve its cost.
    """
    comparison_budget = _FULL_SCAN_BUDGET * postings.count()
    prev_comparisons = float("inf")
    clustered = postings.withColumn("class", F.col("id"))
    for iteration in count():
        probes = materialize(
            _postings_outside_largest_cluster(clustered, config), "probes"
        )
        comparisons = probes.agg(F.sum(F.col("length").cast("double"))).first()[0] or 0
        is_last = comparisons <= comparison_budget or 2 * comparisons > prev_comparisons
        if comparisons:
            pairs = _find_candidate_pairs(
                probes if is_last else _select_pivots(probes, iteration),
                clustered,
                config,
            )
            new_edges = _verify_pairs(pairs, sets, config).drop("jaccard")
            edges = edges.union(materialize(new_edges, "links"))
        edges = connected_components(edges)
        if is_last:
            return edges
        prev_comparisons = comparisons
        with_roots = postings.join(edges, F.col("id") == F.col("node"), "left")
        clustered = with_roots.select(
            *postings.columns, F.coalesce("root", "id").alias("class")
        )
        clustered = materialize(clustered, "entries")


def _postings_outside_largest_cluster(
    postings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the postings that are outside their list's largest cluster and could still match.

    Probing with these is sufficient, because every cross-cluster match involves at least one.
    """
    cluster_stats = postings.groupBy("list", "class").agg(
        F.count("*").alias("length"), F.min("size").alias("least_size")
    )
    list_stats = cluster_stats.groupBy("list").agg(
        F.max(F.struct("length", "class"))["class"].alias("largest"),
        F.count("*").alias("classes"),
        F.sum("length").alias("length"),
        F.min("least_size").alias("least_size"),
    )
    can_match = config.is_met(F.col("room"), F.col("size"), F.col("least_size"))
    joined = join_lookup(postings, list_stats.where("classes > 1"), "list")
    probes = joined.where((F.col("class") != F.col("largest")) & can_match)
    return probes.select(*postings.columns, "largest", "length")


def _select_pivots(probes: DataFrame, iteration: int) -> DataFrame:
    """Select one probe per posting list as its pivot.

    The first iteration picks the set with the fewest unshared shingles; later ones pick by hash.
    """
    n_unshared = F.lit(0) if iteration else F.col("size") - F.col("shared")
    sort_key = F.struct(n_unshared, F.xxhash64("id", F.lit(iteration)))
    pivots = probes.groupBy("list").agg(
        F.min_by(F.struct("*"), sort_key).alias("pivot")
    )
    return pivots.select("pivot.*").withColumn("largest", F.lit(None).cast("long"))


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs of sets that share enough shingles in the probed posting lists.

    In a full scan, two postings outside a list's largest cluster probe each other, so the mirrored
    pair is dropped to avoid double counting.
    """
    probe, posting = F.col("probe"), F.col("entry")
    joined = probes.select("list", F.struct("*").alias("probe")).join(
        postings.select("list", F.struct("*").alias("entry")), "list"
    )
    max_overlap = F.least(probe["room"], posting["room"])
    is_mirrored = (posting["class"] != probe["largest"]) & (posting["id"] < probe["id"])
    candidates = joined.where(
        (probe["class"] != posting["class"])
        & ~F.coalesce(is_mirrored, F.lit(False))
        & config.is_met(max_overlap, probe["size"], posting["size"])
    )
    ids = probe["id"], posting["id"]
    by_pair = candidates.groupBy(
        F.least(*ids).alias("left"), F.greatest(*ids).alias("right")
    )
    pair_counts = by_pair.agg(F.sum(posting["evidence"]).alias("evidence"))
    return materialize(
        pair_counts.where(F.col("evidence") >= SUBSET_SIZE), "candidates"
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold.

    Intersecting only the shared shingles is sufficient, since no others can be in both sets.
    """
    for side in ("left", "right"):
        side_sets = sets.select("id", "size", "shingles").toDF(
            side, f"{side}_size", f"{side}_set"
        )
        pairs = pairs.join(side_sets.hint("merge"), side)
    overlap = F.size(F.array_intersect("left_set", "right_set"))
    is_match = config.is_met(overlap, F.col("left_size"), F.col("right_size"))
    jaccard = overlap / (
        F.col("left_size").cast("long") + F.col("right_size") - overlap
    )
    return pairs.where(is_match).select("left", "right", jaccard.alias("jaccard"))
