"""Mix sources to target weights using pivotal sampling (dependent rounding), in pure Spark SQL.

If a source's target is 1.4 times its size, each of its documents gets one copy and a 40% chance of
another. Independent sampling would meet the target only on average. Instead, each pivotal step
redistributes the fractional parts of two documents, measured in words, until one is rounded up or
down, with probabilities that preserve both expected values. The other carries over to the next
step. Steps run in small groups, and documents that remain fractional move up a reduction tree, so
no task has to hold an entire source, however large.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.frames import (
    null_to_empty,
    text_variant,
    unwrap_columns,
    workspace,
    wrap_columns,
)
from lapsewise.operators.ordering import (
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from lapsewise.sources.scratch import materialize

FAN_IN = 64

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fractions are stored as fixed-point integers so that pivotal steps preserve their sum exactly.
_UNITS_PER_WORD = 1 << 16
_RANDOM_RANGE = 1 << 53


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a data mixture.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a list
    assigned round-robin to the sources in code-point order, nulls last. A total of ``budget``
    times the corpus word count is allocated by weight. Each source is capped at ``max_epochs``
    times its own word count, and any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        """Return the weight of ``source``, given its zero-based ``rank`` in sort order."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(key), float(w))
                for key, w in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit(list(map(float, self.weights)))[
            (rank % len(self.weights)).cast("int")
        ]


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies of each (``doc_id``, ``source``, ``text``) row to sample.

    Returns ``doc_id``, ``size`` (word count of the full text), ``source_size``, ``target`` (the
    source's target word count), ``taken`` (size times copies), ``source`` and ``copies``. The last
    fractional document of each source is rounded to the nearest copy, so a source misses its
    target by at most half a document. The result is deterministic for the given rows and seed.

    A null source is treated as a separate source, and a null id as a regular id. Null or empty
    text has size 0 and is never sampled. Duplicate rows (same id, source and text) are all
    returned, and are rounded together as one document. Other columns are ignored. Empty input
    produces empty output.
    """
    duplicate_index = F.explode(F.sequence(F.lit(1), "rows"))
    return (
        _sample_copy_counts(docs, config)
        .select("*", duplicate_index, (F.col("size") * F.col("copies")).alias("taken"))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "key.source",
            "copies",
        )
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the mixture by replicating each row, with all columns, as specified by ``plan_mix``.

    Rows are returned in a seeded random order so that sources and copies are interleaved.
    """
    copy_counts = (
        _sample_copy_counts(docs, config).where("copies > 0").select("key", "copies")
    )
    shuffle_key = F.xxhash64("key", "copy", F.lit(config.seed))
    sampled = wrap_columns(docs, key=_document_key()).join(copy_counts, "key")
    replicated = sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return unwrap_columns(
        replicated.repartition(shuffle_key).sortWithinPartitions(shuffle_key)
    )


def _document_key() -> Column:
    return F.struct("doc_id", "source", text_variant().alias("variant"))


def _sample_copy_counts(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each distinct document with its count of input ``rows`` and ``copies`` per row."""
    word_count = (
        F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    with workspace(docs.sparkSession, "mix") as persist_result:
        doc_sizes = docs.groupBy(_document_key().alias("key"), word_count).agg(
            F.count("*").alias("rows")
        )
        doc_sizes = materialize(
            doc_sizes.withColumn("words", F.col("size") * F.col("rows")), "sizes"
        )
        targets = materialize(_source_targets(doc_sizes, config), "targets")

        epochs = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        units_per_copy = F.col("words") * _UNITS_PER_WORD
        seeded_hash = F.xxhash64("key", F.lit(config.seed))
        candidates = doc_sizes.join(
            targets, F.col("key.source").eqNullSafe(targets["source"])
        ).select(
            units_per_copy.alias("whole"),
            seeded_hash.alias("draw"),
            F.floor((epochs % 1) * units_per_copy + 0.5).alias("fraction"),
            F.pmod(seeded_hash, "leaves").alias("node"),
            F.floor(epochs).alias("copies"),
            *("key", "size", "rows", "source_size", "target"),
        )
        rounded = _tree_pivotal_sample(
            candidates, targets.agg(F.max("leaves")).first()[0] or 1
        )
        extra_copy = (2 * F.col("fraction") > F.col("whole")).cast("long")
        rounded = rounded.withColumn("copies", F.col("copies") + extra_copy)
        return persist_result(
            rounded.select("key", "size", "rows", "source_size", "target", "copies")
        )


def _source_targets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's size, target and number of reduction tree ``leaves``.

    Targets are allocated by water-filling: weight times a common level, up to the source's cap.
    Sources saturate in order of cap-to-weight ratio. Assuming all preceding sources are capped
    gives a lower bound on the level that is exact for the first uncapped source, so the true level
    is the maximum of these bounds.
    """
    sources = doc_sizes.groupBy("key.source").agg(
        F.sum("words").alias("source_size"),
        F.ceil(F.count("*") / FAN_IN).alias("leaves"),
    )
    size = F.col("source_size")
    weight = F.col("weight")
    ranked = with_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], rank=running_count()
    )
    running_totals = with_running_aggregates(
        ranked.withColumn(
            "weight", config.weight(F.col("source"), F.col("rank_before"))
        ),
        [],
        [F.try_divide(size, weight), "rank_before"],
        words=running_sum(size),
        caps=running_sum(F.when(weight > 0, size * config.max_epochs)),
        weights=running_sum(weight),
    )
    level = F.try_divide(
        config.budget * F.col("words_overall") - F.col("caps_before"),
        F.col("weights_overall") - F.col("weights_before"),
    )
    with_level = with_running_aggregates(
        running_totals, [], ["rank_before"], level=running_max(level)
    )
    target = F.least(
        size * config.max_epochs, weight * F.coalesce("level_overall", F.lit(0.0))
    )
    return with_level.select("source", "source_size", "leaves", target.alias("target"))


def _tree_pivotal_sample(candidates: DataFrame, num_nodes: int) -> DataFrame:
    """Round every ``fraction`` to 0 or ``whole``, except for at most one document per source."""
    columns, rounded_dfs = candidates.columns, []
    is_fractional = _is_fractional(F.struct("fraction", "whole"))
    # Process the largest documents first, which tends to leave a small one for the final rounding.
    sorted_group = F.sort_array(F.collect_list(F.struct(*columns)), asc=False)
    sampled_group = F.aggregate(
        F.slice("group", 2, F.size("group")), F.slice("group", 1, 1), _pivotal_step
    )
    while True:
        groups = candidates.groupBy("key.source", "node").agg(
            sorted_group.alias("group")
        )
        level_df = materialize(groups.select(F.inline(sampled_group)), "duels")
        if num_nodes == 1:
            return reduce(DataFrame.unionByName, rounded_dfs, level_df)
        rounded_dfs.append(level_df.where(~is_fractional))
        candidates = level_df.where(is_fractional).withColumn(
            "node", F.floor(F.col("node") / FAN_IN)
        )
        num_nodes = -(-num_nodes // FAN_IN)


def _pivotal_step(seen: Column, challenger: Column) -> Column:
    """Redistribute the fractions of ``seen[0]`` and ``challenger`` so at least one is rounded.

    Whichever remains fractional is placed first in the result, ready for the next step.
    """
    pivot = seen[0]
    total_fraction = pivot["fraction"] + challenger["fraction"]
    upper = F.least(pivot["whole"], total_fraction)
    lower = F.greatest(total_fraction - challenger["whole"], F.lit(0))
    uniform_draw = (
        F.pmod(F.xxhash64(pivot["draw"], challenger["draw"]), F.lit(_RANDOM_RANGE))
        / _RANDOM_RANGE
    )
    pivot_fraction = F.when(
        uniform_draw * (upper - lower) < pivot["fraction"] - lower, upper
    ).otherwise(lower)
    pivot = pivot.withField("fraction", pivot_fraction)
    challenger = challenger.withField("fraction", total_fraction - pivot_fraction)
    pair = F.when(_is_fractional(pivot), F.array(pivot, challenger))
    return F.concat(
        pair.otherwise(F.array(challenger, pivot)), F.slice(seen, 2, F.size(seen))
    )


def _is_fractional(candidate: Column) -> Column:
    return (candidate["fraction"] > 0) & (candidate["fraction"] < candidate["whole"])
