"""A tree ensemble stored as a table of nodes, and the map-only jobs that apply it to customers.

All trainers produce this format, so they share the code for scoring, feature importances and
explanations. The trees are broadcast to avoid shuffling customer data.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewise.execution import collect_at_most
from lapsewise.functions.numeric import sigmoid
from lapsewise.models import kernels
from lapsewise.operators.encoding import INPUTS, Feature, encode
from lapsewise.schema import LABEL, PROBABILITY
from lapsewise.sources.scratch import materialize

BOOSTED = "boosted"
FOREST = "forest"

ATTRIBUTIONS = "attributions"
"""The array column that holds a row's Shapley values, in the order of the feature list."""

# About 50 MB. A larger model is applied in passes, with one chunk of trees in memory at a time.
MAX_BROADCAST_NODES = 1_000_000
MAX_TREES = 1_000_000

BroadcastTrees = Broadcast[kernels.Trees]


@dataclass(frozen=True)
class TreeModel:
    """A boosted model, which sums leaf values as log-odds, or a forest, which averages them."""

    kind: str
    nodes: DataFrame
    features: Sequence[Feature]
    max_broadcast_nodes: int = MAX_BROADCAST_NODES

    def __post_init__(self) -> None:
        if self.kind not in (BOOSTED, FOREST):
            raise ValueError(f"A model is {BOOSTED!r} or {FOREST!r}; got {self.kind!r}")

    def encode(self, profile_df: DataFrame) -> DataFrame:
        """Add this model's ``INPUTS`` to profile rows."""
        return encode(profile_df, self.features).rows

    def score(self, df: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the churn probability to rows that have ``INPUTS``."""
        summed_df = self._sum_over_trees(df, output_col, _leaf_sum, lambda a, b: a + b)
        total = F.col(output_col)
        return summed_df.withColumn(
            output_col,
            sigmoid(total) if self.kind == BOOSTED else total / self._divisor,
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``ATTRIBUTIONS`` to rows that have ``INPUTS``.

        Attributions are in log-odds for a boosted model and in probability for a forest. They sum
        to the row's output minus ``base_value``.
        """
        return self._sum_over_trees(
            df,
            ATTRIBUTIONS,
            lambda shipment: _shapley_sum(shipment, self._divisor),
            lambda a, b: F.zip_with(a, b, lambda x, y: x + y),
        )

    @property
    def base_value(self) -> float:
        """The model's expected output when no feature is known."""
        return sum(tree.expected for tree in self._trees) / self._divisor

    def staged_losses(self, df: DataFrame) -> DataFrame:
        """Compute mean ``log_loss`` and ``mean_probability`` of labelled rows after each round."""
        df = df.select(INPUTS, LABEL, F.lit(0.0).alias("margin"))
        loss_dfs = []
        for broadcast in self._shipments():
            loss_dfs.append(
                self._settled(
                    df.mapInArrow(_make_loss_aggregator(broadcast), _LOSS_SUMS_SCHEMA)
                )
            )
            df = self._settled(
                df.withColumn("margin", F.col("margin") + _leaf_sum(broadcast))
            )
        by_tree = reduce(DataFrame.union, loss_dfs).groupBy("tree_no")
        return by_tree.agg(
            F.sum("customers").alias("customers"),
            (F.sum("loss") / F.sum("customers")).alias("log_loss"),
            (F.sum("probability") / F.sum("customers")).alias("mean_probability"),
        )

    @property
    def _divisor(self) -> int:
        return 1 if self.kind == BOOSTED else len(self._trees)

    @cached_property
    def _trees(self) -> list[Row]:
        """Each tree's ``nodes`` count and ``expected`` output, sorted by ``tree_no``."""
        weighted_sum = F.sum(
            F.when(F.col("left_no") < 0, F.col("leaf_value") * F.col("cover"))
        )
        root_cover = F.max(F.when(F.col("node_no") == 0, F.col("cover")))
        stats_df = self.nodes.groupBy("tree_no").agg(
            F.count("*").alias("nodes"), (weighted_sum / root_cover).alias("expected")
        )
        if not (tree_stats := sorted(collect_at_most(stats_df, MAX_TREES, "trees"))):
            raise ValueError(f"The {self.kind} model has no trees")
        return tree_stats

    @cached_property
    def _shares(self) -> list[list[int]]:
        """The tree numbers, split into consecutive chunks that each fit the broadcast limit."""
        chunks = []
        remaining_capacity = 0
        max_nodes = self.max_broadcast_nodes
        for tree in self._trees:
            if tree.nodes > max_nodes:
                raise ValueError(
                    f"Tree {tree.tree_no} alone has over {max_nodes} nodes"
                )
            if tree.nodes > remaining_capacity:
                chunks.append([])
                remaining_capacity = max_nodes
            chunks[-1].append(tree.tree_no)
            remaining_capacity -= tree.nodes
        return chunks

    @cached_property
    def _only_shipment(self) -> BroadcastTrees:
        return self._ship(*self._shares)

    def _shipments(self) -> Iterator[BroadcastTrees]:
        """Yield a broadcast per chunk. With multiple chunks, destroy each before the next."""
        if len(self._shares) == 1:
            yield self._only_shipment
            return
        for chunk in self._shares:
            broadcast = self._ship(chunk)
            try:
                yield broadcast
            finally:
                broadcast.destroy()

    def _ship(self, chunk: list[int]) -> BroadcastTrees:
        nodes_df = self.nodes.where(F.col("tree_no").between(chunk[0], chunk[-1]))
        trees = _nodes_to_arrays(
            nodes_df.drop("model", "gain").toArrow(), self.features
        )
        return nodes_df.sparkSession.sparkContext.broadcast(trees)

    def _settled(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if the broadcast it depends on is going to be destroyed."""
        return df if len(self._shares) == 1 else materialize(df, "tree-sums")

    def _sum_over_trees(
        self,
        df: DataFrame,
        output_col: str,
        partial_sum: Callable[[BroadcastTrees], Column],
        add: Callable[[Column, Column], Column],
    ) -> DataFrame:
        for i, broadcast in enumerate(self._shipments()):
            total = (
                add(F.col(output_col), partial_sum(broadcast))
                if i
                else partial_sum(broadcast)
            )
            df = self._settled(df.withColumn(output_col, total))
        return df


def _nodes_to_arrays(nodes: pa.Table, features: Sequence[Feature]) -> kernels.Trees:
    """Convert node rows, in any order, to the arrays used by the kernels."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    tree_no = nodes["tree_no"].to_numpy()
    node_no = nodes["node_no"].to_numpy()
    tree_key = tree_no.astype(np.int64) << 32
    is_leaf = nodes["left_no"].to_numpy() < 0
    is_root = node_no == 0

    def find_child_indices(child_col: str) -> np.ndarray:
        indices = np.searchsorted(
            tree_key + node_no, tree_key + nodes[child_col].to_numpy()
        )
        return np.where(is_leaf, -1, indices)

    feature_names = pa.array([feature.name for feature in features], pa.string())
    feature_idx = pc.index_in(nodes["feature"], feature_names).fill_null(-1).to_numpy()
    if unknown := set(
        nodes["feature"].filter(~is_leaf & (feature_idx < 0)).to_pylist()
    ):
        raise ValueError(
            f"The trees split on features that the model lacks: {sorted(unknown)}"
        )

    value = nodes["leaf_value"].to_numpy()
    cover = nodes["cover"].to_numpy()
    roots = np.flatnonzero(is_root)
    return {
        "feature": feature_idx,
        "threshold": nodes["threshold"].to_numpy(),
        "left": find_child_indices("left_no"),
        "right": find_child_indices("right_no"),
        "value": value,
        "cover": cover,
        "roots": roots,
        "tree_no": tree_no[roots],
    }


def _leaf_sum(shipment: BroadcastTrees) -> Column:
    @F.arrow_udf("double")
    def leaf_sum(inputs: pa.Array) -> pa.Array:
        return pa.array(
            sum(kernels.leaf_values(shipment.value, kernels.as_matrix(inputs)))
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into a filter and score twice.
    return leaf_sum.asNondeterministic()(INPUTS)


def _shapley_sum(shipment: BroadcastTrees, divisor: int) -> Column:
    @F.arrow_udf("array<double>")
    def shapley_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees, groups = shipment.value, None
        for inputs in batches:
            groups = groups or list(kernels.leaf_groups(trees))
            shap_values = kernels.attributions(trees, groups, kernels.as_matrix(inputs))
            yield kernels.as_lists(shap_values / divisor)

    return shapley_sum(INPUTS)


_LOSS_SUMS_SCHEMA = "tree_no int, customers bigint, loss double, probability double"


def _make_loss_aggregator(
    shipment: BroadcastTrees,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def aggregate_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shipment.value
        for batch in batches:
            margin = batch["margin"].to_numpy()
            label = batch[LABEL].to_numpy()
            losses, probabilities = [], []
            for values in kernels.leaf_values(trees, kernels.as_matrix(batch[INPUTS])):
                margin = margin + values
                loss_if_churned = np.maximum(-margin, 0) + np.log1p(
                    np.exp(-np.abs(margin))
                )
                losses.append((loss_if_churned + (1 - label) * margin).sum())
                probabilities.append(np.exp(-loss_if_churned).sum())
            yield pa.record_batch(
                {
                    "tree_no": trees["tree_no"],
                    "customers": pa.repeat(len(batch), len(losses)),
                    "loss": losses,
                    "probability": probabilities,
                }
            )

    return aggregate_losses
