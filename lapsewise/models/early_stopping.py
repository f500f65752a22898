"""Gradient boosting with early stopping on a holdout set.

MLlib's boosting supports neither early-stopping patience nor warm starts, so the ensemble is
built here from individual regression trees, each fitted as a Newton step on the log-loss
(Friedman, Hastie and Tibshirani, "Additive logistic regression", 2000).

Small datasets use one MLlib fit per tree. Large datasets are ranked once for all trees. The splits
are the same, except that ties go to the first candidate instead of depending on rounding error.
"""

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.defaults import SEED, TEST_FRACTION
from lapsewise.execution import run_concurrently
from lapsewise.functions.numeric import sigmoid, softplus
from lapsewise.models import mllib, newton_trees
from lapsewise.models.ensemble import BOOSTED, TreeModel
from lapsewise.models.histograms import MIN_CURVATURE, Node
from lapsewise.models.learners import Learner
from lapsewise.operators.encoding import INPUTS, Dataset
from lapsewise.operators.sampling import TEST, TRAIN, assign_split, require_classes
from lapsewise.schema import CUSTOMER, LABEL
from lapsewise.sources.scratch import checkpoint

_TREES_PER_CHECKPOINT = 5


@dataclass
class BoostingState:
    """The trees fitted so far and the mean log-loss after each boosting round.

    Trees fitted on ranked data store splits as indices into ``candidates``, the per-feature
    thresholds.
    """

    train_rows: int
    holdout_rows: int
    base_log_odds: float
    trees: list[DecisionTreeRegressionModel | list[Node]] = field(default_factory=list)
    train_losses: list[float] = field(default_factory=list)
    holdout_losses: list[float] = field(default_factory=list)
    candidates: list[np.ndarray] = field(default_factory=list)

    @property
    def best(self) -> int:
        """The smallest number of trees that minimises the holdout loss."""
        return (
            self.holdout_losses.index(min(self.holdout_losses)) + 1 if self.trees else 0
        )

    def saved_nodes(self, spark: SparkSession) -> list[DataFrame]:
        """Return the nodes of all trees up to the best round, in MLlib's persistence format."""
        trees = self.trees[: self.best]
        if self.candidates:
            return [newton_trees.saved_nodes(spark, trees, self.candidates)]
        save_jobs = (
            partial(mllib.saved_nodes, spark, tree, i) for i, tree in enumerate(trees)
        )
        return run_concurrently(spark, save_jobs)

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the learning curve, with one row per boosting round."""
        rounds = range(1, len(self.trees) + 1)
        columns = {
            "round_no": pa.array(rounds, pa.int32()),
            "train_rows": pa.repeat(self.train_rows, len(rounds)),
            "holdout_rows": pa.repeat(self.holdout_rows, len(rounds)),
            "train_log_loss": self.train_losses,
            "holdout_log_loss": self.holdout_losses,
            "is_best": [round_no == self.best for round_no in rounds],
        }
        return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class EarlyStoppedTrees(Learner):
    """A boosting learner that stops after ``patience`` rounds without a better holdout loss."""

    max_trees: int = 400
    patience: int = 20
    learning_rate: float = 0.05
    depth: int = 6
    bins: int = 64
    min_leaf_rows: int = 10
    min_gain: float = 0.0
    partitions: int | None = None
    test_fraction: float = TEST_FRACTION

    def __post_init__(self) -> None:
        if (
            self.bins < 2
            or self.min_leaf_rows < 1
            or min(self.depth, self.min_gain) < 0
        ):
            raise ValueError(
                "A tree needs 2 bins, 1 row per leaf, and no negative depth or gain"
            )

    def fit(self, training: Dataset, seed: int = SEED) -> TreeModel:
        """Fit the ensemble and truncate it to its best round on a holdout from ``training``."""
        state = self.grow(training, seed)
        node_dfs = state.saved_nodes(training.rows.sparkSession)
        base_margin = F.when(F.col("tree_no") == 0, state.base_log_odds).otherwise(0.0)
        leaf_value = base_margin + self.learning_rate * F.col("prediction")
        return mllib.as_model(
            BOOSTED, node_dfs, training.features, leaf_value, mllib.node_weight()
        )

    def grow(self, dataset: Dataset, seed: int = SEED) -> BoostingState:
        """Split off a holdout set and fit trees up to, but never past, the stopping point."""
        num_rows = sum(require_classes(dataset.rows).values())
        split_df = assign_split(
            dataset.rows.select(CUSTOMER, LABEL, INPUTS), self.test_fraction, seed
        )
        df = mllib.lay_out(split_df, num_rows, self.partitions).drop(CUSTOMER)
        class_counts = require_classes(df.where(F.col("split") == TRAIN))
        num_train = sum(class_counts.values())
        state = BoostingState(
            num_train, num_rows - num_train, math.log(class_counts[1] / class_counts[0])
        )
        if newton_trees.worth_ranking(num_train, len(dataset.features), self.bins):
            self._grow_from_ranks(df, state, seed)
        else:
            self._grow_by_refitting(df, state, seed)
        return state

    def _grow_from_ranks(self, df: DataFrame, state: BoostingState, seed: int) -> None:
        columns = (LABEL, vector_to_array("features").alias(INPUTS))
        base_margin = state.base_log_odds
        split_dfs = [
            df.where(F.col("split") == split).select(*columns)
            for split in (TRAIN, TEST)
        ]
        sample = newton_trees.ThresholdSample(
            split_dfs[0], state.train_rows, self.bins, base_margin, seed
        )
        state.candidates = sample.candidates
        num_tasks = self.partitions or newton_trees.task_count(
            df.sparkSession, state.train_rows
        )
        blocks = (
            newton_trees.ranked_blocks(
                split_df.repartition(num_tasks), base_margin, sample.candidates
            )
            for split_df in split_dfs
        )
        with closing(newton_trees.RankedCustomers(*blocks)) as ranked:
            while len(state.trees) < self._earliest_stop(state):
                cut_points = sample.cuts(ranked.train_curvature)
                tree = newton_trees.grow_tree(
                    ranked.training,
                    cut_points,
                    self.depth,
                    self.min_leaf_rows,
                    self.min_gain,
                )
                sample.advance(tree, self.learning_rate)
                ranked.advance(tree, self.learning_rate)
                state.trees.append(tree)
                state.train_losses.append(ranked.train_loss / state.train_rows)
                state.holdout_losses.append(ranked.holdout_loss / state.holdout_rows)

    def _grow_by_refitting(
        self, df: DataFrame, state: BoostingState, seed: int
    ) -> None:
        df = df.withColumn("margin", F.lit(state.base_log_odds))
        while (num_trees := len(state.trees)) < (stop := self._earliest_stop(state)):
            margin_cols = [
                f"margin_{i}" for i in range(num_trees, stop)[:_TREES_PER_CHECKPOINT]
            ]
            for margin_col in margin_cols:
                state.trees.append(self._newton_tree(df, seed))
                margin = F.col("margin") + self.learning_rate * F.col("prediction")
                df = state.trees[-1].transform(df)
                df = df.withColumns({margin_col: margin, "margin": margin}).drop(
                    "prediction"
                )
            df = checkpoint(df)
            losses = df.agg(
                _mean_losses(margin_cols, TRAIN), _mean_losses(margin_cols, TEST)
            ).first()
            state.train_losses += losses[0]
            state.holdout_losses += losses[1]
            df = df.drop(*margin_cols)

    def _earliest_stop(self, state: BoostingState) -> int:
        return min(self.max_trees, state.best + self.patience)

    def _newton_tree(self, df: DataFrame, seed: int) -> DecisionTreeRegressionModel:
        probability = sigmoid(F.col("margin"))
        hessian = F.greatest(probability * (1 - probability), F.lit(MIN_CURVATURE))
        train_df = df.where(F.col("split") == TRAIN).select(
            "features",
            ((F.col(LABEL) - probability) / hessian).alias("label"),
            hessian.alias("weight"),
        )
        return DecisionTreeRegressor(
            weightCol="weight",
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            seed=seed,
        ).fit(train_df)


def _mean_losses(margin_cols: Sequence[str], split: str) -> Column:
    loss_sign = F.when(F.col("split") == split, 1 - 2 * F.col(LABEL))
    return F.array(
        *(F.avg(softplus(loss_sign * F.col(margin_col))) for margin_col in margin_cols)
    )
