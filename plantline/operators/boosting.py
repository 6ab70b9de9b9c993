"""Boosted trees for a two-class label, grown from histograms that Spark adds up.

Each input is cut at 31 quantiles, or between all its values if it has few, and
a row keeps one byte per input.  Rows travel in blocks of NumPy arrays.  For
each level of a tree, tasks count the rows and add up the residuals per node,
input and bin; Spark sums these small tables, and the best splits follow from
them.  A finished tree moves every row's margin, in the same pass that reads the
first level of the next one.

The loss is the log loss on labels -1 and 1, leaves hold mean residuals and
splits are chosen by the variance they remove, as in MLlib's ``GBTClassifier``.
The result is MLlib's ``GBTClassificationModel``, which scores, saves and loads.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BINS = 32
BLOCK_ROWS = 1 << 15
# Residuals lie within -4 and 4 and are added up as whole numbers, so their sums don't depend on the order of rows.
RESIDUAL_UNIT = 1 << 17
# One weight carries a row's count above its residual; a block's sum stays below 2^53 and is exact.
COUNT_UNIT = 1 << 36
# A task holds at most this many rows at a time, and a table of few blocks takes few tasks.
TASK_ROWS = 1 << 23
# The chain of passes is cut by a checkpoint after this many trees.
CHECKPOINT_TREES = 50


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings; the defaults suit tens of thousands of readings and more."""

    max_iter: int = 300
    max_depth: int = 5
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    min_instances_per_node: int = 3
    validation_tol: float = 0.001
    seed: int = 42


@dataclass
class Tree:
    """Splits by level: node ``k`` of a level has the children ``2k`` and ``2k + 1`` in the next.

    Rows of a node that isn't split go to its left child.
    """

    features: list[np.ndarray]
    cuts: list[np.ndarray]
    values: np.ndarray | None = None


@dataclass
class Block:
    """Rows of one set; ``bins`` has a line per input, ``weight`` is 0 for rows that the next tree leaves out."""

    number: int
    held: bool
    bins: np.ndarray
    sign: np.ndarray
    margin: np.ndarray
    weight: np.ndarray

    def nodes(self, tree: Tree) -> np.ndarray:
        """Each row's node in the level below the last one that is split."""
        # Comparing whole lines of bytes for every split is much faster than looking up each row's own split.
        node = np.zeros(len(self.sign), dtype=np.min_scalar_type((1 << len(tree.features)) - 1))
        for features, cuts in zip(tree.features, tree.cuts):
            right = np.zeros(len(node), dtype=bool)
            for k, (feature, cut) in enumerate(zip(features.tolist(), cuts.tolist())):
                if cut < BINS:
                    right |= (node == k) & (self.bins[feature] > cut)
            node = 2 * node + right
        return node


def cut_points(rows: DataFrame, features: str = "features") -> tuple[int, list[np.ndarray]]:
    """The number of rows and, per input, up to 31 ascending values; a row's bin is the number of them below its value."""
    first = rows.select(F.size(features)).first()
    if first is None:
        raise ValueError("there are no rows to train on")
    inputs = [F.col(features)[i] for i in range(first[0])]
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(x, shares, 10_000) for x in inputs], *[F.approx_count_distinct(x) for x in inputs], F.count("*")).first()
    quantiles, distinct = found[: len(inputs)], found[len(inputs) : -1]
    few = [i for i, n in enumerate(distinct) if n <= BINS]
    values = dict(zip(few, rows.agg(*[F.collect_set(inputs[i]) for i in few]).first())) if few else {}
    # An estimate of few values may be short by some; then quantiles serve as for the others.
    return found[-1], [np.unique(values[i])[:-1] if len(values.get(i, ())) in range(1, BINS + 1) else np.unique(quantiles[i]) for i in range(len(inputs))]


def _tasks(rows: int, cores: int) -> int:
    return min(cores * (1 + rows // (cores * TASK_ROWS)), 1 + rows // BLOCK_ROWS)


def _binned(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows as bytes: one per row and input, and one for the label."""
    waiting: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}
    number = TaskContext.get().partitionId() << 32

    def block(held: bool) -> pa.RecordBatch:
        nonlocal number
        number += 1
        bins, labels = (np.concatenate(part, axis=-1) for part in zip(*waiting[held]))
        waiting[held] = []
        return pa.RecordBatch.from_pydict({"number": [number], "held": [held], "bins": [bins.tobytes()], "labels": [labels.tobytes()]})

    for batch in batches:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(cuts))
        bins = np.stack([np.searchsorted(c, values[:, i]).astype(np.uint8) for i, c in enumerate(cuts)])
        labels, is_held = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
        for held in (False, True):
            chosen = np.flatnonzero(is_held == held)
            for start in range(0, len(chosen), BLOCK_ROWS):
                part = chosen[start : start + BLOCK_ROWS]
                if sum(len(y) for _, y in waiting[held]) + len(part) > BLOCK_ROWS:
                    yield block(held)
                waiting[held].append((bins[:, part], labels[part].astype(np.int8)))
    for held in (False, True):
        if waiting[held]:
            yield block(held)


def _weighted(block: Block, residual: np.ndarray, params: BoostingParams, trees: int) -> Block:
    """The block with the weights of the rows drawn for the tree after ``trees`` others."""
    if block.held:
        return block
    drawn = np.random.default_rng([params.seed, trees, block.number]).random(len(residual)) < params.subsampling_rate
    return replace(block, weight=(np.rint(residual * RESIDUAL_UNIT) + COUNT_UNIT) * drawn)


def _first_block(row: Row, params: BoostingParams) -> Block:
    sign = 2 * np.frombuffer(row.labels, dtype=np.int8) - 1
    bins = np.frombuffer(row.bins, dtype=np.uint8).reshape(-1, len(sign))
    block = Block(row.number, row.held, bins, sign, np.zeros(len(sign), dtype=np.float32), np.zeros(0))
    return _weighted(block, sign.astype(np.float64), params, 0)


def _moved(block: Block, tree: Tree, step: float, params: BoostingParams, trees: int) -> Block:
    """The block after ``tree``: new margins and, from them, new residuals."""
    margin = block.margin + (step * tree.values[block.nodes(tree)]).astype(np.float32)
    residual = 4.0 * block.sign / (1.0 + np.exp(np.minimum(2.0 * block.sign * margin, 80.0)))
    return _weighted(replace(block, margin=margin), residual, params, trees)


def _bin_sums(block: Block, node: np.ndarray, nodes: int) -> np.ndarray:
    """Weights per input, node and bin.  Two inputs are counted at a time, in a table of both their bins."""
    kind = np.min_scalar_type(nodes * BINS * BINS - 1)
    first, sums = node.astype(kind) * BINS, []
    for i in range(0, len(block.bins) - 1, 2):
        table = np.bincount((first + block.bins[i]) * BINS + block.bins[i + 1], block.weight, nodes * BINS * BINS).reshape(-1, BINS, BINS)
        sums += [table.sum(axis=2).ravel(), table.sum(axis=1).ravel()]
    if len(block.bins) % 2:
        sums.append(np.bincount(first + block.bins[-1], block.weight, nodes * BINS))
    return np.concatenate(sums)


def _level_sums(blocks: Iterable[Block], tree: Tree, inputs: int) -> Iterator[np.ndarray]:
    """Rows and residuals per node, input and bin of a level; then the loss and number of held rows, at the first level."""
    nodes = 1 << len(tree.features)
    sums = np.zeros((2, inputs * nodes * BINS + 1))
    for block in blocks:
        if not block.held:
            both = _bin_sums(block, block.nodes(tree), nodes)
            counts = np.rint(both / COUNT_UNIT)
            sums[0, :-1] += counts
            sums[1, :-1] += both - counts * COUNT_UNIT
        elif not tree.features:
            sums[:, -1] += len(block.sign), 2.0 * np.logaddexp(0.0, -2.0 * block.sign * block.margin).sum()
    yield sums


def _inputs_per_node(subset: str, inputs: int) -> int:
    """How many inputs a node may be split on, by MLlib's names, a count or a share."""
    named = {"all": inputs, "auto": inputs, "sqrt": math.ceil(math.sqrt(inputs)), "log2": max(1, math.ceil(math.log2(inputs))), "onethird": math.ceil(inputs / 3)}
    if subset in named:
        return named[subset]
    return min(int(subset), inputs) if subset.isdigit() else math.ceil(float(subset) * inputs)


@dataclass
class Level:
    """A level's nodes: rows, mean residual and, where a node is split, the variance that this removes."""

    rows: np.ndarray
    means: np.ndarray
    gains: np.ndarray
    features: np.ndarray
    cuts: np.ndarray


def _best_splits(sums: np.ndarray, inputs: int, params: BoostingParams, rng: np.random.Generator) -> tuple[Level, np.ndarray, np.ndarray]:
    """The level with its best splits, and the rows and mean residuals of the nodes below."""
    rows, residuals = (s.reshape(inputs, -1, BINS).transpose(1, 0, 2).cumsum(axis=2) for s in sums[:, :-1])
    n, total = rows[:, :1, -1:], residuals[:, :1, -1:]
    right, right_residuals = n - rows, total - residuals
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (residuals**2 / rows + right_residuals**2 / right - total**2 / n) / n / RESIDUAL_UNIT**2
    per_node = _inputs_per_node(params.feature_subset, inputs)
    allowed = rng.random((len(rows), inputs)).argsort(axis=1).argsort(axis=1) < per_node
    fits = allowed[:, :, None] & (np.minimum(rows, right) >= max(params.min_instances_per_node, 1))
    gain = np.where(fits, gain, 0.0).reshape(len(rows), -1)
    best, node = gain.argmax(axis=1), np.arange(len(rows))
    gains = gain[node, best]
    split = gains > 1e-12
    features, cuts = np.where(split, best // BINS, 0), np.where(split, best % BINS, BINS)
    last = np.where(split, best % BINS, BINS - 1)
    below = np.stack([rows[node, features, last], right[node, features, last]], axis=1).ravel()
    below_residuals = np.stack([residuals[node, features, last], right_residuals[node, features, last]], axis=1).ravel()
    level = Level(n.ravel(), _means(total.ravel(), n.ravel()), np.where(split, gains, 0.0), features, cuts)
    return level, below, _means(below_residuals, below)


def _means(residuals: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return residuals / np.maximum(rows, 1) / RESIDUAL_UNIT


def _mllib_model(spark, grown: list[list[Level]], cuts: list[np.ndarray], step: float) -> GBTClassificationModel:
    """The trees as MLlib's model.  Nodes know their rows and mean; the variance left inside them isn't kept."""
    jvm, new_array = spark._jvm, spark.sparkContext._gateway.new_array
    ml, double = jvm.org.apache.spark.ml, jvm.double
    leaf, inner, continuous, regression = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit, ml.regression.DecisionTreeRegressionModel
    calculator = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def doubles(values: list[float]):
        array = new_array(double, len(values))
        for i, value in enumerate(values):
            array[i] = float(value)
        return array

    def node(levels: list[Level], depth: int, k: int):
        level = levels[depth]
        n, mean = float(level.rows[k]), float(level.means[k])
        spread = calculator(doubles([n, n * mean, n * mean * mean]), int(n))
        if not level.gains[k]:
            return leaf(mean, 0.0, spread)
        feature = int(level.features[k])
        split = continuous(feature, float(cuts[feature][level.cuts[k]]))
        children = node(levels, depth + 1, 2 * k), node(levels, depth + 1, 2 * k + 1)
        return inner(mean, 0.0, float(level.gains[k]), *children, split, spread)

    trees = new_array(regression, len(grown))
    for i, levels in enumerate(grown):
        trees[i] = regression(node(levels, 0, 0), len(cuts))
    weights = doubles([1.0] + [step] * (len(grown) - 1))
    name = ml.util.Identifiable.randomUID("GBTClassifier")
    return GBTClassificationModel(ml.classification.GBTClassificationModel(name, trees, weights, len(cuts), 2))


def boosted_trees(rows: DataFrame, params: BoostingParams, validation: str | None = None) -> GBTClassificationModel:
    """Fit ``features`` (array of doubles) to ``label`` (0 or 1).

    Rows flagged in ``validation`` take no part in the fit.  It ends when a tree
    lowers their mean loss by less than ``validation_tol`` of it, and the trees up to the lowest loss are kept.
    """
    spark = rows.sparkSession
    held = F.coalesce(F.col(validation).cast("boolean"), F.lit(False)) if validation else F.lit(False)
    data = rows.select("features", F.col("label").cast("int").alias("label"), held.alias("held"))
    size, cuts = cut_points(data.filter(~F.col("held")))
    inputs = len(cuts)
    packed = data.mapInArrow(partial(_binned, cuts=cuts), "number long, held boolean, bins binary, labels binary")
    blocks: RDD = packed.repartition(_tasks(size, spark.sparkContext.defaultParallelism)).rdd.map(partial(_first_block, params=params))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[list[Level]] = []
    best_loss, best_trees, before = math.inf, 0, None
    try:
        while True:
            tree, levels = Tree([], []), []
            rng = np.random.default_rng([params.seed, len(grown)])
            for depth in range(params.max_depth):
                sums = blocks.mapPartitions(partial(_level_sums, tree=tree, inputs=inputs)).reduce(np.add)
                if depth == 0:
                    if before is not None:
                        before.unpersist()
                    held_rows, loss = sums[:, -1]
                    if grown and held_rows:
                        loss /= held_rows
                        if best_loss - loss < params.validation_tol * max(loss, 0.01) and best_trees:
                            return _mllib_model(spark, grown[:best_trees], cuts, params.step_size)
                        best_loss, best_trees = loss, len(grown)
                    if len(grown) == params.max_iter:
                        return _mllib_model(spark, grown, cuts, params.step_size)
                level, below, means = _best_splits(sums, inputs, params, rng)
                levels.append(level)
                tree.features.append(level.features)
                tree.cuts.append(level.cuts)
                if not level.gains.any():
                    break
            tree.values = means
            none = np.zeros(len(below), dtype=np.int64)
            grown.append([*levels, Level(below, means, np.zeros(len(below)), none, none)])
            if len(grown) == params.max_iter and not validation:
                return _mllib_model(spark, grown, cuts, params.step_size)
            step = params.step_size if len(grown) > 1 else 1.0
            before, blocks = blocks, blocks.map(partial(_moved, tree=tree, step=step, params=params, trees=len(grown)))
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            if len(grown) % CHECKPOINT_TREES == 0 and spark.sparkContext.getCheckpointDir():
                blocks.checkpoint()
    finally:
        blocks.unpersist()
        if before is not None:
            before.unpersist()
