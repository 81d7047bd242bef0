"""Gradient-boosted regression trees as Spark jobs.

Each numeric feature is binned once by its exact distinct prepared values
(quantile cut points when there are more than MAX_EXACT_BINS) and each
categorical column by its vocabulary. Every pass is one Spark job: tasks build
histograms of the open nodes with NumPy, and the driver picks the splits from
their sums, whose size depends on bins and nodes but not on rows. All
cross-validation folds, the final model and several specifications grow in the
same passes.

Residuals are checkpointed every few trees, so a pass never replays more than
those, and lineage stays short.

Presets:
- 'gbdt':     100 trees, depth 3, rate 0.1, leaf = residual mean.
- 'xgboost':  100 trees, depth 6, rate 0.3, leaf = sum / (count + 1), gain
              penalised by reg_lambda and gamma.
- 'lightgbm': 100 trees, 31 leaves grown best-gain-first, rate 0.1, at
              least 20 rows per leaf.
"""

from __future__ import annotations

import datetime as _dt
import gc
import json
import math
import pickle
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.folds import check_folds, hash_fold, id_hash
from tabreg.operators.linear import load_metadata, save_metadata
from tabreg.session import checkpoint_root, remove_own_folder, ship_package

PRESETS = {
    "gbdt": dict(n_estimators=100, learning_rate=0.1, max_depth=3, reg_lambda=0.0, gamma=0.0, min_samples_leaf=1, num_leaves=None, subsample=1.0),
    "xgboost": dict(n_estimators=100, learning_rate=0.3, max_depth=6, reg_lambda=1.0, gamma=0.0, min_samples_leaf=1, num_leaves=None, subsample=1.0),
    "lightgbm": dict(n_estimators=100, learning_rate=0.1, max_depth=-1, reg_lambda=0.0, gamma=0.0, min_samples_leaf=20, num_leaves=31, subsample=1.0),
}
MAX_EXACT_BINS = 4096
# Below a million rows per task, tasks hold at least this many rows.
ROWS_PER_SMALL_TASK = 40_000
ROWS_PER_BLOCK = 100_000
# Categorical columns are counted together while their combinations are no more than this.
MAX_COMBINATIONS = 1024
# Gains that differ by less, relatively, are ties.
TIE = 1e-9


def resolve_params(kind: str, params: dict | None) -> dict:
    if kind not in PRESETS:
        raise ValueError(f"unknown tree model {kind!r}")
    out = dict(PRESETS[kind])
    p = dict(params or {})
    if "min_child_samples" in p:
        out["min_samples_leaf"] = int(p.pop("min_child_samples"))
    out.update(p)
    out["max_depth"] = int(out["max_depth"]) if out["max_depth"] is not None else -1
    return out


@dataclass
class Tree:
    """Nodes in arrays: feature (-1 for a leaf), threshold, left, right, value, gain."""

    feature: list = field(default_factory=list)
    threshold: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    value: list = field(default_factory=list)
    gain: list = field(default_factory=list)

    def add_leaf(self, value: float) -> int:
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(float(value))
        self.gain.append(0.0)
        return len(self.feature) - 1

    def to_json(self) -> str:
        return json.dumps(dict(f=self.feature, t=self.threshold, l=self.left, r=self.right, v=self.value, g=self.gain))

    @classmethod
    def from_json(cls, text: str) -> "Tree":
        d = json.loads(text)
        return cls(d["f"], d["t"], d["l"], d["r"], d["v"], d["g"])


class Rows:
    """A batch of compact prepared rows: numeric values and category positions."""

    def __init__(self, layout: "Layout", num: np.ndarray, cat: np.ndarray):
        self.layout, self.num, self.cat = layout, num, cat
        self.n = len(num)

    def feature(self, f: int, sel: np.ndarray) -> np.ndarray:
        """Prepared value of layout feature f for the selected rows."""
        p = self.layout.n_numeric
        if f < p:
            return self.num[sel, f]
        k, v = self.layout.indicator(f)
        return (self.cat[sel, k] == v).astype(float)


def route(tree: Tree, rows: Rows) -> np.ndarray:
    """Node reached by each row. Children are created after their parents,
    so visiting nodes in creation order routes every row top-down."""
    node = np.zeros(rows.n, dtype=np.int64)
    for nd, f in enumerate(tree.feature):
        if f < 0:
            continue
        sel = np.nonzero(node == nd)[0]
        if len(sel) == 0:
            continue
        go_left = rows.feature(f, sel) <= tree.threshold[nd]
        node[sel] = np.where(go_left, tree.left[nd], tree.right[nd])
    return node


def tree_values(tree: Tree, rows: Rows) -> np.ndarray:
    """Leaf value of each row."""
    return np.asarray(tree.value)[route(tree, rows)]


@dataclass
class Layout:
    """How the compact columns map to prepared features."""

    n_numeric: int
    vocab_sizes: list
    offsets: list  # layout position of each categorical column's first indicator
    bin_values: list  # per numeric feature: sorted bin representative values
    n_features: int

    def indicator(self, f: int) -> tuple[int, int]:
        """(categorical column, vocabulary position) of indicator feature f."""
        k = int(np.searchsorted(np.asarray(self.offsets), f, side="right")) - 1
        return k, f - self.offsets[k]


@dataclass
class BoostedTrees:
    model_type: str
    params: dict
    base: float
    learning_rate: float
    trees: list
    feature_names: list
    n_samples: int
    created_at: _dt.datetime = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
    fitted_at: _dt.datetime | None = None

    @property
    def n_features(self) -> int:
        return len(self.feature_names)

    def predict_rows(self, rows: "Rows") -> np.ndarray:
        out = np.full(rows.n, self.base)
        for t in self.trees:
            out += self.learning_rate * tree_values(t, rows)
        return out

    def split_gains(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of splits and their total gain, per feature."""
        splits, gains = np.zeros(self.n_features, np.int64), np.zeros(self.n_features)
        for t in self.trees:
            for f, g in zip(t.feature, t.gain):
                if f >= 0:
                    splits[f] += 1
                    gains[f] += g
        return splits, gains

    def importance(self) -> list[float]:
        """Per feature, the measure that is usual for the kind of model.

        The share of the total gain of all splits; for 'xgboost' the share of
        the mean gain per split; for 'lightgbm' the number of splits.
        """
        splits, gains = self.split_gains()
        if self.model_type == "lightgbm":
            return [float(s) for s in splits]
        measure = gains / np.maximum(splits, 1) if self.model_type == "xgboost" else gains
        return list(measure / measure.sum()) if measure.sum() > 0 else list(measure)

    def raw_prediction(self, state, df: DataFrame) -> Column:
        """The prediction straight from raw columns prepared by `state`, in batch and in streams."""
        state.check_columns(df)
        ship_package(df.sparkSession)
        model, layout = self, layout_of(state, None)
        p = layout.n_numeric

        @F.pandas_udf("double")
        def score(rows: pd.DataFrame) -> pd.Series:
            values = rows.to_numpy(dtype=float)
            return pd.Series(model.predict_rows(Rows(layout, values[:, :p], values[:, p:].astype(np.int64))))

        return score(F.struct(*compact_columns(state, df)))

    def predict_frame(self, state, df: DataFrame, keep: Sequence[str], out: str = "prediction") -> DataFrame:
        """`keep` columns plus the prediction, trees evaluated per Arrow batch."""
        ship_package(df.sparkSession)
        layout = layout_of(state, None)
        compact = df.select(*[F.col(f"`{c}`") for c in keep], *compact_columns(state, df))
        model = self
        n_keep, p, q = len(keep), layout.n_numeric, len(layout.offsets)

        def score(batches):
            import pyarrow as pa

            for b in batches:
                num = np.column_stack([b.column(n_keep + i).to_numpy(zero_copy_only=False) for i in range(p)]) if p else np.zeros((b.num_rows, 0))
                cat = (
                    np.column_stack([b.column(n_keep + p + k).to_numpy(zero_copy_only=False) for k in range(q)]).astype(np.int64)
                    if q
                    else np.zeros((b.num_rows, 0), dtype=np.int64)
                )
                pred = model.predict_rows(Rows(layout, num, cat))
                yield pa.RecordBatch.from_arrays([b.column(i) for i in range(n_keep)] + [pa.array(pred)], names=list(keep) + [out])

        fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep]
        return compact.mapInArrow(score, ", ".join(fields + [f"{out} double"]))

    def metadata(self) -> dict:
        return dict(
            model_type=self.model_type,
            model_params=json.dumps(self.params, sort_keys=True),
            n_features=self.n_features,
            n_samples=self.n_samples,
            created_at=self.created_at,
            fitted_at=self.fitted_at,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, t.to_json()) for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, "tree int, nodes string").coalesce(1).write.parquet(f"{path}/trees")
        spark.createDataFrame(
            [(json.dumps(dict(base=self.base, learning_rate=self.learning_rate, feature_names=self.feature_names)),)], "settings string"
        ).coalesce(1).write.parquet(f"{path}/ensemble")
        save_metadata(spark, self.metadata(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, meta: dict | None = None) -> "BoostedTrees":
        meta = meta or load_metadata(spark, path)
        trees = [Tree.from_json(r["nodes"]) for r in sorted(spark.read.parquet(f"{path}/trees").collect(), key=lambda r: r["tree"])]
        s = json.loads(spark.read.parquet(f"{path}/ensemble").collect()[0]["settings"])
        return cls(
            meta["model_type"], json.loads(meta["model_params"]), s["base"], s["learning_rate"], trees, s["feature_names"], meta["n_samples"],
            meta["created_at"], meta["fitted_at"],
        )


def compact_columns(state, df: DataFrame) -> list:
    """Prepared numeric values, then each categorical column's vocabulary index (-1 unseen)."""
    cols = [state.numeric_expr(df, s).alias(f"_x{i}") for i, s in enumerate(state.numeric)]
    for k, s in enumerate(state.categorical):
        idx = state.index_expr(s, 0)
        cols.append(F.coalesce(idx, F.lit(-1)).cast("int").alias(f"_k{k}"))
    return cols


def layout_of(state, bin_values) -> Layout:
    return Layout(
        len(state.numeric),
        [len(s.vocabulary) for s in state.categorical],
        state.category_offsets(),
        bin_values or [],
        state.n_features,
    )


def numeric_bins(table: DataFrame, p: int, max_exact: int = MAX_EXACT_BINS) -> list[np.ndarray]:
    """Sorted distinct values per numeric column (quantile cut points when too many)."""
    if p == 0:
        return []
    items = [F.struct(F.lit(i).alias("k"), F.col(f"_x{i}").alias("v")) for i in range(p)]
    distinct = table.select(F.explode(F.array(*items)).alias("e")).select("e.*").distinct()
    counts = {r["k"]: r["count"] for r in distinct.groupBy("k").count().collect()}
    out: list = [None] * p
    small = [i for i in range(p) if counts.get(i, 0) <= max_exact]
    if small:
        rows = distinct.filter(F.col("k").isin(small)).collect()
        for i in small:
            out[i] = np.array(sorted(r["v"] for r in rows if r["k"] == i), dtype=float)
    for i in range(p):
        if out[i] is None:
            qs = [j / max_exact for j in range(1, max_exact)]
            cuts = table.agg(F.percentile_approx(F.col(f"_x{i}"), qs, 10 * max_exact)).collect()[0][0]
            out[i] = np.unique(np.array(cuts, dtype=float))
    return out


@dataclass
class Split:
    """The best split of a node: rows go left up to bin `cut` of a numeric column, or when not in category `cut`."""

    gain: float
    column: int
    cut: int
    feature: int
    threshold: float
    left: tuple  # (residual sum, rows)
    right: tuple


@dataclass
class Node:
    """A node of a growing tree. `seen` tells that its best split was looked for."""

    total: tuple
    depth: int
    seen: bool = False
    split: Split | None = None
    children: tuple = ()
    parent: int = -1
    sibling: int = -1
    sums: tuple | None = None  # residual sums and rows by bin


def _ancestors(nodes: list[Node], chosen: Sequence[int]) -> set[int]:
    """All nodes above the chosen ones."""
    found: set[int] = set()
    for i in chosen:
        while (i := nodes[i].parent) >= 0 and i not in found:
            found.add(i)
    return found


@dataclass
class Stored:
    """Columns kept as one: each row's bin in every column, as the digits of one number."""

    columns: list[int]
    sizes: list[int]

    @property
    def size(self) -> int:
        return math.prod(self.sizes)

    def joined(self, numbers: Sequence[np.ndarray]) -> np.ndarray:
        whole = np.zeros(len(numbers[self.columns[0]]), np.int64)
        for c, size in zip(self.columns, self.sizes):
            whole = whole * size + numbers[c].astype(np.int64)
        return whole.astype(np.min_scalar_type(self.size))

    def digit(self, c: int) -> tuple[int, int, int]:
        """What to divide by, and then the modulus, to get the bin in column `c`; and the number of combinations."""
        i = self.columns.index(c)
        return math.prod(self.sizes[i + 1 :]), self.sizes[i], self.size

    def apart(self, sums: np.ndarray):
        """(column, sums by node and bin of that column) from sums by node and combination."""
        sums = sums.reshape(-1, *self.sizes)
        for i, c in enumerate(self.columns, 1):
            yield c, sums.sum(axis=tuple(a for a in range(1, sums.ndim) if a != i))


def stored_columns(sizes: Sequence[int], q_start: int) -> list[Stored]:
    """Numeric columns alone, and categorical ones together as far as MAX_COMBINATIONS allows."""
    found: list[Stored] = []
    for c, size in enumerate(sizes):
        if c > q_start and found[-1].size * size <= MAX_COMBINATIONS:
            found[-1] = Stored([*found[-1].columns, c], [*found[-1].sizes, size])
        else:
            found.append(Stored([c], [size]))
    return found


def _routes(nodes: list[Node], q_start: int, values: Sequence[float] | None = None, through: set[int] | None = None, stored: Sequence[Stored] = ()) -> dict:
    """The nodes as arrays that send binned rows down the tree, past the nodes in `through` only if it is given."""
    inner = [n.split if n.children and (through is None or i in through) else None for i, n in enumerate(nodes)]
    place = {c: i for i, s in enumerate(stored) for c in s.columns}
    return dict(
        column=np.array([place.get(s.column, s.column) if s else -1 for s in inner]),
        digit=[stored[place[s.column]].digit(s.column) if s and s.column in place else None for s in inner],
        cut=np.array([s.cut if s else 0 for s in inner]),
        category=np.array([bool(s) and s.column >= q_start for s in inner]),
        left=np.array([n.children[0] if n.children else 0 for n in nodes]),
        right=np.array([n.children[1] if n.children else 0 for n in nodes]),
        value=np.array(values if values is not None else [0.0] * len(nodes)),
    )


def _node_of(routes: dict, bins: Sequence[np.ndarray], rows: int) -> np.ndarray:
    """The last node that each binned row reaches. `bins` holds one array a stored column.

    Every split is tried on all rows at once, which takes less time than picking out those that reach it.
    """
    node = np.zeros(rows, dtype=np.min_scalar_type(len(routes["column"])))
    waiting, digits = [(0, np.ones(rows, bool))], {}
    while waiting:
        i, here = waiting.pop()
        column, cut = int(routes["column"][i]), int(routes["cut"][i])
        if column < 0:
            node += here * node.dtype.type(i)
            continue
        if routes["category"][i]:
            below, size, combinations = digit = routes["digit"][i]
            if (column, digit) not in digits:
                digits[column, digit] = (np.arange(combinations) // below % size).astype(np.min_scalar_type(size))[bins[column]]
            left = here & (digits[column, digit] != cut)
        else:
            left = here & (bins[column] <= cut)
        waiting += [(routes["left"][i], left), (routes["right"][i], here ^ left)]
    return node


def _columns(batch, first: int, n: int) -> np.ndarray:
    if n == 0:
        return np.zeros((batch.num_rows, 0))
    return np.column_stack([batch.column(first + i).to_numpy(zero_copy_only=False) for i in range(n)])


def _added(a: dict, b: dict) -> dict:
    """Sums of two tasks' histograms, by growing model."""
    return {k: tuple(x + y for x, y in zip(a[k], b[k])) if k in a and k in b else a.get(k, b.get(k)) for k in a | b}


def _one_block(blocks: list[tuple]) -> tuple:
    fold, h, bins, residuals = zip(*blocks)
    return np.concatenate(fold), np.concatenate(h), [np.concatenate(column) for column in zip(*bins)], np.concatenate(residuals, axis=1)


class Growth:
    """The ensembles of one job while they grow, one tree of every model at a time.

    Model 0 learns from all rows, model m from the rows outside fold m. The
    working table holds rows in blocks of arrays: fold, hash (for subsamples
    only), bins and every model's residuals. It is an RDD, since a pass is imperative
    work on whole blocks and planning a query for each would cost more than
    the pass. Each tree takes its values off the residuals, and every few trees
    the blocks are checkpointed, so a lost task replays those at most.
    Rows go down a tree only towards nodes that the pass asks about.
    Each pass looks for the best splits of the nodes in `open`. Of two sibling
    nodes only the smaller one is measured bin by bin; the other's histogram is
    what is left of the parent's. Trees with a
    leaf budget take splits in order of gain: the nodes that could still come
    within the budget are looked at ahead of their turn, and `_taken` replays
    the strict order, so the trees are those of splitting one leaf at a time.
    """

    def __init__(self, spark: SparkSession, table: DataFrame, layout: Layout, models: list, base: dict, params: dict, refresh: int = 10):
        ship_package(spark)
        self.spark, self.layout, self.models, self.params, self.refresh = spark, layout, models, params, refresh
        self.p, self.q = layout.n_numeric, len(layout.offsets)
        # One more bin per categorical column for values outside its vocabulary.
        self.sizes = [len(b) for b in layout.bin_values] + [v + 1 for v in layout.vocab_sizes]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        self.stored = stored_columns(self.sizes, self.p)
        self.leaf_penalty = float(params.get("reg_lambda", 0.0))
        self.least_rows = max(int(params.get("min_samples_leaf", 1)), 1)
        self.trees = {m: [] for m in models}
        self.stale, self.unwritten = [], 0
        self.written = None
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
        self.blocks = self._blocks(table, base)
        self._new_trees()

    @property
    def finished(self) -> bool:
        return len(self.trees[self.models[0]]) >= int(self.params["n_estimators"])

    def _new_trees(self) -> None:
        self.nodes = {m: [Node((0.0, 0), 0)] for m in self.models}
        self.open, self.measured = ({m: [0] for m in self.models} for _ in range(2))

    def _blocks(self, table: DataFrame, base: dict) -> RDD:
        p, q, bins, sizes, stored = self.p, self.q, self.layout.bin_values, self.sizes, self.stored
        start = np.array([float(base[m]) for m in self.models])[:, None]
        hashed = float(self.params.get("subsample", 1.0)) < 1.0

        def binned(batches):
            import pyarrow as pa

            for b in batches:
                values = _columns(b, 3, p + q)
                numbers = [np.minimum(np.searchsorted(bins[i], values[:, i]), sizes[i] - 1) for i in range(p)]
                numbers += [np.where(values[:, i] < 0, sizes[i] - 1, values[:, i]) for i in range(p, p + q)]
                fold, y, h = (b.column(i).to_numpy() for i in range(3))
                block = fold.astype(np.int16), h.astype(np.uint32) if hashed else h[:0], [s.joined(numbers) for s in stored], y - start
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

        def merged(rows):
            waiting, size = [], 0
            for row in rows:
                waiting.append(pickle.loads(row[0]))
                size += len(waiting[-1][0])
                if size >= ROWS_PER_BLOCK:
                    yield _one_block(waiting)
                    waiting, size = [], 0
            if waiting:
                yield _one_block(waiting)

        # Between forty thousand and a million rows per task, and no last round of a few tasks only.
        rows, cores = table.count(), self.spark.sparkContext.defaultParallelism
        full = -(-rows // (1_000_000 * cores))
        parts = full * cores if full > 1 else max(min(cores, -(-rows // ROWS_PER_SMALL_TASK)), 1)
        # Rows are dealt out in blocks, which is cheaper than one by one. The first pass writes them.
        blocks = table.mapInArrow(binned, "block binary").repartition(parts).rdd.mapPartitions(merged).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.checkpoint()
        return blocks

    def _slots(self, chosen: dict) -> tuple[dict, int]:
        """For each model, the place of every node among the chosen ones (-1: none), and the number of places."""
        slots, n = {}, 0
        for m in self.models:
            slots[m] = np.full(len(self.nodes[m]), -1)
            slots[m][chosen[m]] = np.arange(n, n + len(chosen[m]))
            n += len(chosen[m])
        return slots, n

    def histograms(self, name: int) -> RDD:
        """Every task's sums under `name`: residuals and rows by measured node and bin; residuals, rows and squares by open node."""
        models, stored, starts = self.models, self.stored, self.starts
        routes = {m: _routes(self.nodes[m], self.p, through=_ancestors(self.nodes[m], self.open[m] + self.measured[m]), stored=stored) for m in models if self.open[m]}
        subsample = float(self.params.get("subsample", 1.0))
        seed, tree_no = int(self.params.get("random_state", 0) or 0), len(self.trees[models[0]])
        (opened, n_open), (slots, n_slots) = self._slots(self.open), self._slots(self.measured)
        # The places of one model's nodes follow each other.
        spans = {m: (int(slots[m][self.measured[m][0]]), len(self.measured[m])) for m in routes}

        def fn(blocks):
            if not gc.get_freeze_count():
                gc.freeze()  # a worker collects garbage after every task, and need not go through all modules each time
            g, n, totals = np.zeros((n_slots, starts[-1])), np.zeros((n_slots, starts[-1]), np.int64), np.zeros((3, n_open))
            for fold, h, bins, residuals in blocks:
                sampled = None
                if subsample < 1.0:
                    sampled = (h.astype(np.uint64) * np.uint64(2654435761) + np.uint64(tree_no * 97 + seed)) % np.uint64(1 << 32) < subsample * (1 << 32)
                for i, m in enumerate(models):
                    if m not in routes:
                        continue
                    node, r, (low, k) = _node_of(routes[m], bins, len(fold)), residuals[i], spans[m]
                    learns = sampled if m == 0 else fold != m if sampled is None else (fold != m) & sampled
                    if learns is not None:
                        learns = np.flatnonzero(learns)
                        node, r = node[learns], r[learns]
                    at, every = opened[m] >= 0, len(opened[m])
                    totals[:, opened[m][at]] += [np.bincount(node, x, every)[at] for x in (r, None, r * r)]
                    used = learns
                    if every > 1:
                        slot = slots[m][node]
                        use = np.flatnonzero(slot >= 0)
                        slot, r, used = slot[use] - low, r[use], use if learns is None else learns[use]
                    for c, column in enumerate(stored):
                        keys = (bins[c] if used is None else bins[c][used]).astype(np.int64)
                        if k > 1:
                            keys += slot * column.size
                        for target, sums in ((g, np.bincount(keys, r, k * column.size)), (n, np.bincount(keys, minlength=k * column.size))):
                            for own, part in column.apart(sums):
                                target[low : low + k, starts[own] : starts[own + 1]] += part
            yield {name: (g, n, totals)}

        return self.blocks.mapPartitions(fn)

    def accept(self, g: np.ndarray, n: np.ndarray, totals: np.ndarray) -> None:
        """Take the merged sums of a pass and open the next nodes, or finish the trees."""
        for blocks in self.stale:
            blocks.unpersist()
        self.stale = []
        checkpoint = self.blocks.getCheckpointFile()
        if checkpoint not in (None, self.written):
            # The new blocks are written in full, so those they replaced are no longer read.
            if self.written:
                remove_own_folder(self.spark, self.written)
            self.written = checkpoint
        slot, depth, penalty = 0, int(self.params["max_depth"]), self.leaf_penalty
        splits = self._best_splits(*self._sums(g, n), *totals)
        for m in self.models:
            nodes = self.nodes[m]
            for i in self.open[m]:
                node = nodes[i]
                node.seen, node.total = True, (totals[0, slot], totals[1, slot])
                if depth < 0 or node.depth < depth:
                    node.split = splits[slot]
                slot += 1
                if node.split:
                    node.children = (len(nodes), len(nodes) + 1)
                    for total, sibling in zip((node.split.left, node.split.right), node.children[::-1]):
                        # Nodes that can't be split need no pass of their own.
                        last = node.depth + 1 == depth or total[1] < 2 * self.least_rows
                        nodes.append(Node(total, node.depth + 1, seen=last, parent=i, sibling=sibling))
            pairs = [nodes[i].children for i in self._taken(nodes)[1]]
            pairs = [pair for pair in pairs if not all(nodes[c].seen for c in pair)]
            self.open[m] = [c for pair in pairs for c in pair if not nodes[c].seen]
            self.measured[m] = [min(pair, key=lambda c: nodes[c].total[1]) for pair in pairs]
        if any(self.open.values()):
            return
        grown = []
        for m in self.models:
            nodes = self.nodes[m]
            taken = set(self._taken(nodes)[0])
            kept = [n if i in taken else Node(n.total, n.depth) for i, n in enumerate(nodes)]
            values = [t[0] / (t[1] + penalty) if t[1] + penalty > 0 else 0.0 for t in (n.total for n in nodes)]
            self.trees[m].append(_finished_tree(kept, values))
            grown.append(_routes(kept, self.p, values, stored=self.stored))
        self._new_trees()
        if self.finished:
            self.close()
        else:
            self._add_trees(grown)

    def _sums(self, g: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The histograms of all open nodes, one node a row, from those of the measured ones."""
        slot, found = 0, []
        for m in self.models:
            nodes = self.nodes[m]
            for i in self.measured[m]:
                nodes[i].sums, slot = (g[slot], n[slot]), slot + 1
            for i in self.open[m]:
                if nodes[i].sums is None:
                    whole, other = nodes[nodes[i].parent].sums, nodes[nodes[i].sibling].sums
                    nodes[i].sums = whole[0] - other[0], whole[1] - other[1]
                found.append(nodes[i].sums)
        return np.array([x for x, _ in found]), np.array([x for _, x in found])

    def _taken(self, nodes: list[Node]) -> tuple[list[int], list[int]]:
        """The nodes split so far in strict order, and those whose children must be known to go on."""
        budget = self.params.get("num_leaves")
        if not budget:
            every = [i for i, n in enumerate(nodes) if n.children]
            return every, every
        taken, frontier = [], [0]
        while len(taken) < int(budget) - 1:
            ready = [i for i in frontier if nodes[i].children]
            if not ready or not all(nodes[i].seen for i in frontier):
                break
            best = max(ready, key=lambda i: (nodes[i].split.gain, -i))
            taken.append(best)
            frontier = [i for i in frontier if i != best] + list(nodes[best].children)
        left = int(budget) - 1 - len(taken)
        # The last split needs no knowledge of its children.
        if left == 0:
            return taken, []
        ready = sorted((i for i in frontier if nodes[i].children), key=lambda i: -nodes[i].split.gain)
        return taken, taken + ready[: left - 1]

    def _best_splits(self, g: np.ndarray, n: np.ndarray, total: np.ndarray, rows: np.ndarray, r2: np.ndarray) -> list[Split | None]:
        """Each node's split of highest gain above gamma; ties go to the earlier feature, then the lower threshold.

        `g` and `n` hold one node a row, so that a column's cuts are searched for all nodes at once.
        """
        penalty, nodes = self.leaf_penalty, np.arange(len(g))
        gain = np.full(len(g), max(float(self.params.get("gamma", 0.0)), 0.0))
        column, cut = np.full(len(g), -1), np.zeros(len(g), np.int64)
        left_sum, left_rows = np.zeros(len(g)), np.zeros(len(g))
        with np.errstate(divide="ignore", invalid="ignore"):
            parent = total * total / (rows + penalty)
            for c in range(self.p + self.q):
                numeric = c < self.p
                here = slice(self.starts[c], self.starts[c + 1] - (not numeric))
                gs, ns = g[:, here], n[:, here]
                if not gs.shape[1]:
                    continue
                gl, nl = (np.cumsum(gs, axis=1), np.cumsum(ns, axis=1)) if numeric else (total[:, None] - gs, rows[:, None] - ns)
                gr, nr = total[:, None] - gl, rows[:, None] - nl
                found = gl * gl / (nl + penalty) + gr * gr / (nr + penalty) - parent[:, None]
                found = np.where((ns > 0) & (nl >= self.least_rows) & (nr >= self.least_rows), found, -np.inf)
                k = np.argmax(found >= found.max(axis=1, keepdims=True) * (1 - TIE), axis=1)
                better = found[nodes, k] > gain * (1 + TIE)
                gain = np.where(better, found[nodes, k], gain)
                column, cut = np.where(better, c, column), np.where(better, k, cut)
                left_sum, left_rows = np.where(better, gl[nodes, k], left_sum), np.where(better, nl[nodes, k], left_rows)
            unequal = (rows >= 2) & (r2 - total * total / rows > 1e-12 * np.maximum(r2, 1e-300))
        return [self._split(float(gain[i]), int(column[i]), int(cut[i]), n[i], (left_sum[i], left_rows[i]), total[i], rows[i]) if unequal[i] and column[i] >= 0 else None for i in nodes]

    def _split(self, gain: float, c: int, cut: int, n: np.ndarray, left: tuple, total: float, rows: float) -> Split:
        if c < self.p:
            values = self.layout.bin_values[c]
            following = cut + 1 + int(np.argmax(n[self.starts[c] + cut + 1 : self.starts[c + 1]] > 0))
            threshold, feature = 0.5 * (values[cut] + values[following]), c
            cut = int(np.searchsorted(values, threshold, side="right")) - 1
        else:
            threshold, feature = 0.5, self.layout.offsets[c - self.p] + cut
        return Split(gain, c, cut, feature, float(threshold), left, (total - left[0], rows - left[1]))

    def _add_trees(self, grown: list[dict]) -> None:
        """Take the values of every model's new tree off its residuals."""
        rate = float(self.params["learning_rate"])

        def add(block):
            *rest, bins, residuals = block
            return *rest, bins, residuals - rate * np.array([tree["value"][_node_of(tree, bins, residuals.shape[1])] for tree in grown])

        self.stale.append(self.blocks)  # the next pass still reads them
        self.blocks = self.blocks.map(add).persist(StorageLevel.MEMORY_AND_DISK)
        self.unwritten += 1
        if self.unwritten == self.refresh:
            # The next pass writes them.
            self.blocks.checkpoint()
            self.unwritten = 0

    def close(self) -> None:
        self.blocks.unpersist()
        if self.written:
            remove_own_folder(self.spark, self.written)


def _finished_tree(nodes: list[Node], values: list[float]) -> Tree:
    """The tree of the nodes that can be reached, parents first."""
    tree, queue = Tree(), [(0, None, None)]
    while queue:
        i, parent, side = queue.pop(0)
        at = tree.add_leaf(values[i])
        if parent is not None:
            getattr(tree, side)[parent] = at
        if nodes[i].children:
            s = nodes[i].split
            tree.feature[at], tree.threshold[at], tree.gain[at] = s.feature, s.threshold, s.gain
            queue += [(nodes[i].children[0], at, "left"), (nodes[i].children[1], at, "right")]
    return tree


def grow(spark: SparkSession, growths: Sequence[Growth]) -> None:
    """Finish all `growths`. One Spark job a pass serves every one that is still growing."""
    while active := [x for x in growths if not x.finished]:
        passes = [x.histograms(i) for i, x in enumerate(active)]
        found = spark.sparkContext.union(passes)
        # Many tasks' histograms are added up in tasks first.
        found = found.treeReduce(_added, depth=1 if found.getNumPartitions() <= 64 else 2)
        for i, x in enumerate(active):
            x.accept(*found[i])


def boosting_table(state, df: DataFrame, label: str, id_col: str, fold, settings: Sequence[dict]) -> DataFrame:
    """Prepared rows with fold and label. Hashes of ids choose subsamples, and are 0 if no one takes any."""
    hashed = any(float(prm.get("subsample", 1.0)) < 1.0 for prm in settings)
    return df.select(
        fold.cast("int").alias("_fold"),
        F.col(f"`{label}`").cast("double").alias("_y"),
        (id_hash(id_col, 0) if hashed else F.lit(0).cast("long")).alias("_h"),
        *compact_columns(state, df),
    )


def fit_boosted(spark: SparkSession, state, df: DataFrame, label: str, id_col: str, kind: str = "gbdt", params: dict | None = None) -> BoostedTrees:
    """Fit one ensemble on all rows of `df` (labels present)."""
    return fit_several(spark, state, df, label, id_col, {kind: params})[0]


def fit_several(spark: SparkSession, state, df: DataFrame, label: str, id_col: str, kinds: dict[str, dict | None]) -> list[BoostedTrees]:
    """Fit one ensemble of each kind on all rows of `df`, all in the same passes."""
    created = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    settings = {kind: resolve_params(kind, params) for kind, params in kinds.items()}
    table = boosting_table(state, df, label, id_col, F.lit(0), list(settings.values()))
    stats = table.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean")).collect()[0]
    layout = layout_of(state, numeric_bins(table, len(state.numeric)))
    growths = [Growth(spark, table, layout, [0], {0: float(stats["mean"])}, prm) for prm in settings.values()]
    grow(spark, growths)
    fitted = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return [
        BoostedTrees(kind, dict(kinds[kind] or {}), float(stats["mean"]), float(prm["learning_rate"]), growth.trees[0], state.feature_names, int(stats["n"]), created, fitted)
        for (kind, prm), growth in zip(settings.items(), growths)
    ]


@dataclass
class TreeRun:
    """One cross-validation of boosted trees: rows prepared by `state`, and how to fit and judge them."""

    state: object
    rows: DataFrame
    label: str
    id_col: str
    kind: str
    params: dict | None
    k: int
    seed: int
    metrics: Sequence[str] | None


def cross_validate_trees(spark: SparkSession, runs: Sequence[TreeRun]) -> list:
    """Grow every run's k fold ensembles and its final one, all in the same passes, and score out of fold."""
    ship_package(spark)
    started = [_start(spark, run) for run in runs]
    grow(spark, [growth for growth, _ in started])
    return [finish(growth.trees) for growth, finish in started]


def _start(spark: SparkSession, run: TreeRun):
    from tabreg.functions.metrics import check_metrics
    from tabreg.plans.crossval import CVResult

    names, k, state = check_metrics(run.metrics), run.k, run.state
    created = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    prm = resolve_params(run.kind, run.params)
    fold = hash_fold(run.id_col, k, run.seed)
    table = boosting_table(state, run.rows, run.label, run.id_col, fold, [prm])
    per = {r["_fold"]: (r["n"], r["s"]) for r in table.groupBy("_fold").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s")).collect()}
    check_folds({f: v[0] for f, v in per.items()}, k)
    n_all, s_all = sum(v[0] for v in per.values()), sum(v[1] for v in per.values())
    base = {0: s_all / n_all}
    for f in range(1, k + 1):
        base[f] = (s_all - per[f][1]) / (n_all - per[f][0])
    models = list(range(1, k + 1)) + [0]
    layout = layout_of(state, numeric_bins(table, len(state.numeric)))

    def finish(trees: dict) -> CVResult:
        fitted = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        ens = {
            m: BoostedTrees(run.kind, dict(run.params or {}), base[m], float(prm["learning_rate"]), trees[m], state.feature_names,
                            int(n_all - (per[m][0] if m else 0)), created, fitted)
            for m in models
        }
        scored = _score_out_of_fold(state, run.rows, run.label, run.id_col, fold, ens, k)
        return CVResult({f: ens[f] for f in range(1, k + 1)}, ens[0], scored, k, names)

    return Growth(spark, table, layout, models, base, prm), finish


def _score_out_of_fold(state, rows, label, id_col, fold, ens, k):
    layout = layout_of(state, None)
    frame = rows.select(F.col(f"`{id_col}`").alias("id"), fold.cast("int").alias("fold"), F.col(f"`{label}`").cast("double").alias("label"), *compact_columns(state, rows))
    p, q = layout.n_numeric, len(layout.offsets)

    def fn(batches):
        import pyarrow as pa

        for b in batches:
            col = lambda i: b.column(i).to_numpy(zero_copy_only=False)
            fold_v = col(1)
            num = np.column_stack([col(3 + i).astype(float) for i in range(p)]) if p else np.zeros((b.num_rows, 0))
            cat = np.column_stack([col(3 + p + j) for j in range(q)]).astype(np.int64) if q else np.zeros((b.num_rows, 0), dtype=np.int64)
            pred = np.zeros(b.num_rows)
            for f in range(1, k + 1):
                sel = fold_v == f
                if sel.any():
                    pred[sel] = ens[f].predict_rows(Rows(layout, num[sel], cat[sel]))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2), pa.array(pred)], names=["id", "fold", "label", "prediction"])

    idtype = rows.schema[id_col].dataType.simpleString()
    return frame.mapInArrow(fn, f"id {idtype}, fold int, label double, prediction double")
