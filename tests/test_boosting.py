import itertools

import numpy as np
import pytest

from tabreg.operators import boosting
from tabreg.operators.boosting import Growth, Node, Split, fit_boosted
from tabreg.operators.preprocess import FeaturePreprocessor


def _stump_frame(spark):
    return spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 1.0, 10.0), (4, 1.0, 10.0)], "id long, x double, y double")


def _predict(spark, kind, params, df, num, cat=()):
    st = FeaturePreprocessor(list(num), list(cat), scale_numerical=False).fit(df)
    m = fit_boosted(spark, st, df, "y", "id", kind, params)
    return m, {r["id"]: r["prediction"] for r in m.predict_frame(st, df, ["id"]).collect()}


def test_first_round_is_shrunken_step(spark):
    _, p = _predict(spark, "gbdt", {"n_estimators": 1}, _stump_frame(spark), ["x"])
    assert [p[i] for i in (1, 2, 3, 4)] == pytest.approx([4.5, 4.5, 5.5, 5.5])


def test_leaf_penalty(spark):
    _, p = _predict(spark, "xgboost", {"n_estimators": 1, "reg_lambda": 1.0}, _stump_frame(spark), ["x"])
    assert [p[i] for i in (1, 2, 3, 4)] == pytest.approx([4.0, 4.0, 6.0, 6.0])


def _brute_tree(X, r, depth):
    """Exhaustive best split per node on exact thresholds, ties to lower feature then threshold."""
    def build(idx, d):
        res = r[idx]
        if d == depth or len(idx) < 2 or np.allclose(res, res[0]):
            return ("leaf", res.mean())
        best = None
        for f in range(X.shape[1]):
            vals = np.unique(X[idx, f])
            for a, b in zip(vals[:-1], vals[1:]):
                t = (a + b) / 2
                L, R = idx[X[idx, f] <= t], idx[X[idx, f] > t]
                gain = r[L].sum() ** 2 / len(L) + r[R].sum() ** 2 / len(R) - res.sum() ** 2 / len(idx)
                if best is None or gain > best[0] + 1e-12:
                    best = (gain, f, t, L, R)
        if best is None or best[0] <= 0:
            return ("leaf", res.mean())
        return ("split", best[1], best[2], build(best[3], d + 1), build(best[4], d + 1))
    return build(np.arange(len(r)), 0)


def _apply(tree, x):
    while tree[0] == "split":
        tree = tree[3] if x[tree[1]] <= tree[2] else tree[4]
    return tree[1]


def test_matches_brute_force_boosting(spark):
    rng = np.random.default_rng(5)
    n = 60
    a = rng.integers(0, 6, size=n).astype(float)
    b = np.round(rng.uniform(0, 3, size=n), 1)
    c = rng.choice(["p", "q", "r"], size=n)
    y = 2 * a - b * b + np.where(c == "q", 3.0, 0.0) + rng.normal(scale=0.1, size=n)
    df = spark.createDataFrame([(i, float(a[i]), float(b[i]), str(c[i]), float(y[i])) for i in range(n)], "id long, a double, b double, c string, y double")
    m, got = _predict(spark, "gbdt", {"n_estimators": 5, "max_depth": 2}, df, ["a", "b"], ["c"])
    X = np.column_stack([a, b] + [(c == v).astype(float) for v in ("p", "q", "r")])
    F = np.full(n, y.mean())
    for _ in range(5):
        t = _brute_tree(X, y - F, 2)
        F = F + 0.1 * np.array([_apply(t, X[i]) for i in range(n)])
    assert np.allclose([got[i] for i in range(n)], F, atol=1e-9)
    imp = m.importance()
    assert sum(imp) == pytest.approx(1.0)


def test_equal_rows_get_equal_predictions(spark):
    rows = [(i, float(i % 3), float((i % 3) * 2)) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    _, p = _predict(spark, "lightgbm", {"n_estimators": 3, "min_child_samples": 2}, df, ["x"])
    for (i, j) in itertools.combinations(range(30), 2):
        if i % 3 == j % 3:
            assert p[i] == p[j]


def _best_leaf_split(X, r, idx, least):
    best = None
    for f in range(X.shape[1]):
        vals = np.unique(X[idx, f])
        for a, b in zip(vals[:-1], vals[1:]):
            left = X[idx, f] <= (a + b) / 2
            L, R = idx[left], idx[~left]
            if min(len(L), len(R)) < least:
                continue
            gain = r[L].sum() ** 2 / len(L) + r[R].sum() ** 2 / len(R) - r[idx].sum() ** 2 / len(idx)
            if gain > 1e-9 and (best is None or gain > best[0] + 1e-12):
                best = (gain, L, R)
    return best


def test_leafwise_trees_split_one_best_leaf_at_a_time(spark):
    rng = np.random.default_rng(8)
    X = np.column_stack([rng.integers(0, 40, 150), rng.integers(0, 25, 150)]).astype(float)
    y = np.exp(X[:, 0] / 8) + X[:, 1] + rng.normal(size=150)
    df = spark.createDataFrame([(i, *map(float, X[i]), float(y[i])) for i in range(150)], "id long, a double, b double, y double")
    _, got = _predict(spark, "lightgbm", {"n_estimators": 2, "num_leaves": 7, "min_child_samples": 5}, df, ["a", "b"])
    total = np.full(150, y.mean())
    for _ in range(2):
        r, leaves = y - total, [np.arange(150)]
        while len(leaves) < 7:
            splits = [(s[0], i, s) for i, s in enumerate(_best_leaf_split(X, r, leaf, 5) for leaf in leaves) if s]
            if not splits:
                break
            _, i, (_, left, right) = max(splits, key=lambda s: s[0])
            leaves[i : i + 1] = [left, right]
        for leaf in leaves:
            total[leaf] += 0.1 * r[leaf].mean()
    assert np.allclose([got[i] for i in range(150)], total, atol=1e-9)


def test_one_of_two_siblings_is_measured(spark, monkeypatch):
    sizes, accept = [], Growth.accept

    def spy(self, g, n, *rest):
        sizes.append(g.size)
        accept(self, g, n, *rest)

    monkeypatch.setattr(Growth, "accept", spy)
    df = spark.createDataFrame([(i, float(i), float(i * i)) for i in range(16)], "id long, x double, y double")
    m, _ = _predict(spark, "gbdt", {"n_estimators": 1, "max_depth": 3}, df, ["x"])
    assert sum(f >= 0 for f in m.trees[0].feature) == 7
    assert sizes == [16, 16, 32]  # 16 bins of one, one and two nodes


def test_rows_stop_above_nodes_that_a_pass_does_not_ask_about():
    split = lambda cut: Split(1.0, 0, cut, 0, 0.0, (0.0, 1), (0.0, 1))
    nodes = [Node((0.0, 8), 0, split=split(3), children=(1, 2))]
    nodes += [Node((0.0, 4), 1, split=split(cut), children=pair, parent=0) for cut, pair in ((1, (3, 4)), (5, (5, 6)))]
    nodes += [Node((0.0, 2), 2, parent=i) for i in (1, 1, 2, 2)]
    bins = np.arange(8)[None, :]
    assert list(boosting._node_of(boosting._routes(nodes, 1), bins, 8)) == [3, 3, 4, 4, 5, 5, 6, 6]
    some = boosting._routes(nodes, 1, through=boosting._ancestors(nodes, [5, 6]))
    assert list(boosting._node_of(some, bins, 8)) == [1, 1, 1, 1, 5, 5, 6, 6]


def test_small_tables_take_few_tasks_and_old_residuals_are_removed_once(spark, monkeypatch):
    tasks, removed, accept, remove = set(), [], Growth.accept, boosting.remove_own_folder

    def spy(self, *sums):
        tasks.add(self.blocks.getNumPartitions())
        accept(self, *sums)

    monkeypatch.setattr(Growth, "accept", spy)
    monkeypatch.setattr(boosting, "remove_own_folder", lambda spark, path: (removed.append(path), remove(spark, path)))
    df = spark.range(30_000).selectExpr("id", "double(id % 7) x", "double(id % 7 * (id % 7)) y")
    m, _ = _predict(spark, "gbdt", {"n_estimators": 22, "max_depth": 2}, df, ["x"])
    assert len(m.trees) == 22 and tasks == {1}
    assert len(removed) == len(set(removed)) == 3  # the first table and two checkpoints


def test_categories_counted_together_keep_their_own_sums_and_splits():
    rng, sizes = np.random.default_rng(3), [9, 4, 3, 500, 2]
    bins, r = [rng.integers(0, size, 400) for size in sizes], rng.normal(size=400)
    stored = boosting.stored_columns(sizes, 1)
    assert [s.columns for s in stored] == [[0], [1, 2], [3, 4]]
    joined = [s.joined(bins) for s in stored]
    for s, column in zip(stored, joined):
        for c, sums in s.apart(np.bincount(column, r, s.size)):
            assert np.allclose(sums[0], np.bincount(bins[c], r, sizes[c]))
    for c in range(1, 5):
        nodes = [Node((0.0, 400), 0, split=Split(1.0, c, 1, c, 0.5, (0.0, 1), (0.0, 1)), children=(1, 2)), *[Node((0.0, 1), 1, parent=0) for _ in range(2)]]
        assert list(boosting._node_of(boosting._routes(nodes, 1, stored=stored), joined, 400)) == list(np.where(bins[c] != 1, 1, 2))
