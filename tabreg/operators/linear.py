"""Least squares, ridge and lasso from distributed moments.

One aggregate (optionally grouped, e.g. by fold) sums n, z and z z' over
z = [x - shift, y - y_shift]. Every model is then solved on the driver from
the centred moments, a (d+1)^2 matrix whose size does not depend on the
number of rows:

- 'lr'    minimises sum (y - b - x.w)^2; among all minimisers it returns the w
          of least norm. Null directions, such as those that one-hot blocks
          always add, are told by correlations and projected out.
- 'ridge' minimises sum (y - b - x.w)^2 + alpha |w|^2, b unpenalised.
- 'lasso' minimises sum (y - b - x.w)^2 / (2n) + alpha |w|_1 by cyclic
          coordinate descent on the moments, to a tight tolerance.

Cross-validation reuses one grouped pass: a fold's training moments are the
total minus that fold's own.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINEAR_KINDS = ("lr", "ridge", "lasso")
LINEAR_PARAMS = ("fit_intercept", "alpha", "max_iter", "tol")


@dataclass
class Moments:
    n: float
    s: np.ndarray  # sums of z, length d + 1
    S: np.ndarray  # sums of z z', (d + 1) x (d + 1)
    shift: np.ndarray  # shifts of x and y, length d + 1

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.s - other.s, self.S - other.S, self.shift)

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.s + other.s, self.S + other.S, self.shift)


def indexed_frame(state, df: DataFrame, label: Column, group: Column | None = None, keep: Sequence[Column] = ()) -> DataFrame:
    """_g (group or 0), _y, the prepared numerics _x* and category positions _k*."""
    return df.select(
        *keep,
        (group.cast("int") if group is not None else F.lit(0)).alias("_g"),
        label.cast("double").alias("_y"),
        *state.indexed_columns(df),
    )


def moment_table(state, frame: DataFrame, y_shift: float = 0.0) -> DataFrame:
    """Moments of [prepared features, label] by _g over an `indexed_frame`, as
    rows (_g, i, j, v) with i <= j; index -1 is the constant 1, 0..d-1 the
    features and d the label.

    Each task adds up its rows' cross-products with NumPy: one matrix product
    per group for the dense block (constant, numerics, label) and one
    `bincount` each for the numeric-by-indicator and indicator-by-indicator
    blocks, whose cost per row is fixed however wide the vocabularies are.
    A task emits one row per non-zero sum and a grouped sum over (_g, i, j)
    combines the tasks; nothing row-sized leaves a task.
    """
    d = state.n_features
    shifts = np.array(state.shifts()[: len(state.numeric)], dtype=float)
    p = len(state.numeric)
    offsets = np.array(state.category_offsets(), dtype=np.int64)
    q = len(offsets)
    dense_pos = np.array([-1] + list(range(p)) + [d], dtype=np.int64)
    n_dense = len(dense_pos)
    width = d + 2  # output index + 1 in 0..d+1
    names = frame.columns
    gi, yi = names.index("_g"), names.index("_y")
    xi = [names.index(f"_x{i}") for i in range(p)]
    ki = [names.index(f"_k{j}") for j in range(q)]

    def partial_sums(batches):
        import pyarrow as pa

        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            col = lambda i: batch.column(i).to_numpy(zero_copy_only=False)
            g_all = col(gi).astype(np.int64)
            U = np.empty((batch.num_rows, n_dense))
            U[:, 0] = 1.0
            for a, i in enumerate(xi):
                U[:, 1 + a] = col(i).astype(float) - shifts[a]
            U[:, -1] = col(yi).astype(float) - y_shift
            if q:
                K = np.column_stack([col(i) for i in ki]).astype(np.int64)
                live = K >= 0
                T = np.where(live, K + offsets[None, :] + 1, 0)  # output index + 1, 0 when unseen
            groups, g_idx = np.unique(g_all, return_inverse=True)
            G = len(groups)
            S = np.zeros((G, width, width))
            for gk in range(G):
                sel = g_idx == gk
                Ug = U[sel]
                S[gk][np.ix_(dense_pos + 1, dense_pos + 1)] += Ug.T @ Ug
            if q:
                base = g_idx[:, None] * width
                keys = (base + T)[live]
                for a in range(n_dense):
                    w = np.broadcast_to(U[:, a : a + 1], T.shape)[live]
                    col_sums = np.bincount(keys, weights=w, minlength=G * width).reshape(G, width)
                    S[:, dense_pos[a] + 1, :] += col_sums
                    S[:, :, dense_pos[a] + 1] += col_sums
                pair_keys = []
                for x in range(q):
                    for y in range(q):
                        both = live[:, x] & live[:, y]
                        pair_keys.append((g_idx[both] * width + T[both, x]) * width + T[both, y])
                S += np.bincount(np.concatenate(pair_keys), minlength=G * width * width).reshape(G, width, width)
            for gk, g in enumerate(groups):
                acc[int(g)] = acc.get(int(g), 0) + S[gk]
        gs, iis, jjs, vs = [], [], [], []
        iu, ju = np.triu_indices(width)
        for g, M in acc.items():
            vals = M[iu, ju]
            nz = vals != 0.0
            gs.append(np.full(int(nz.sum()), g, dtype=np.int32))
            iis.append((iu[nz] - 1).astype(np.int32))
            jjs.append((ju[nz] - 1).astype(np.int32))
            vs.append(vals[nz])
        if gs:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(gs)), pa.array(np.concatenate(iis)), pa.array(np.concatenate(jjs)), pa.array(np.concatenate(vs))],
                names=["_g", "i", "j", "v"],
            )

    partial = frame.mapInArrow(partial_sums, "_g int, i int, j int, v double")
    return partial.groupBy("_g", "i", "j").agg(F.sum("v").alias("v"))


def moment_sums(
    state,
    df: DataFrame,
    label: Column,
    y_shift: float = 0.0,
    group: Column | None = None,
) -> dict:
    """Collected moments ({group key: Moments}; key None when ungrouped)."""
    d = state.n_features
    prepared = "_g" in df.columns and "_y" in df.columns
    frame = df if prepared else indexed_frame(state, df, label, group)
    grouped = prepared or group is not None
    sums = moment_table(state, frame, y_shift)
    shift = np.array(list(state.shifts()) + [y_shift], dtype=float)
    acc: dict = {}
    for r in sums.collect():
        g = r["_g"]
        if g not in acc:
            acc[g] = [0.0, np.zeros(d + 1), np.zeros((d + 1, d + 1))]
        i, j, v = r["i"], r["j"], r["v"] or 0.0
        if i == -1 and j == -1:
            acc[g][0] += v
        elif i == -1:
            acc[g][1][j] += v
        else:
            acc[g][2][i, j] += v
            if i != j:
                acc[g][2][j, i] += v
    out = {}
    for g, (n, s_, S_) in acc.items():
        out[g if grouped else None] = Moments(float(n), s_, S_, shift)
    return out


def _least_norm(C: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The solution of C w = c of least norm, for a covariance matrix C without zero columns.

    Which directions are null is decided on correlations, so a category keeps
    its coefficient however rare it is. One-hot blocks always add some: each
    block's indicators sum to one.
    """
    scale = 1.0 / np.sqrt(np.diag(C))
    values, vectors = np.linalg.eigh(C * np.outer(scale, scale))
    real = values > 1e-12 * values[-1]
    w = scale * (vectors[:, real] @ ((vectors[:, real].T @ (scale * c)) / values[real]))
    if real.all():
        return w
    null = scale[:, None] * vectors[:, ~real]
    basis, _ = np.linalg.qr(null / np.linalg.norm(null, axis=0))
    return w - basis @ (basis.T @ w)


def solve(
    m: Moments,
    kind: str = "lr",
    params: dict | None = None,
) -> tuple[float, np.ndarray]:
    """Intercept and coefficients in the original (unshifted) coordinates."""
    params = dict(params or {})
    d = len(m.s) - 1
    if m.n <= 0:
        raise ValueError("cannot fit a model on no rows")
    mean = m.s / m.n
    C = m.S / m.n - np.outer(mean, mean)
    Cxx, Cxy = C[:d, :d], C[:d, d]
    fit_intercept = bool(params.get("fit_intercept", True))
    if not fit_intercept:
        # Uncentred problem in the original coordinates.
        raw = m.S / m.n + np.outer(m.shift, mean) + np.outer(mean, m.shift) + np.outer(m.shift, m.shift)
        Cxx, Cxy = raw[:d, :d], raw[:d, d]
    if kind == "lr":
        # Constant columns, such as a category absent from these rows, count for nothing.
        # Their variance is zero up to rounding.
        live = np.where(np.diag(Cxx) > 1e-14 * np.diag(m.S)[:d] / m.n)[0]
        w = np.zeros(d)
        if len(live):
            w[live] = _least_norm(Cxx[np.ix_(live, live)], Cxy[live])
    elif kind == "ridge":
        alpha = float(params.get("alpha", 1.0))
        w = np.linalg.solve(m.n * Cxx + alpha * np.eye(d), m.n * Cxy)
    elif kind == "lasso":
        alpha = float(params.get("alpha", 1.0))
        w = _lasso_cd(Cxx, Cxy, alpha, int(params.get("max_iter", 100000)), float(params.get("tol", 0.0)))
    else:
        raise ValueError(f"unknown linear model {kind!r}")
    if not fit_intercept:
        return 0.0, w
    b = (mean[d] + m.shift[d]) - float(np.dot(w, mean[:d] + m.shift[:d]))
    return float(b), w


def _lasso_cd(Cxx: np.ndarray, Cxy: np.ndarray, alpha: float, max_iter: int, tol: float) -> np.ndarray:
    """Coordinate descent on 0.5 w'Cxx w - w'Cxy + alpha |w|_1."""
    d = len(Cxy)
    w = np.zeros(d)
    diag = np.diag(Cxx).copy()
    grad = Cxy.copy()  # Cxy - Cxx w, kept up to date
    stop = max(tol, 1e-15)
    for _ in range(max(max_iter, 1000) * 10):
        biggest = 0.0
        for j in range(d):
            if diag[j] <= 0.0:
                continue
            rho = grad[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            delta = new - w[j]
            if delta != 0.0:
                grad -= Cxx[:, j] * delta
                w[j] = new
                biggest = max(biggest, abs(delta))
        if biggest <= stop * max(1.0, float(np.max(np.abs(w)))):
            break
    return w


def fold_sse(m: Moments, b: float, w: np.ndarray) -> float:
    """Sum of squared errors of (b, w) over the rows the moments came from.

    With z the shifted [x, y], the residual is v.z + c for v = [-w, 1] and
    c = y_shift - b - w.x_shift, so the sum is v'Sv + 2c v's + n c^2."""
    d = len(w)
    v = np.concatenate([-np.asarray(w, dtype=float), [1.0]])
    c = m.shift[d] - b - float(np.dot(w, m.shift[:d]))
    return float(v @ m.S @ v + 2.0 * c * (v @ m.s) + m.n * c * c)


def lasso_objective(m: Moments, b: float, w: np.ndarray, alpha: float) -> float:
    """(1/2n) sum (y - b - x.w)^2 + alpha |w|_1, from the moments."""
    d = len(w)
    beta = np.concatenate([[b], w])
    # sum over rows of (y - [1, x].beta)^2 in original coordinates
    mean_raw = m.s / m.n + m.shift
    raw = m.S / m.n + np.outer(m.shift, m.s / m.n) + np.outer(m.s / m.n, m.shift) + np.outer(m.shift, m.shift)
    zz = np.empty((d + 2, d + 2))
    zz[0, 0] = 1.0
    zz[0, 1:] = zz[1:, 0] = mean_raw
    zz[1:, 1:] = raw
    v = np.concatenate([beta, [-1.0]])
    sse_over_n = float(v @ zz @ v)
    return 0.5 * sse_over_n + alpha * float(np.sum(np.abs(w)))


def indexed_prediction(models: dict, state, fold: Column) -> Column:
    """Each row's prediction by the model of its fold, over an `indexed_frame`.

    Coefficients sit in literal arrays indexed by fold (and by category
    position for indicators), so a row costs a few array reads, whatever the
    number of folds or categories."""
    keys = sorted(models)
    k = len(keys)
    pos = F.coalesce(
        F.element_at(F.create_map(*[x for i, f in enumerate(keys) for x in (F.lit(f), F.lit(i))]), fold), F.lit(0)
    ) if keys != list(range(1, k + 1)) else fold - 1
    def arr(vals):
        return F.array(*[F.lit(float(v)) for v in vals])
    acc = F.element_at(arr([models[f].intercept for f in keys]), pos + 1)
    p = len(state.numeric)
    for i in range(p):
        acc = acc + F.col(f"_x{i}") * F.element_at(arr([models[f].coef[i] for f in keys]), pos + 1)
    for j, (s, off) in enumerate(zip(state.categorical, state.category_offsets())):
        v = len(s.vocabulary)
        table = [models[f].coef[off + t] for f in keys for t in range(v)]
        kcol = F.col(f"_k{j}")
        acc = acc + F.when(kcol >= 0, F.element_at(arr(table), pos * v + kcol + 1)).otherwise(F.lit(0.0))
    return acc


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


@dataclass
class LinearModel:
    """A fitted linear regressor over prepared features."""

    model_type: str
    params: dict
    intercept: float
    coef: list[float]
    feature_names: list[str]
    n_samples: int
    created_at: _dt.datetime = field(default_factory=_now)
    fitted_at: _dt.datetime | None = None

    @property
    def n_features(self) -> int:
        return len(self.coef)

    def predict_columns(self, features: Sequence[Column]) -> Column:
        """b + x.w over prepared feature columns."""
        if len(features) != len(self.coef):
            raise ValueError(f"model expects {len(self.coef)} features, got {len(features)}")
        acc = F.lit(float(self.intercept))
        for f, w in zip(features, self.coef):
            if w != 0.0:
                acc = acc + f * F.lit(float(w))
        return acc

    def raw_prediction(self, state, df: DataFrame) -> Column:
        """b + x.w straight from raw columns prepared by `state`: numeric terms,
        then one CASE per categorical column mapping its value to a coefficient."""
        if state.n_features != len(self.coef):
            raise ValueError(f"model expects {len(self.coef)} features, the preparation gives {state.n_features}")
        from tabreg.operators.preprocess import lookup

        state.check_columns(df)
        acc = F.lit(float(self.intercept))
        for i, s in enumerate(state.numeric):
            if self.coef[i] != 0.0:
                acc = acc + state.numeric_expr(df, s) * F.lit(float(self.coef[i]))
        for s, off in zip(state.categorical, state.category_offsets()):
            table = {v: float(self.coef[off + j]) for j, v in enumerate(s.vocabulary) if self.coef[off + j] != 0.0}
            if table:
                acc = acc + lookup(state.category_expr(s), table, 0.0)
        return acc

    def predict_array(self, features: Column) -> Column:
        return self.predict_columns([features[i] for i in range(len(self.coef))])

    def importance(self) -> list[float]:
        return [abs(w) for w in self.coef]

    def coefficient_rows(self) -> list[tuple]:
        rows = [(-1, "intercept", float(self.intercept))]
        rows += [(i, n, float(w)) for i, (n, w) in enumerate(zip(self.feature_names, self.coef))]
        return rows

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
        spark.createDataFrame(self.coefficient_rows(), "position int, name string, value double").coalesce(1).write.parquet(
            f"{path}/coefficients"
        )
        save_metadata(spark, self.metadata(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, meta: dict | None = None) -> "LinearModel":
        meta = meta or load_metadata(spark, path)
        rows = sorted(spark.read.parquet(f"{path}/coefficients").collect(), key=lambda r: r["position"])
        b = [r["value"] for r in rows if r["position"] == -1][0]
        feats = [r for r in rows if r["position"] >= 0]
        return cls(
            meta["model_type"],
            json.loads(meta["model_params"]),
            b,
            [r["value"] for r in feats],
            [r["name"] for r in feats],
            meta["n_samples"],
            meta["created_at"],
            meta["fitted_at"],
        )


METADATA_SCHEMA = "model_type string, model_params string, n_features int, n_samples bigint, created_at timestamp, fitted_at timestamp"


def save_metadata(spark: SparkSession, meta: dict, path: str) -> None:
    row = (meta["model_type"], meta["model_params"], meta["n_features"], meta["n_samples"], meta["created_at"], meta["fitted_at"])
    spark.createDataFrame([row], METADATA_SCHEMA).coalesce(1).write.parquet(f"{path}/metadata")


def load_metadata(spark: SparkSession, path: str) -> dict:
    return spark.read.parquet(f"{path}/metadata").collect()[0].asDict()


def fit_linear(
    state,
    df: DataFrame,
    label: str,
    kind: str = "lr",
    params: dict | None = None,
    y_shift: float | None = None,
) -> LinearModel:
    """Fit a linear model on `df` prepared with `state` (label must be present)."""
    created = _now()
    y = F.col(f"`{label}`").cast("double")
    m = moment_sums(state, df, y, y_shift or 0.0)[None]
    b, w = solve(m, kind, params)
    return LinearModel(kind, dict(params or {}), b, [float(v) for v in w], state.feature_names, int(m.n), created, _now())
