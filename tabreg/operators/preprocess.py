"""Fitted feature preparation: impute, standardise and one-hot encode.

`FeaturePreprocessor` holds the settings; `fit(df)` runs a fixed number of
Spark aggregates over the training rows and returns a `PreparedState`, the
fitted state as plain Python values: per numeric column its fill, centre and
scale, per categorical column its fill and sorted vocabulary. That state is
small (bounded by the number of columns and the category cap), and applying
it is a single `select` of literal-driven expressions, so scoring never
shuffles.

Rules:
- missing is null, or NaN in floating columns;
- numeric fills: exact median (default), mean, most frequent value (ties to
  the smallest) or 0 ('constant'); categorical fills are always the most
  frequent value, ties to the smallest by code point;
- centre and scale are the mean and population std of the *filled*
  training column, a std of 0 becomes 1;
- one indicator per distinct training value, sorted by code point, none
  dropped; an unseen value gives all zeros.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.missing import present_double
from tabreg.operators import quantiles as Q

STRATEGIES = ("median", "mean", "most_frequent", "constant")
MAX_CATEGORIES = 1000


def literal_map(table: dict) -> Column:
    """A literal map column; one constant in generated code however many keys."""
    items = []
    for k, v in table.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup(value: Column, table: dict, default) -> Column:
    """table[value], or `default` when the value is not a key (or is null)."""
    if not table:
        return F.lit(default)
    found = F.element_at(literal_map(table), value)
    return found if default is None else F.coalesce(found, F.lit(default))


def detect_roles(schema: T.StructType, columns: Sequence[str]) -> list[tuple[str, str]]:
    """(column, role) for each column: 'numeric', 'categorical' or 'dropped'."""
    out = []
    for c in columns:
        dt = schema[c].dataType
        if isinstance(dt, T.NumericType):
            out.append((c, "numeric"))
        elif isinstance(dt, T.StringType):
            out.append((c, "categorical"))
        else:
            out.append((c, "dropped"))
    return out


@dataclass
class NumericState:
    name: str
    fill: float
    center: float
    scale: float


@dataclass
class CategoricalState:
    name: str
    fill: str
    vocabulary: list[str]


@dataclass
class PreparedState:
    """Fitted preparation. Applying it is one projection."""

    numeric: list[NumericState]
    categorical: list[CategoricalState]
    scale_numerical: bool = True
    impute_strategy: str = "median"
    n_samples: int = 0
    settings: dict = field(default_factory=dict)

    # ---- feature layout -------------------------------------------------
    def feature_table(self) -> list[dict]:
        """One dict per prepared feature: position, name, source, category, kind."""
        rows = []
        for s in self.numeric:
            rows.append(dict(position=len(rows), name=s.name, source=s.name, category=None, kind="numeric"))
        for s in self.categorical:
            for v in s.vocabulary:
                rows.append(dict(position=len(rows), name=f"{s.name}_{v}", source=s.name, category=v, kind="indicator"))
        return rows

    @property
    def feature_names(self) -> list[str]:
        return [r["name"] for r in self.feature_table()]

    @property
    def n_features(self) -> int:
        return len(self.numeric) + sum(len(s.vocabulary) for s in self.categorical)

    def shifts(self) -> list[float]:
        """Approximate training mean of each prepared feature, for stable moment sums."""
        out = []
        for s in self.numeric:
            out.append(0.0 if self.scale_numerical else s.center)
        for s in self.categorical:
            out.extend([0.0] * len(s.vocabulary))
        return out

    # ---- expressions ----------------------------------------------------
    def numeric_expr(self, df: DataFrame, s: NumericState, scaled: bool | None = None) -> Column:
        filled = F.coalesce(present_double(df, s.name), F.lit(float(s.fill)))
        if self.scale_numerical if scaled is None else scaled:
            return (filled - F.lit(float(s.center))) / F.lit(float(s.scale))
        return filled

    def category_expr(self, s: CategoricalState) -> Column:
        return F.coalesce(F.col(f"`{s.name}`").cast("string"), F.lit(s.fill))

    def category_offsets(self) -> list[int]:
        """Position of the first indicator of each categorical column."""
        out, pos = [], len(self.numeric)
        for s in self.categorical:
            out.append(pos)
            pos += len(s.vocabulary)
        return out

    def index_expr(self, s: CategoricalState, offset: int) -> Column:
        """Layout position of the row's indicator for column `s`; null when unseen."""
        return lookup(self.category_expr(s), {v: offset + j for j, v in enumerate(s.vocabulary)}, None)

    def indexed_columns(self, df: DataFrame) -> list[Column]:
        """Compact prepared row: numeric values `_x<i>`, then each categorical
        column's vocabulary position `_k<j>` (-1 when unseen)."""
        self.check_columns(df)
        cols = [self.numeric_expr(df, s).alias(f"_x{i}") for i, s in enumerate(self.numeric)]
        for j, s in enumerate(self.categorical):
            cols.append(F.coalesce(self.index_expr(s, 0), F.lit(-1)).cast("int").alias(f"_k{j}"))
        return cols

    def feature_exprs(self, df: DataFrame) -> list[Column]:
        """Prepared features in layout order, as double columns."""
        self.check_columns(df)
        exprs = [self.numeric_expr(df, s) for s in self.numeric]
        for s in self.categorical:
            v = self.category_expr(s)
            exprs.extend(F.when(v == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)) for cat in s.vocabulary)
        return exprs

    def check_columns(self, df: DataFrame) -> None:
        need = [s.name for s in self.numeric] + [s.name for s in self.categorical]
        absent = [c for c in need if c not in df.columns]
        if absent:
            raise ValueError(f"input lacks prepared column(s) {absent}")

    def transform(self, df: DataFrame, keep: Sequence[str] = (), as_array: bool = True, prefix: str = "_f") -> DataFrame:
        """Prepared rows: the `keep` columns, then `features` (array) or `_f0.._fN` columns."""
        exprs = self.feature_exprs(df)
        kept = [F.col(f"`{c}`") for c in keep]
        if as_array:
            return df.select(*kept, F.array(*exprs).alias("features"))
        return df.select(*kept, *[e.alias(f"{prefix}{i}") for i, e in enumerate(exprs)])

    # ---- persistence ----------------------------------------------------
    def state_rows(self) -> list[tuple]:
        rows = []
        for s in self.numeric:
            rows.append((len(rows), s.name, "numeric", s.name, float(s.fill), None, float(s.center), float(s.scale), None))
        for s in self.categorical:
            for v in s.vocabulary:
                rows.append((len(rows), f"{s.name}_{v}", "indicator", s.name, None, s.fill, None, None, v))
        return rows

    STATE_SCHEMA = (
        "position int, name string, kind string, source string, fill double, "
        "fill_category string, center double, scale double, category string"
    )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as two Parquet tables under `path`: `state` and `settings`."""
        state = spark.createDataFrame(self.state_rows(), self.STATE_SCHEMA)
        state.coalesce(1).write.mode("errorifexists").parquet(f"{path}/state")
        settings = dict(
            self.settings,
            scale_numerical=self.scale_numerical,
            impute_strategy=self.impute_strategy,
            n_samples=self.n_samples,
            numeric=[s.name for s in self.numeric],
            categorical=[s.name for s in self.categorical],
        )
        spark.createDataFrame([(json.dumps(settings),)], "settings string").coalesce(1).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparedState":
        settings = json.loads(spark.read.parquet(f"{path}/settings").collect()[0]["settings"])
        rows = sorted(spark.read.parquet(f"{path}/state").collect(), key=lambda r: r["position"])
        numeric = [NumericState(r["name"], r["fill"], r["center"], r["scale"]) for r in rows if r["kind"] == "numeric"]
        cats: dict[str, CategoricalState] = {}
        for r in rows:
            if r["kind"] == "indicator":
                s = cats.setdefault(r["source"], CategoricalState(r["source"], r["fill_category"], []))
                s.vocabulary.append(r["category"])
        # A categorical column keeps its place even if it has a single category.
        categorical = [cats[c] for c in settings["categorical"] if c in cats]
        extra = {k: v for k, v in settings.items() if k not in ("scale_numerical", "impute_strategy", "n_samples", "numeric", "categorical")}
        return cls(numeric, categorical, settings["scale_numerical"], settings["impute_strategy"], settings["n_samples"], extra)


class FeaturePreprocessor:
    """Settings of the feature preparation; `fit` returns a `PreparedState`."""

    def __init__(
        self,
        numerical_features: Sequence[str] | None = None,
        categorical_features: Sequence[str] | None = None,
        scale_numerical: bool = True,
        impute_strategy: str = "median",
        approximate_median: bool = False,
        max_categories: int = MAX_CATEGORIES,
        accuracy: int = 1000,
    ):
        if impute_strategy not in STRATEGIES:
            raise ValueError(f"unknown impute strategy {impute_strategy!r}; supported: {list(STRATEGIES)}")
        self.numerical_features = list(numerical_features) if numerical_features else None
        self.categorical_features = list(categorical_features) if categorical_features else None
        self.scale_numerical = scale_numerical
        self.impute_strategy = impute_strategy
        self.approximate_median = approximate_median
        self.max_categories = max_categories
        self.accuracy = accuracy

    def roles(self, df: DataFrame, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
        """Numeric and categorical columns: the given lists, else detected by type."""
        if self.numerical_features is None and self.categorical_features is None:
            cols = [c for c in df.columns if c not in set(exclude)]
            detected = detect_roles(df.schema, cols)
            return [c for c, r in detected if r == "numeric"], [c for c, r in detected if r == "categorical"]
        num = list(self.numerical_features or [])
        cat = list(self.categorical_features or [])
        absent = [c for c in num + cat if c not in df.columns]
        if absent:
            raise ValueError(f"feature column(s) {absent} are not in the input")
        return num, cat

    def fit(self, df: DataFrame, exclude: Sequence[str] = ()) -> PreparedState:
        """Two Spark jobs: one global aggregate, then one grouped count that
        serves both the median brackets and the category vocabularies."""
        num, cat = self.roles(df, exclude)
        frame = df.select(
            *[present_double(df, c).alias(c) for c in num],
            *[F.col(f"`{c}`").cast("string").alias(c) for c in cat],
        )
        exact_median = self.impute_strategy == "median" and not self.approximate_median
        first = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(num):
            x = F.col(f"`{c}`")
            first += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_mean{i}"), F.var_pop(x).alias(f"_var{i}"), F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}")]
            if self.impute_strategy == "median" and self.approximate_median:
                first.append(F.percentile_approx(x, 0.5, self.accuracy).alias(f"_amed{i}"))
        for i, c in enumerate(cat):
            first.append(F.count(F.col(f"`{c}`")).alias(f"_ccount{i}"))
        if exact_median and num:
            first += Q.bracket_aggs(num, [0.5], self.accuracy)
        stats = frame.agg(*first).collect()[0].asDict()
        n_rows = int(stats["_rows"])
        counts = {c: int(stats[f"_n{i}"]) for i, c in enumerate(num)}
        empty = [c for c in num if counts[c] == 0] + [c for i, c in enumerate(cat) if stats[f"_ccount{i}"] == 0]
        if empty:
            raise ValueError(f"feature column(s) {empty} have no present training value")

        # Second job: category counts and median bracket counts together.
        entries, brackets, key_of = [], {}, {}
        if exact_median and num:
            _, brackets = Q.brackets_from_row(stats, num, [0.5])
            key_of = {k: i for i, k in enumerate(brackets)}
            entries += Q.bracket_entries(brackets, key_of)
        base = len(key_of)
        for i, c in enumerate(cat):
            entries.append(
                F.struct(
                    F.lit(base + i).alias("k"),
                    F.when(F.col(f"`{c}`").isNotNull(), F.lit(1)).alias("kind"),
                    F.lit(None).cast("double").alias("v"),
                    F.col(f"`{c}`").alias("s"),
                )
            )
        rows, truncated = (Q.count_entries(frame, entries, Q.MAX_CANDIDATES + len(cat) * (self.max_categories + 1)) if entries else ([], False))

        fills: dict[str, float] = {}
        if self.impute_strategy == "median" and num:
            if self.approximate_median:
                fills = {c: float(stats[f"_amed{i}"]) for i, c in enumerate(num)}
            else:
                found, pending = Q.resolve(brackets, key_of, counts, [r for r in rows if r["k"] < base], truncated)
                found.update(Q.finish(frame, pending, counts, self.accuracy))
                fills = {c: float(found[(c, 0.5)]) for c in num}
        elif self.impute_strategy == "mean":
            fills = {c: float(stats[f"_mean{i}"]) for i, c in enumerate(num)}
        elif self.impute_strategy == "constant":
            fills = {c: 0.0 for c in num}
        elif num:
            fills = most_frequent_numeric(frame, num)

        numeric = []
        for i, c in enumerate(num):
            n_p, mean_p, var_p = counts[c], float(stats[f"_mean{i}"]), float(stats[f"_var{i}"])
            m = n_rows - n_p
            fill = fills[c]
            low, high = float(stats[f"_min{i}"]), float(stats[f"_max{i}"])
            if low == high and (m == 0 or self.impute_strategy != "constant" or fill == low):
                numeric.append(NumericState(c, fill if self.impute_strategy == "constant" else low, low, 1.0))  # a constant column scales to exactly 0
                continue
            mean = (n_p * mean_p + m * fill) / n_rows
            m2 = n_p * var_p + (n_p * m / n_rows) * (mean_p - fill) ** 2
            std = math.sqrt(max(m2 / n_rows, 0.0))
            numeric.append(NumericState(c, fill, mean, std if std > 0.0 else 1.0))

        categorical = []
        if cat:
            if truncated:
                check_cardinality(frame, cat, self.max_categories)
                categorical = category_states(frame, cat, self.max_categories)
            else:
                per: dict[int, list] = {i: [] for i in range(len(cat))}
                for r in rows:
                    if r["k"] >= base:
                        per[r["k"] - base].append((r["s"], int(r["cnt"])))
                categorical = [_category_state(c, per[i], self.max_categories) for i, c in enumerate(cat)]
        return PreparedState(
            numeric,
            categorical,
            self.scale_numerical,
            self.impute_strategy,
            n_rows,
            dict(approximate_median=self.approximate_median),
        )


def _category_state(name: str, vals: list[tuple[str, int]], cap: int) -> CategoricalState:
    if len(vals) > cap:
        raise ValueError(f"categorical column {name!r} has more than {cap} distinct values; refusing to encode it")
    vocab = sorted(v for v, _ in vals)
    fill = min(vals, key=lambda t: (-t[1], t[0]))[0]
    return CategoricalState(name, fill, vocab)


def most_frequent_numeric(frame: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Most frequent present value per column, ties to the smallest, in one job."""
    items = [F.struct(F.lit(i).alias("k"), F.col(f"`{c}`").alias("v")) for i, c in enumerate(columns)]
    counts = (
        frame.select(F.explode(F.array(*items)).alias("e"))
        .select("e.*")
        .filter(F.col("v").isNotNull())
        .groupBy("k", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    best = counts.groupBy("k").agg(F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("v").alias("v"))).alias("b"))
    rows = {r["k"]: float(r["b"]["v"]) for r in best.collect()}
    return {c: rows[i] for i, c in enumerate(columns)}


def most_frequent_categories(frame: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Most frequent present value per string column, ties to the smallest by code point; one row a column is collected."""
    best = category_counts(frame, columns).groupBy("column").agg(F.min(F.struct((-F.col("cnt")).alias("neg"), "value")).alias("b"))
    found = {r["column"]: r["b"]["value"] for r in best.collect()}
    absent = [c for c in columns if c not in found]
    if absent:
        raise ValueError(f"feature column(s) {absent} have no present training value")
    return found


def check_cardinality(frame: DataFrame, columns: Sequence[str], cap: int) -> None:
    """Raise, naming them, for string columns with more than `cap` distinct values.
    Distinct values are counted in Spark; only one number per column is collected."""
    counts = category_counts(frame, columns).groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()
    wide = sorted(r["column"] for r in counts if r["n"] > cap)
    if wide:
        raise ValueError(f"categorical column(s) {wide} have more than {cap} distinct values; refusing to build their indicator columns")


def category_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(k, column, value, cnt) for every present value of each string column."""
    items = [F.struct(F.lit(i).alias("k"), F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(columns)]
    return (
        frame.select(F.explode(F.array(*items)).alias("e"))
        .select("e.*")
        .filter(F.col("value").isNotNull())
        .groupBy("k", "column", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def category_states(frame: DataFrame, columns: Sequence[str], cap: int) -> list[CategoricalState]:
    """Vocabulary and most-frequent fill of each string column, collected once."""
    rows = category_counts(frame, columns).limit(len(columns) * (cap + 1) + 1).collect()
    per: dict[int, list[tuple[str, int]]] = {i: [] for i in range(len(columns))}
    for r in rows:
        per[r["k"]].append((r["value"], int(r["cnt"])))
    return [_category_state(c, per[i], cap) for i, c in enumerate(columns)]
