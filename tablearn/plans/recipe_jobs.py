"""Feature recipes over the clean survey table, feature ranking by mutual
information, and the survey tree sweep.

A recipe is a fit step and an apply step.  ``fit_*`` reduces rows to a small
table of fitted statistics - ``(step, feature, level, value)`` rows: counts
and target means per country, quantile edges, means and deviations, one-hot
levels and modes - which is written to the shared folder so scoring can reuse
it without refitting.  ``apply_*`` reads that table and turns any rows into
features with one projection; the country lookups become literal maps, since
a country domain stays small however many rows there are.  Features are stored
with one row per person.  Long outputs are ``(person_id, split, feature, value)``.

Counts, target means and modes come from training rows; quantile edges and
standardisation statistics come from all rows, as the recipes specify.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablearn.functions.frames import unpivot_columns
from tablearn.functions.keys import uniform, uniform_rank
from tablearn.functions.quantiles import quantile_map
from tablearn.operators import features as fe
from tablearn.operators import trees as tr
from tablearn.plans.tree_plans import sweep_errors
from tablearn.session import source_path
from tablearn.sources.ingest import income_clean_table
from tablearn.sources.store import resume

SEED = 0
NOMINALS = ["workclass", "marital_status", "occupation", "relationship", "race", "sex"]
COUNTRY = "native_country"
LABEL = "income_over_50k"
STATS_SCHEMA = "step string, feature string, level string, value double"
HOURS_EDGES = [0, 20, 40, 60, float("inf")]


class Stats:
    """Fitted statistics of a recipe, as rows ``(step, feature, level, value)``."""

    def __init__(self, rows: Sequence[tuple] = ()):
        self.rows = list(rows)

    def add(self, step: str, feature: str, level: str | None, value: float | None) -> None:
        self.rows.append((step, feature, level, None if value is None else float(value)))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, STATS_SCHEMA)

    @classmethod
    def load(cls, df: DataFrame) -> "Stats":
        return cls([tuple(r) for r in df.collect()])

    def values(self, step: str, feature: str) -> list[float]:
        return [v for s, f, _, v in sorted(self.rows, key=lambda r: (r[0], r[1], _num(r[2])))
                if s == step and f == feature]

    def lookup(self, step: str, feature: str) -> dict[str, float]:
        return {lv: v for s, f, lv, v in self.rows if s == step and f == feature}

    def levels(self, step: str) -> list[tuple[str, str]]:
        order = {c: i for i, c in enumerate(NOMINALS)}
        found = [(f, lv) for s, f, lv, _ in self.rows if s == step]
        return sorted(found, key=lambda t: (order.get(t[0], len(order)), t[0], t[1]))


def _num(level: str | None) -> float:
    try:
        return float(level)
    except (TypeError, ValueError):
        return 0.0


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def base_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean survey rows with ``capital_diff`` replacing gain and loss; the
    survey weight and the education text are not features."""
    clean = income_clean_table(spark, data_dir)
    return clean.select("person_id", "split", "age", "workclass", "education_num", "marital_status",
                        "occupation", "relationship", "race", "sex",
                        (F.col("capital_gain") - F.col("capital_loss")).alias("capital_diff"),
                        "hours_per_week", COUNTRY, LABEL)


# ---------------------------------------------------------------- fitted pieces

def _fit_country_counts(stats: Stats, rows: DataFrame) -> None:
    for r in fe.fit_counts(_train(rows), COUNTRY).collect():
        stats.add("country_count", COUNTRY, r[COUNTRY], r["_n"])


def _fit_country_means(stats: Stats, rows: DataFrame) -> None:
    means, overall = fe.fit_target_means(_train(rows), COUNTRY, LABEL)
    for r in means.collect():
        stats.add("country_mean", COUNTRY, r[COUNTRY], r["_m"])
    stats.add("country_overall", COUNTRY, None, overall)


def _fit_levels(stats: Stats, rows: DataFrame) -> None:
    for c, v in fe.fit_levels(rows, NOMINALS):
        stats.add("one_hot", c, v, None)


def _fit_edges(stats: Stats, rows: DataFrame, column: str, q: int, name: str, dedupe: bool) -> None:
    edges = quantile_map(rows, [column], [i / q for i in range(q + 1)])[column]
    if any(e is None for e in edges):
        raise ValueError(f"{column} has no values to bin")
    if dedupe:
        edges = sorted(set(edges))
    elif len(set(edges)) != len(edges):
        raise ValueError(f"quantile edges of {column} coincide for q={q}: {edges}")
    for i, e in enumerate(edges):
        stats.add("edges", name, str(i), e)


def _fit_moments(stats: Stats, rows: DataFrame, exprs: dict[str, Column]) -> None:
    aggs = []
    for name, e in exprs.items():
        aggs += [F.avg(e.cast("double")).alias(f"{name}__mean"), F.stddev_pop(e.cast("double")).alias(f"{name}__std")]
    row = rows.agg(*aggs).first()
    for name in exprs:
        stats.add("mean", name, None, row[f"{name}__mean"])
        stats.add("std", name, None, row[f"{name}__std"])


def _quantile_code(x: Column, edges: Sequence[float]) -> Column:
    """Right-closed equal-frequency code, lowest edge included; NULL stays NULL."""
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(fe.count_below(x, list(edges[1:-1]))).cast("int")


def _map_lookup(x: Column, table: dict[str, float], default: Column) -> Column:
    if not table:
        return default
    mapping = F.create_map(*[c for k, v in sorted(table.items()) for c in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(mapping, x), default)


def _standardised(stats: Stats, name: str, x: Column) -> Column:
    return fe.standardize_expr(x, stats.values("mean", name)[0], stats.values("std", name)[0])


def _country_count(stats: Stats) -> Column:
    counts = stats.lookup("country_count", COUNTRY)
    return F.when(F.col(COUNTRY).isNull(), F.lit(0.0)).otherwise(
        _map_lookup(F.col(COUNTRY), counts, F.lit(0.0)))


def _country_mean(stats: Stats) -> Column:
    means = stats.lookup("country_mean", COUNTRY)
    overall = stats.values("country_overall", COUNTRY)[0]
    return F.when(F.col(COUNTRY).isNull(), F.lit(None).cast("double")).otherwise(
        _map_lookup(F.col(COUNTRY), means, F.lit(overall).cast("double")))


def _indicators(stats: Stats) -> list[tuple[str, Column]]:
    return [(f"{c}_{v}", F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)))
            for c, v in stats.levels("one_hot")]


def _persist(spark: SparkSession, data_dir: str, name: str, stats: Stats, features: DataFrame) -> DataFrame:
    """Write the fitted statistics and the train and score feature tables."""
    folder = source_path(spark, data_dir, "recipes", name)
    stats.frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{folder}/stats")
    features.write.mode("overwrite").partitionBy("split").parquet(f"{folder}/features")
    out = spark.read.parquet(f"{folder}/features")
    return out.select(*features.columns)


def _persist_long(spark: SparkSession, data_dir: str, name: str, stats: Stats, rows: DataFrame,
                  terms: Sequence[tuple[str, Column]], extra: Sequence[str] = ()) -> DataFrame:
    """Write the fitted statistics and the train and score feature tables, and
    return the features in long form.

    The tables hold one row per person with all values in an array, in the order
    of the statistics' ``column`` rows; the long form has as many rows as there
    are persons and features, and is only made while it is read."""
    stored = Stats(stats.rows)
    for i, (feature, _) in enumerate(terms):
        stored.add("column", feature, str(i), None)
    values = F.array(*[e.cast("double") for _, e in terms]).alias("x")
    packed = _persist(spark, data_dir, name, stored, rows.select(F.col("person_id").cast("long"), "split", *extra, values))
    names = F.array(*[F.lit(feature) for feature, _ in terms])
    long = packed.select("person_id", "split", *extra, F.posexplode("x").alias("i", "value"))
    return long.select("person_id", "split", F.get(names, F.col("i")).alias("feature"), "value", *extra)


# ---------------------------------------------------------------- recipes

def fit_dummies(rows: DataFrame) -> Stats:
    stats = Stats()
    _fit_country_counts(stats, rows)
    _fit_edges(stats, rows, "age", 7, "age_code", dedupe=False)
    _fit_edges(stats, rows, "hours_per_week", 7, "hours_code", dedupe=True)
    coded = _dummies_numeric(rows, stats)
    _fit_moments(stats, coded, {c: F.col(c) for c in ("capital_diff", "country", "age_code", "hours_code",
                                                       "education_num")})
    _fit_levels(stats, rows)
    return stats


def _dummies_numeric(rows: DataFrame, stats: Stats) -> DataFrame:
    return rows.select(
        "*", _country_count(stats).alias("country"),
        _quantile_code(F.col("age"), stats.values("edges", "age_code")).alias("age_code"),
        _quantile_code(F.col("hours_per_week"), stats.values("edges", "hours_code")).alias("hours_code"))


def _dummies_terms(stats: Stats) -> list[tuple[str, Column]]:
    terms = [(c, _standardised(stats, c, F.col(c))) for c in ("capital_diff", "country", "age_code",
                                                                "hours_code", "education_num")]
    return terms + _indicators(stats)


def apply_dummies(rows: DataFrame, stats: Stats) -> tuple[DataFrame, list[tuple[str, Column]]]:
    return _dummies_numeric(rows, stats), _dummies_terms(stats)


def wide_dummies(rows: DataFrame, stats: Stats, keep: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``keep`` and a column ``f0``, ``f1`` and so on for each feature, with the features' names."""
    terms = _dummies_terms(stats)
    wide = _dummies_numeric(rows, stats).select(*keep, *[e.cast("double").alias(f"f{i}") for i, (_, e) in enumerate(terms)])
    return wide, [name for name, _ in terms]


def recipe_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encoded country, 7-bin age and hours codes and the remaining
    numerics standardised, plus one indicator per nominal level."""
    rows = base_rows(spark, data_dir)
    stats = fit_dummies(rows)
    return _persist_long(spark, data_dir, "dummies", stats, *apply_dummies(rows, Stats.load(stats.frame(spark))))


INTERACTION_INPUTS = ["age", "hours_per_week", "education_num", "capital_diff", "country"]


def fit_interactions(rows: DataFrame) -> Stats:
    stats = Stats()
    _fit_country_counts(stats, rows)
    with_country = rows.withColumn("country", _country_count(stats))
    _fit_moments(stats, with_country, dict(fe.interaction_terms(INTERACTION_INPUTS)))
    _fit_levels(stats, rows)
    return stats


def apply_interactions(rows: DataFrame, stats: Stats) -> tuple[DataFrame, list[tuple[str, Column]]]:
    terms = [(n, _standardised(stats, n, e)) for n, e in fe.interaction_terms(INTERACTION_INPUTS)]
    return rows.withColumn("country", _country_count(stats)), terms + _indicators(stats)


def packed_interactions(rows: DataFrame, stats: Stats, keep: Sequence[str | Column]) -> tuple[DataFrame, int]:
    """``keep`` and all features in one array ``x``, zero (the mean) where a value is missing, with their number."""
    rows, terms = apply_interactions(rows, stats)
    return rows.select(*keep, F.array(*[F.coalesce(e.cast("double"), F.lit(0.0)) for _, e in terms]).alias("x")), len(terms)


def recipe_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant, five raw numerics and their pairwise products, each
    standardised, plus one indicator per nominal level."""
    rows = base_rows(spark, data_dir)
    stats = fit_interactions(rows)
    return _persist_long(spark, data_dir, "interactions", stats, *apply_interactions(rows, stats))


CATEGORICAL_COLUMNS = ["person_id", "split", "age_code", "hours_code", "education_num", "capital_diff", "country",
                       *NOMINALS, "label"]


def fit_categorical(rows: DataFrame, stats: Stats | None = None) -> Stats:
    stats = stats or Stats()
    _fit_country_means(stats, rows)
    _fit_edges(stats, rows, "age", 6, "age_code", dedupe=False)
    with_country = rows.withColumn("country", _country_mean(stats))
    _fit_moments(stats, with_country, {c: F.col(c) for c in ("capital_diff", "education_num", "country")})
    return stats


def apply_categorical(rows: DataFrame, stats: Stats) -> DataFrame:
    with_country = rows.withColumn("country", _country_mean(stats))
    return with_country.select(
        F.col("person_id").cast("long"), "split",
        _quantile_code(F.col("age"), stats.values("edges", "age_code")).alias("age_code"),
        fe.fixed_bins(F.col("hours_per_week"), HOURS_EDGES).alias("hours_code"),
        _standardised(stats, "education_num", F.col("education_num")).alias("education_num"),
        _standardised(stats, "capital_diff", F.col("capital_diff")).alias("capital_diff"),
        _standardised(stats, "country", F.col("country")).alias("country"),
        *[F.coalesce(F.col(c), F.lit("nan")).alias(c) for c in NOMINALS],
        F.col(LABEL).cast("int").alias("label"))


def recipe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encoded country, 6-bin age, fixed hours bins, scaled numerics and
    the nominals as text, one wide row per person."""
    rows = base_rows(spark, data_dir)
    stats = fit_categorical(rows)
    return _persist(spark, data_dir, "categorical", stats, apply_categorical(rows, stats))


IMPUTED_CATEGORIES = NOMINALS + [COUNTRY]


def fit_imputed(rows: DataFrame) -> Stats:
    stats = Stats()
    for c, m in fe.fit_modes(_train(rows), IMPUTED_CATEGORIES).items():
        stats.add("mode", c, m, None)
    imputed = _impute(rows, stats)
    fit_categorical(imputed, stats)
    _fit_levels(stats, imputed)
    return stats


def _impute(rows: DataFrame, stats: Stats) -> DataFrame:
    modes = {f: lv for s, f, lv, _ in stats.rows if s == "mode"}
    return rows.select(*[F.coalesce(F.col(c), F.lit(modes.get(c))).alias(c) if c in modes else F.col(c)
                         for c in rows.columns])


def apply_imputed(rows: DataFrame, stats: Stats) -> tuple[DataFrame, list[tuple[str, Column]]]:
    wide = apply_categorical(_impute(rows, stats), stats)
    numeric = [(c, F.col(c)) for c in ("age_code", "hours_code", "education_num", "capital_diff", "country")]
    return wide, numeric + _indicators(stats)


def recipe_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode imputation of category cells, then the categorical recipe, then
    one indicator per nominal level; the label rides along unencoded."""
    rows = base_rows(spark, data_dir)
    stats = fit_imputed(rows)
    return _persist_long(spark, data_dir, "imputed", stats, *apply_imputed(rows, stats), extra=["label"])


# ---------------------------------------------------------------- ranking

MI_LEVELS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", COUNTRY]
MI_BINNED = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def mutual_information(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``(feature, mi)``: sum over level x and label y of p(x,y) ln(p(x,y) / (p(x) p(y))),
    from one count of (feature, level, label) over the long form."""
    long = unpivot_columns(df.withColumn("_y", F.col(label)), ["_y"], features, cast="string")
    cells = long.groupBy("feature", "value", "_y").agg(F.count(F.lit(1)).cast("double").alias("nxy"))
    n = F.sum("nxy").over(_w("feature"))
    nx = F.sum("nxy").over(_w("feature", "value"))
    ny = F.sum("nxy").over(_w("feature", "_y"))
    shares = cells.select("feature", (F.col("nxy") / n).alias("pxy"), (nx / n).alias("px"), (ny / n).alias("py"))
    return shares.groupBy("feature").agg(
        F.sum(F.col("pxy") * F.log(F.col("pxy") / (F.col("px") * F.col("py")))).alias("mi"))


def _w(*cols: str) -> Window:
    return Window.partitionBy(*cols)


def rank_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey features ordered by binned mutual information with the label on
    training records; numerics are cut at their distinct 7-quantile edges."""
    clean = income_clean_table(spark, data_dir)
    train = _train(clean)
    codes = []
    for c in MI_BINNED:
        _, edges = fe.fit_distinct_quantile_bins(train, c, 7)
        codes.append(fe.apply_quantile_code(F.col(c), edges).alias(c))
    rows = train.select(*[F.col(c) for c in MI_LEVELS], *codes, LABEL)
    order = MI_LEVELS + MI_BINNED
    mi = mutual_information(rows, order, LABEL)
    position = F.element_at(F.map_from_arrays(F.array(*[F.lit(f) for f in order]),
                                              F.array(*[F.lit(i) for i in range(len(order))])), F.col("feature"))
    ranked = mi.withColumn("_pos", position).withColumn("_key", F.round("mi", 12))
    rank = F.row_number().over(Window.orderBy(F.desc("_key"), "_pos"))
    return ranked.select("feature", "mi", rank.cast("int").alias("rank"))


# ---------------------------------------------------------------- tree sweep

SWEEP_FEATURES = ["age_code", "hours_code", *NOMINALS]
SWEEP_DEPTHS = [str(d) for d in range(1, 17)] + ["full"]


def _sweep_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = base_rows(spark, data_dir)
    feats = apply_categorical(rows, fit_categorical(rows)).where(
        (F.col("split") == "train") & F.col("label").isNotNull())
    n = feats.count()
    n_test = n * 20 // 100
    ranked = uniform_rank(feats, uniform(SEED, "income_sweep", F.col("person_id")), "person_id", n_rows=n, name="_r")
    return ranked.withColumn("part", F.when(F.col("_r") <= n_test, "test").otherwise("train")).drop("_r")


def income_tree_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test error of multiway trees per criterion and depth limit
    (1..16 and full) on the categorical recipe, with the full tree's depth.
    The report is stored; a rerun computes and appends only missing rows."""
    wanted = spark.createDataFrame([(c, d) for c in tr.CRITERIA for d in SWEEP_DEPTHS],
                                   "criterion string, depth string")
    path = source_path(spark, data_dir, "reports", "income_tree_sweep")

    def compute(missing: DataFrame) -> DataFrame:
        todo = sorted({r["criterion"] for r in missing.select("criterion").distinct().collect()},
                      key=tr.CRITERIA.index)
        rows = _sweep_rows(spark, data_dir)
        coding = tr.fit_level_coding(rows, SWEEP_FEATURES, "label")
        weight = F.when(F.col("part") == "train", 1.0).otherwise(0.0)
        model_rows = tr.model_rows(rows, coding, "person_id", "label", weight, list(range(len(todo))))
        fit = tr.grow_trees(model_rows, coding, [tr.TreeSpec(c) for c in todo])
        truth = model_rows.select("model", "row_id", "y").join(
            rows.select(F.col("person_id").alias("row_id"), F.col("part").alias("split")), "row_id")
        depths = [int(d) for d in SWEEP_DEPTHS if d != "full"] + [None]
        errors = sweep_errors(fit, truth, depths)
        tree_depth = fit.nodes.groupBy("model").agg(F.max("depth").cast("int").alias("tree_depth"))
        crit = F.element_at(F.array(*[F.lit(c) for c in todo]), F.col("model") + 1)
        depth = F.when(F.col("depth") < 0, F.lit("full")).otherwise(F.col("depth").cast("string"))
        out = errors.join(tree_depth, "model").select(crit.alias("criterion"), depth.alias("depth"),
                                                      "train_error", "test_error", "tree_depth")
        return out.join(missing, ["criterion", "depth"], "left_semi")

    return resume(spark, path, wanted, ["criterion", "depth"], compute)
