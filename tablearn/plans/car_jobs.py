"""Jobs over the product-rating table: split gains, multiway trees, sweeps,
boosted stumps and the grid search.

All six features and the class are levels.  Trees follow one rule set: one
child per training level, each feature once per path, the best gain wins with
ties to the earliest column, zero gain still splits, majorities are by weight
with ties to the smallest class text, and an unseen level stops at the node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.operators import profile
from tablearn.operators import trees as tr
from tablearn.operators.sampling import stratified_folds
from tablearn.plans.tree_plans import sweep_errors
from tablearn.session import source_path
from tablearn.sources.store import save_table, write_report
from tablearn.sources.tables import read_table

FEATURES = ["buying", "maint", "doors", "persons", "lug_boot", "safety"]
LABEL = "class"
SEED = 0


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_evals")


def split_gains(train: DataFrame, features: list[str], label: str) -> DataFrame:
    """Gain of splitting ``train`` on each feature under the three criteria
    (unit weights): parent impurity minus the row-share-weighted impurity of
    each level's rows.  One aggregation over the long form."""
    long = train.select(label, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])))
    counts = long.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("n"))
    per_value = profile.impurity_from_counts(counts, ["feature", "value"])
    parent_counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    parent = profile.impurity_from_counts(parent_counts, []).first()
    child = per_value.groupBy("feature").agg(
        *[(F.sum(F.col("_n") * F.col(c)) / F.sum("_n")).alias(c) for c in tr.CRITERIA])
    order = {f: i for i, f in enumerate(features)}
    parts = [F.struct(F.lit(c).alias("criterion"), (F.lit(parent[c]) - F.col(c)).alias("gain"))
             for c in tr.CRITERIA]
    out = child.select("feature", F.inline(F.array(*parts)))
    pos = F.element_at(F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))]), F.col("feature"))
    return out.withColumn("position", pos)


def split_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _cars(spark, data_dir).where(F.col("split") == "train")
    return split_gains(train, FEATURES, LABEL).select("feature", "criterion", "gain")


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _cars(spark, data_dir).where(F.col("split") == "train")
    gains = split_gains(train, FEATURES, LABEL)
    top = gains.groupBy("criterion").agg(F.max("gain").alias("_top"))
    tied = gains.join(top, "criterion").where(F.col("gain") >= F.col("_top") - F.lit(tr.TIE_TOLERANCE))
    return tied.groupBy("criterion").agg(F.min_by(F.struct("feature", "gain"), F.col("position")).alias("b")) \
        .select("criterion", "b.feature", "b.gain")


def car_rows(spark: SparkSession, data_dir: str, n_models: int = 1):
    cars = _cars(spark, data_dir)
    coding = tr.fit_level_coding(cars, FEATURES, LABEL)
    weight = F.when(F.col("split") == "train", 1.0).otherwise(0.0)
    rows = tr.model_rows(cars, coding, "eval_id", LABEL, weight, list(range(n_models)))
    return cars, coding, rows


def _full_tree(spark: SparkSession, data_dir: str, spec: tr.TreeSpec):
    cars, coding, rows = car_rows(spark, data_dir)
    fit = tr.grow_trees(rows, coding, [spec])
    return cars, coding, rows, fit


def _node_output(fit: tr.TreeFit, rows: DataFrame) -> DataFrame:
    nodes = tr.node_table(fit, rows)
    return nodes.select("path", "depth", "split_feature", F.col("n").cast("long").alias("n"), "prediction",
                        "gain", "leaf_reason")


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full entropy tree on the training ratings as a node table, stored in
    the shared folder."""
    _, _, rows, fit = _full_tree(spark, data_dir, tr.TreeSpec("entropy"))
    out = _node_output(fit, rows)
    return save_table(out, source_path(spark, data_dir, "models", "car_entropy_tree"))


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    cars, coding, _, fit = _full_tree(spark, data_dir, tr.TreeSpec("entropy"))
    test = cars.where(F.col("split") == "test").select(F.col("eval_id").alias("row_id"))
    preds = fit.predictions.join(test, "row_id")
    return preds.select(F.col("row_id").alias("eval_id"),
                        tr.class_text(coding, tr.prediction_at(F.col("preds"), None)).alias("prediction"))


def tree_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, fit = _full_tree(spark, data_dir, tr.TreeSpec("entropy"))
    weights = tr.class_weights(fit)
    depth = fit.nodes.agg(F.max("depth")).first()[0]
    return weights.select("path", "class", "weight", "share", F.lit(depth).cast("int").alias("tree_depth"))


def random_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, rows, fit = _full_tree(spark, data_dir, tr.TreeSpec("entropy", sample_k=2, seed=SEED))
    return _node_output(fit, rows)


def car_tree_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test error per criterion and depth 1..6; one unlimited fit per
    criterion answers every depth.  Equal ratings are one weighted row.  The
    report is written to the shared folder."""
    cars = _cars(spark, data_dir)
    coding = tr.fit_level_coding(cars, FEATURES, LABEL)
    patterns = tr.pattern_rows(cars.select(coding.code_array().alias("x"), coding.class_code(LABEL).alias("y"), "split"))
    patterns = patterns.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(len(tr.CRITERIA) - 1))))
    weight = F.when(F.col("split") == "train", F.col("n")).otherwise(0)
    fit = tr.grow_trees(patterns.withColumn("w", weight), coding, [tr.TreeSpec(c) for c in tr.CRITERIA])
    errors = sweep_errors(fit, patterns.select("model", "row_id", "y", "split", "n"), list(range(1, 7)))
    out = errors.select(F.element_at(F.array(*[F.lit(c) for c in tr.CRITERIA]), F.col("model") + 1).alias("criterion"),
                        F.col("depth").cast("int"), "train_error", "test_error")
    return save_table(out, source_path(spark, data_dir, "reports", "car_tree_sweep"))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold error of every criterion and depth 1..6, and the test error of
    the best point refitted on all training rows.  All 15 fold trees and the 3
    refits grow together in one level loop."""
    cars = _cars(spark, data_dir)
    coding = tr.fit_level_coding(cars, FEATURES, LABEL)
    train = cars.where(F.col("split") == "train")
    folds = stratified_folds(train.select("eval_id", LABEL), "eval_id", LABEL, k=5, seed=SEED)
    folded = cars.join(folds.select("eval_id", "fold"), "eval_id", "left")
    n_folds, n_crit = 5, len(tr.CRITERIA)
    specs = [tr.TreeSpec(c) for _ in range(n_folds) for c in tr.CRITERIA] + [tr.TreeSpec(c) for c in tr.CRITERIA]
    model_ids = F.sequence(F.lit(0), F.lit(len(specs) - 1))
    base = folded.select(F.col("eval_id").alias("row_id"), coding.code_array().alias("x"),
                         coding.class_code(LABEL).alias("y"), "split", "fold", F.explode(model_ids).alias("model"))
    model_fold = (F.col("model") / n_crit).cast("int")
    is_refit = F.col("model") >= n_folds * n_crit
    w = (F.when(F.col("split") != "train", 0.0)
         .when(is_refit, 1.0)
         .when(F.col("fold") == model_fold, 0.0).otherwise(1.0))
    rows = base.withColumn("w", w)
    fit = tr.grow_trees(rows.select("model", "row_id", "x", "y", "w"), coding, specs)
    scored = fit.predictions.join(rows.select("model", "row_id", "y", "split", "fold"), ["model", "row_id"])
    depths = F.array(*[F.struct(F.lit(d).alias("depth"),
                                (tr.prediction_at(F.col("preds"), d) != F.col("y")).cast("double").alias("miss"))
                       for d in range(1, 7)])
    long = scored.select("model", "split", "fold", F.inline(depths))
    held = long.where((F.col("model") < n_folds * n_crit) & (F.col("split") == "train")
                      & (F.col("fold") == (F.col("model") / n_crit).cast("int")))
    per_fold = held.groupBy("model", "depth").agg(F.avg("miss").alias("err")).withColumn(
        "criterion_i", F.col("model") % n_crit)
    grid = per_fold.groupBy("criterion_i", "depth").agg(
        F.avg("err").alias("mean_error"), F.stddev_pop("err").alias("std_error"))
    rows_grid = grid.collect()
    least = min(r["mean_error"] for r in rows_grid)
    best = min((r for r in rows_grid if r["mean_error"] <= least + tr.TIE_TOLERANCE),
               key=lambda r: (r["criterion_i"], r["depth"]))
    refit_model = n_folds * n_crit + best["criterion_i"]
    test_err = long.where((F.col("model") == refit_model) & (F.col("split") == "test")
                          & (F.col("depth") == best["depth"])).agg(F.avg("miss")).first()[0]
    crit = F.element_at(F.array(*[F.lit(c) for c in tr.CRITERIA]), F.col("criterion_i") + 1)
    is_best = (F.col("criterion_i") == best["criterion_i"]) & (F.col("depth") == best["depth"])
    out = grid.select(crit.alias("criterion"), F.col("depth").cast("int"), "mean_error", "std_error",
                      is_best.alias("best"), F.when(is_best, F.lit(test_err)).cast("double").alias("test_error"))
    write_report(out, source_path(spark, data_dir, "trials", "car_grid_search"))
    refit_nodes = tr.cut_nodes(tr.node_table(fit).where(F.col("model") == refit_model), best["depth"])
    save_table(refit_nodes.drop("split_f", "majority"), source_path(spark, data_dir, "models", "car_grid_search_best"))
    return out


_FEATURE_ROWS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS position, {f} AS value, class FROM car_evals WHERE split = 'train'"
    for i, f in enumerate(FEATURES))

SPLIT_GAIN_SQL = (
    "WITH long AS (" + _FEATURE_ROWS + "),\n"
    "pv AS (SELECT feature, position, value, class, count(*) AS c FROM long GROUP BY ALL),\n"
    "vi AS (SELECT feature, position, value, sum(c) AS n, -sum(c / t * log2(c / t)) AS entropy, "
    "1 - sum((c / t) ^ 2) AS gini, 1 - max(c) / max(t) AS majority_error FROM "
    "(SELECT *, sum(c) OVER (PARTITION BY feature, value) AS t FROM pv) GROUP BY ALL),\n"
    "pc AS (SELECT class, count(*) AS c, sum(count(*)) OVER () AS t FROM car_evals WHERE split = 'train' "
    "GROUP BY 1),\n"
    "par AS (SELECT -sum(c / t * log2(c / t)) AS entropy, 1 - sum((c / t) ^ 2) AS gini, "
    "1 - max(c) / max(t) AS majority_error FROM pc),\n"
    "g AS (SELECT feature, position, (SELECT entropy FROM par) - sum(n * entropy) / sum(n) AS entropy, "
    "(SELECT gini FROM par) - sum(n * gini) / sum(n) AS gini, "
    "(SELECT majority_error FROM par) - sum(n * majority_error) / sum(n) AS majority_error FROM vi GROUP BY ALL),\n"
    "gl AS (SELECT feature, position, 'entropy' AS criterion, entropy AS gain FROM g UNION ALL "
    "SELECT feature, position, 'gini', gini FROM g UNION ALL "
    "SELECT feature, position, 'majority_error', majority_error FROM g)\n")

SPLIT_GAIN_SQL_BODY = "SELECT feature, criterion, gain FROM gl"
BEST_SPLIT_SQL_BODY = (
    "SELECT criterion, feature, gain FROM (SELECT *, max(gain) OVER (PARTITION BY criterion) AS top FROM gl) "
    "WHERE gain >= top - 1e-12 QUALIFY row_number() OVER (PARTITION BY criterion ORDER BY position) = 1")
BEST_SPLIT_SQL = SPLIT_GAIN_SQL + BEST_SPLIT_SQL_BODY
SPLIT_GAIN_SQL = SPLIT_GAIN_SQL + SPLIT_GAIN_SQL_BODY
