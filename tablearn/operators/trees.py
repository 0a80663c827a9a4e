"""Weighted multiway decision trees grown level by level on Spark.

Rows arrive as ``(model, row_id, x, y, w)``: ``x`` is an array of integer level
codes (one per feature), ``y`` an integer class code whose order is the class
text order, and ``w`` the row's weight in that model (0 for rows that are only
scored, such as test rows or rows a bootstrap left out).  Many models (trees
of a forest, criteria of a sweep, folds of a search) grow together: the model
id is part of every grouping key, so one scan per level serves all of them.

Each level:

1. sums weights by ``(model, node, class)`` to get every open node's class
   weights, majority (ties to the lowest class code) and purity;
2. explodes each training row into its unused (and, for random trees,
   sampled) features and sums weights by ``(model, node, feature, level,
   class)`` - a map-side-combined aggregation whose output is tiny next to
   the rows;
3. turns those sums into the gain of every candidate split under the
   model's criterion and picks the best (gains within 1e-12 tie, lowest
   feature wins);
4. routes every row (training or not) to the child matching its level.

Rows whose node has no training rows (an empty child or a level never seen in
training) stop there and keep their parent's majority.  Each row carries the
majorities met along its path, so one unlimited fit answers every depth
limit: a tree cut at depth d predicts ``preds[min(d, len - 1)]``.

A row knows its node by two numbers, its parent's id and the level that led to
it.  Path texts grow with depth and are kept in the node table only, except for
random trees, whose samples are drawn from the path.

Lineage is cut every level by writing the routed rows to the shared folder, those
that stopped and those that go on, so no row is routed twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablearn.functions.frames import bounded_broadcast
from tablearn.session import cut_lineage

CRITERIA = ("entropy", "gini", "majority_error")
TIE_TOLERANCE = 1e-12
MAX_LITERAL_LEVELS = 20_000
NODE = ["model", "parent", "level"]
MAX_BROADCAST_NODES = 20_000   # their paths are long, but small in files, by which Spark would broadcast them


@dataclass(frozen=True)
class TreeSpec:
    """Settings of one tree: impurity criterion, depth limit (None is
    unlimited, 0 a single leaf) and, for random trees, the number of unused
    features sampled at each node."""
    criterion: str = "entropy"
    max_depth: int | None = None
    sample_k: int | None = None
    seed: int = 0


@dataclass
class TreeFit:
    """``nodes``: one row per node with training rows; ``predictions``: per
    model and row, the array of majority class codes met from the root."""
    nodes: DataFrame
    predictions: DataFrame
    feature_names: list[str]
    level_names: list[list[str]]
    class_names: list[str]
    specs: list[TreeSpec]


# ---------------------------------------------------------------- encoding

@dataclass
class LevelCoding:
    """Level codes per feature (values in text order) and class codes."""
    features: list[str]
    levels: list[list[str]]
    classes: list[str]

    def code_array(self) -> Column:
        parts = []
        for f, levels in zip(self.features, self.levels):
            text = F.coalesce(F.col(f).cast("string"), F.lit("nan"))
            if levels:
                mapping = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
                parts.append(F.coalesce(F.element_at(mapping, text), F.lit(-1)))
            else:
                parts.append(F.lit(-1))
        return F.array(*parts)

    def class_code(self, label: str) -> Column:
        mapping = F.create_map(*[x for i, v in enumerate(self.classes) for x in (F.lit(v), F.lit(i))])
        return F.element_at(mapping, F.col(label).cast("string"))


def fit_level_coding(df: DataFrame, features: Sequence[str], label: str) -> LevelCoding:
    """Distinct levels of every feature and the label, in text order (NULL is
    the level ``nan``).  One aggregation; the level lists are small."""
    cols = list(features) + [label]
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias("v"))
                    for i, c in enumerate(cols)])
    rows = df.select(F.inline(arr)).distinct().collect()
    if len(rows) > MAX_LITERAL_LEVELS:
        raise ValueError(f"{len(rows)} levels is too many for level coding")
    levels: list[list[str]] = [[] for _ in cols]
    for r in rows:
        levels[r["i"]].append(r["v"])
    levels = [sorted(v) for v in levels]
    return LevelCoding(list(features), levels[:-1], [c for c in levels[-1] if c != "nan"])


# ---------------------------------------------------------------- growth

def _per_model(values: Sequence, model: Column, cast: str) -> Column:
    if len(set(values)) == 1:
        return F.lit(values[0]).cast(cast)
    return F.element_at(F.array(*[F.lit(v).cast(cast) for v in values]), model + 1)


def _impurity(crit: Column, n: Column, clogc: Column, sq: Column, mx: Column) -> Column:
    return (F.when(crit == 0, F.log2(n) - clogc / n)
            .when(crit == 1, F.lit(1.0) - sq / (n * n))
            .otherwise(F.lit(1.0) - mx / n))


def grow_trees(rows: DataFrame, coding: LevelCoding, specs: Sequence[TreeSpec],
               max_levels: int | None = None) -> TreeFit:
    """Grow one tree per spec; ``rows.model`` indexes ``specs``."""
    specs = list(specs)
    n_feat = len(coding.features)
    model = F.col("model")
    crit_of = _per_model([CRITERIA.index(s.criterion) for s in specs], model, "int")
    depth_of = _per_model([-1 if s.max_depth is None else s.max_depth for s in specs], model, "int")
    k_of = _per_model([n_feat if s.sample_k is None else s.sample_k for s in specs], model, "int")
    seed_of = _per_model([s.seed for s in specs], model, "int")
    random_trees = any(s.sample_k is not None and s.sample_k < n_feat for s in specs)

    fnames = F.array(*[F.lit(f) for f in coding.features])
    lnames = F.array(*[F.array(*[F.lit(v) for v in lv]) if lv else F.array().cast("array<string>")
                       for lv in coding.levels])

    def child_path(path: Column, f: Column, v: Column) -> Column:
        piece = F.concat(F.element_at(fnames, f + 1), F.lit("="),
                         F.coalesce(F.get(F.element_at(lnames, f + 1), v), v.cast("string")))
        return F.when(path == "", piece).otherwise(F.concat(path, F.lit("/"), piece))

    frontier = cut_lineage(rows.select(
        F.col("model").cast("int").alias("model"), F.col("row_id").cast("long").alias("row_id"),
        F.col("x"), F.col("y").cast("int").alias("y"), F.col("w").cast("double").alias("w"),
        F.lit(-1).cast("long").alias("parent"), F.lit(-1).alias("level"), F.array().cast("array<int>").alias("used"),
        F.array().cast("array<int>").alias("preds"), *[F.lit("").alias("path")] * random_trees))
    above = None
    node_levels: list[DataFrame] = []
    finished: list[DataFrame] = []
    depth = 0
    while True:
        train = frontier.where(F.col("w") > 0)
        cls = train.groupBy(*NODE, "y").agg(F.sum("w").alias("c"))
        c = F.col("c")
        node = cls.groupBy(*NODE).agg(
            F.sum(c).alias("n"), F.sum(c * F.log2(c)).alias("clogc"), F.sum(c * c).alias("sq"),
            F.max(c).alias("mx"), F.min_by("y", F.struct(-c, F.col("y"))).alias("majority"),
            F.count(F.lit(1)).alias("n_classes"),
            F.map_from_entries(F.collect_list(F.struct("y", "c"))).alias("class_w"))
        left = F.lit(n_feat - depth)  # every level above used one feature
        eligible = (F.col("n_classes") > 1) & (left > 0) & \
            ((depth_of < 0) | (F.lit(depth) < depth_of))

        if random_trees:
            # The node's feature sample is drawn once per row, and only the
            # sampled features are exploded.
            chosen = _sample(F.col("used"), n_feat, k_of, seed_of)
            exploded = train.select(*NODE, "y", "w", F.inline(F.transform(
                chosen, lambda g: F.struct(g.alias("f"), F.element_at(F.col("x"), g + 1).alias("v")))))
        else:
            exploded = train.select(*NODE, "used", "y", "w", F.posexplode("x").alias("f", "v"))
            exploded = exploded.where(~F.array_contains("used", F.col("f")))
        counts = exploded.groupBy(*NODE, "f", "v", "y").agg(F.sum("w").alias("c"))
        per_value = counts.groupBy(*NODE, "f", "v").agg(
            F.sum(c).alias("nv"), F.sum(c * F.log2(c)).alias("sv"), F.sum(c * c).alias("qv"),
            F.max(c).alias("mv"))
        nv = F.col("nv")
        per_feat = per_value.groupBy(*NODE, "f").agg(
            F.sum(nv * F.log2(nv) - F.col("sv")).alias("ent"),
            F.sum(nv - F.col("qv") / nv).alias("gin"),
            F.sum(nv - F.col("mv")).alias("maj"))
        scored = per_feat.join(node.select(*NODE, "n", "clogc", "sq", "mx"), NODE)
        n = F.col("n")
        child = F.when(crit_of == 0, F.col("ent") / n).when(crit_of == 1, F.col("gin") / n).otherwise(F.col("maj") / n)
        scored = scored.withColumn(
            "gain", _impurity(crit_of, n, F.col("clogc"), F.col("sq"), F.col("mx")) - child)
        best_gain = F.max("gain").over(Window.partitionBy(*NODE))
        best = (scored.withColumn("_best", best_gain)
                .where(F.col("gain") >= F.col("_best") - F.lit(TIE_TOLERANCE))
                .groupBy(*NODE).agg(F.min_by(F.struct("f", "gain"), F.col("f")).alias("b")))

        decided = node.join(best, NODE, "left")
        if above is None:
            decided = decided.withColumn("path", F.lit(""))
        else:
            decided = decided.join(above, ["model", "parent"]).withColumn(
                "path", child_path(F.col("parent_path"), F.col("parent_f"), F.col("level")))
        split = F.when(eligible, F.col("b.f"))
        reason = F.lit(None).cast("string")
        for cond, label in ((depth_of >= 0) & (F.lit(depth) >= depth_of), "max_depth"), \
                (F.col("n_classes") <= 1, "pure"), (left <= 0, "no_feature"):
            reason = F.when(cond, F.lit(label)).otherwise(reason)
        decisions = decided.select(
            "model", "path", F.lit(depth).alias("depth"), split.alias("split_f"),
            F.when(eligible, F.col("b.gain")).alias("gain"), "n", "majority", "class_w",
            F.when(split.isNull(), reason).alias("leaf_reason"),
            "parent", "level", F.monotonically_increasing_id().alias("id"))
        decisions = cut_lineage(decisions)
        node_levels.append(decisions.drop("parent", "level", "id"))
        n_nodes, n_split = decisions.agg(F.count("*"), F.count("split_f")).first()

        chosen_splits = decisions.select(*NODE, "id", "split_f", "majority")
        above = decisions.where(F.col("split_f").isNotNull()).select(
            "model", F.col("id").alias("parent"), F.col("path").alias("parent_path"), F.col("split_f").alias("parent_f"))
        if n_nodes > MAX_BROADCAST_NODES:
            chosen_splits, above = chosen_splits.hint("merge"), above.hint("merge")
        routed = frontier.join(chosen_splits, NODE, "left")
        with_pred = F.when(F.col("majority").isNull(), F.col("preds")).otherwise(
            F.concat(F.col("preds"), F.array(F.col("majority"))))
        f = F.col("split_f")
        v = F.element_at(F.col("x"), f + 1)
        routed = cut_lineage(routed.select(
            "model", "row_id", "x", "y", "w", F.col("id").alias("parent"), v.alias("level"),
            F.concat("used", F.array(f)).alias("used"), with_pred.alias("preds"), f.isNull().alias("stopped"),
            *[child_path(F.col("path"), f, v).alias("path")] * random_trees))
        finished.append(routed.where("stopped").select("model", "row_id", "preds"))
        frontier = routed.where("not stopped").drop("stopped")
        depth += 1
        if n_split == 0 or (max_levels is not None and depth > max_levels):
            if n_split:
                finished.append(frontier.select("model", "row_id", "preds"))
            break

    nodes = node_levels[0]
    for part in node_levels[1:]:
        nodes = nodes.unionByName(part)
    preds = finished[0]
    for part in finished[1:]:
        preds = preds.unionByName(part)
    return TreeFit(nodes, preds, coding.features, coding.levels, coding.classes, specs)


def _sample(used: Column, n_feat: int, k: Column, seed: Column) -> Column:
    """The ``k`` unused features with the lowest seeded hash of (seed, model,
    node, feature): a fresh uniform sample per node that every row of the node
    agrees on (all unused features when ``k`` or fewer remain)."""
    unused = F.array_except(F.sequence(F.lit(0), F.lit(n_feat - 1)), used)
    keyed = F.transform(unused, lambda g: F.struct(
        F.xxhash64(seed, F.col("model"), F.col("path"), g).alias("h"), g.alias("g")))
    return F.transform(F.slice(F.array_sort(keyed), 1, k), lambda s: s["g"])


# ---------------------------------------------------------------- reading a fit

def prediction_at(preds: Column, depth: int | Column | None) -> Column:
    """Class code predicted by the tree cut at ``depth`` (None: the full tree)."""
    if depth is None:
        return F.element_at(preds, -1)
    d = depth if isinstance(depth, Column) else F.lit(depth)
    return F.element_at(preds, F.least(d + 1, F.size(preds)))


def class_text(coding: LevelCoding, code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in coding.classes]), code + 1)


def node_table(fit: TreeFit, rows: DataFrame | None = None) -> DataFrame:
    """Readable node table per model: path, depth, split feature, rows, majority
    class, gain and leaf reason.  With ``rows``, empty children (levels seen in
    training rows but not at the node) are added as leaves predicting the
    parent's majority."""
    fnames = F.array(*[F.lit(f) for f in fit.feature_names])
    classes = F.array(*[F.lit(c) for c in fit.class_names])
    nodes = fit.nodes.select(
        "model", "path", F.col("depth").cast("int"),
        F.when(F.col("split_f").isNotNull(), F.element_at(fnames, F.col("split_f") + 1)).alias("split_feature"),
        F.col("n"), F.element_at(classes, F.col("majority") + 1).alias("prediction"),
        "gain", "leaf_reason", "split_f", "majority")
    if rows is not None:
        domain = (rows.where(F.col("w") > 0).select("model", F.posexplode("x").alias("f", "v")).distinct())
        lnames = F.array(*[F.array(*[F.lit(v) for v in lv]) if lv else F.array().cast("array<string>")
                           for lv in fit.level_names])
        splits = nodes.where(F.col("split_f").isNotNull())
        piece = F.concat(F.element_at(fnames, F.col("f") + 1), F.lit("="),
                         F.element_at(F.element_at(lnames, F.col("f") + 1), F.col("v") + 1))
        kids = splits.join(bounded_broadcast(domain, 1_000_000),
                           (splits["model"] == domain["model"]) & (splits["split_f"] == domain["f"]))
        kids = kids.select(splits["model"], F.when(F.col("path") == "", piece)
                           .otherwise(F.concat(F.col("path"), F.lit("/"), piece)).alias("path"),
                           (F.col("depth") + 1).alias("depth"), F.col("prediction"), F.col("majority"))
        empty = kids.join(nodes.select("model", "path"), ["model", "path"], "left_anti")
        empty = empty.select("model", "path", "depth", F.lit(None).cast("string").alias("split_feature"),
                             F.lit(0.0).alias("n"), "prediction", F.lit(None).cast("double").alias("gain"),
                             F.lit("empty").alias("leaf_reason"), F.lit(None).cast("int").alias("split_f"),
                             "majority")
        nodes = nodes.unionByName(empty)
    return nodes


def cut_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    """A node table cut at ``depth``: the splits there become leaves."""
    cut = (F.col("depth") == depth) & F.col("split_feature").isNotNull()
    return nodes.where(F.col("depth") <= depth).select(
        "model", "path", "depth", F.when(~cut, F.col("split_feature")).alias("split_feature"), "n", "prediction",
        F.when(~cut, F.col("gain")).alias("gain"),
        F.when(cut, F.lit("max_depth")).otherwise(F.col("leaf_reason")).alias("leaf_reason"),
        F.when(~cut, F.col("split_f")).alias("split_f"), "majority")


def class_weights(fit: TreeFit) -> DataFrame:
    """Per model, node and class with non-zero weight: weight and share."""
    classes = F.array(*[F.lit(c) for c in fit.class_names])
    exploded = fit.nodes.select("model", "path", "n", F.explode("class_w").alias("y", "weight"))
    return exploded.where(F.col("weight") > 0).select(
        "model", "path", F.element_at(classes, F.col("y") + 1).alias("class"),
        F.col("weight").cast("double").alias("weight"), (F.col("weight") / F.col("n")).alias("share"))


def pattern_rows(coded: DataFrame) -> DataFrame:
    """``coded`` rows, alike in all columns, as one row each with their number ``n`` and a ``row_id``."""
    patterns = coded.groupBy(*coded.columns).agg(F.count("*").alias("n"))
    return cut_lineage(patterns.withColumn("row_id", F.monotonically_increasing_id()))


def model_rows(df: DataFrame, coding: LevelCoding, key: str, label: str, weight: Column,
               models: Sequence[int] = (0,)) -> DataFrame:
    """``(model, row_id, x, y, w)`` rows for ``models`` sharing one weight rule."""
    base = df.select(F.col(key).cast("long").alias("row_id"), coding.code_array().alias("x"),
                     coding.class_code(label).alias("y"), weight.cast("double").alias("w"))
    if len(models) == 1:
        return base.withColumn("model", F.lit(models[0]))
    return base.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))


SCHEMA_PREDICTIONS = T.StructType([
    T.StructField("model", T.IntegerType()), T.StructField("row_id", T.LongType()),
    T.StructField("preds", T.ArrayType(T.IntegerType()))])
