"""Jobs over the hyper-parameter search log: an idempotent upsert into a
persistent trials table, per-parameter rows from the JSON settings, trial
rankings and the best run per study.

The upsert keeps, per (study, trial_number, fold) with NULL fold a value of
its own, the row with the latest ``finished_at`` (ties to the largest
``trial_row_id``).  That rule is a commutative, idempotent merge, so merging
batches in any order, or the same batch twice, yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablearn.functions.keys import ordered_rank
from tablearn.session import cut_lineage, source_path, work_path
from tablearn.sources.store import read_if_present, save_table
from tablearn.sources.tables import read_table

TRIAL_COLUMNS = ["study", "trial_number", "fold", "trial_row_id", "params_json", "train_score", "test_score",
                 "state", "finished_at"]
KEY = ["study", "trial_number", "fold"]


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per key: latest ``finished_at``, ties to the largest row id.
    A hash aggregate with ``max_by``; NULL folds group together."""
    payload = F.struct(*[F.col(c) for c in TRIAL_COLUMNS])
    best = df.groupBy(*KEY).agg(F.max_by(payload, F.struct("finished_at", "trial_row_id")).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in TRIAL_COLUMNS])


def merge_trials(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert ``batch`` into the trials table at ``table_path`` and return the
    merged table.  The new version is written beside the old one and then
    becomes current, so a failed run leaves the previous table intact."""
    current = read_if_present(spark, table_path + "/current")
    combined = batch.select(*TRIAL_COLUMNS) if current is None else \
        current.select(*TRIAL_COLUMNS).unionByName(batch.select(*TRIAL_COLUMNS))
    merged = latest_per_key(combined)
    staging = table_path + "/staging"
    merged.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(table_path + "/current")
    return spark.read.parquet(table_path + "/current")


def trial_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "trial_log")
    path = work_path(spark, "trials", "merged_log", _tag(data_dir))
    return merge_trials(spark, log, path)


def _tag(data_dir: str) -> str:
    import hashlib
    import os
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def merged_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(read_table(spark, data_dir, "trial_log"))


# Text without a number outside quotes, then a number.
UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def whole_object(text: Column) -> Column:
    """The JSON object that ``text`` is, as a variant; NULL for anything else.
    The parser stops after the first value, so text behind it only fails inside
    brackets of both kinds."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"o":'), text, F.lit("}")))
    parsed = F.try_parse_json(text)
    return F.when(in_array.isNotNull() & in_object.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def params_long(trials: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(params, quarantine)``: one row per trial and top-level JSON key with the
    value as text and its kind; malformed settings go to quarantine.  Numbers keep
    their text: they are put in quotes before the values are read as strings."""
    one = trials.where(F.col("fold").isNull() | (F.col("fold") == 0)).select(
        "study", "trial_number", "params_json").dropDuplicates(["study", "trial_number"])
    parsed = one.withColumn("_object", whole_object(F.col("params_json")))
    texts = F.from_json(F.regexp_replace("params_json", UP_TO_NUMBER, '$1"$2"'), "map<string,string>")
    pairs = parsed.where(F.col("_object").isNotNull()).select(
        "study", "trial_number", texts.alias("texts"),
        F.explode(F.col("_object").cast("map<string,variant>")).alias("param", "json"))
    schema = F.schema_of_variant("json")
    kind = (F.when(schema == "BIGINT", "int").when(schema == "BOOLEAN", "bool")
            .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), "float").otherwise("string"))
    nested = schema.startswith("OBJECT") | schema.startswith("ARRAY")
    value = F.when(nested, F.to_json("json")).otherwise(F.coalesce(F.element_at("texts", F.col("param")), F.lit("null")))
    out = pairs.select("study", "trial_number", "param", value.alias("value"), kind.alias("kind"))
    quarantine = parsed.where(F.col("_object").isNull()).select(
        "study", "trial_number", "params_json", F.lit("malformed_params").alias("reason"))
    return out, quarantine


def trial_params_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    params, quarantine = params_long(merged_trials(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(work_path(spark, "trials", "params_quarantine", _tag(data_dir)))
    return params


def trial_scores(trials: DataFrame) -> DataFrame:
    done = trials.where((F.col("state") == "COMPLETE") & F.col("test_score").isNotNull())
    return done.groupBy("study", "trial_number").agg(
        F.avg("test_score").alias("mean_score"), F.stddev_pop("test_score").alias("std_score"),
        F.count(F.lit(1)).alias("n_folds"), F.min("params_json").alias("params_json"))


def rank_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = trial_scores(merged_trials(spark, data_dir))
    ranked = scores.withColumn("rank", F.rank().over(Window.partitionBy("study").orderBy(F.desc("mean_score"))))
    return ranked.where(F.col("rank") <= 3).select(
        "study", "trial_number", F.col("rank").cast("int"), "mean_score", "std_score", "n_folds", "params_json")


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = trial_scores(merged_trials(spark, data_dir))
    best = scores.groupBy("study").agg(F.min_by(F.struct("trial_number", "mean_score", "params_json"),
                                                F.struct(-F.col("mean_score"), F.col("trial_number"))).alias("b"))
    return best.select("study", "b.trial_number", "b.mean_score", "b.params_json")


GOOD_SHARE = 10  # one of so many trials is a good one
TIE_TOLERANCE = 1e-12


def search_ranges(trials: DataFrame) -> DataFrame:
    """Per model family and numeric setting, the range among the good trials.

    A family is the study's text before the first underscore.  Its good trials are
    the best tenth by mean score, rounded up, with all that tie with the last of
    them.  ``best`` is the value in the best trial, NULL if that lacks the setting."""
    scores = trial_scores(trials).select("study", "trial_number", "mean_score", F.substring_index("study", "_", 1).alias("family"), (-F.col("mean_score")).alias("loss"))
    ranked = ordered_rank(cut_lineage(scores), "loss", ["family"])
    sizes = ranked.groupBy("family").agg(F.ceil(F.count("*") / GOOD_SHARE).alias("wanted"), F.min("loss").alias("least"))
    placed = ranked.join(sizes, "family")
    last = placed.where("rank = wanted").select("family", F.col("loss").alias("last"))
    placed = placed.join(last, "family").select("*", (F.col("loss") <= F.col("last") + TIE_TOLERANCE).alias("good"))
    top = placed.where(F.col("loss") <= F.col("least") + TIE_TOLERANCE).groupBy("family").agg(F.min(F.struct("study", "trial_number")).alias("top"))
    numbers = params_long(trials)[0].where(F.col("kind").isin("int", "float")).select("study", "trial_number", "param", F.col("value").cast("double").alias("value"))
    tried = numbers.join(placed.join(top, "family"), ["study", "trial_number"])
    good = F.when(F.col("good"), F.col("value"))
    return tried.groupBy("family", "param").agg(
        F.min(good).alias("low"), F.max(good).alias("high"), F.min("value").alias("tried_low"), F.max("value").alias("tried_high"),
        F.max(F.when(F.struct("study", "trial_number") == F.col("top"), F.col("value"))).alias("best"), F.count(good).alias("n_good")).where("n_good > 0")


def next_search_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranges that the next search over each model family should cover, stored for it to read."""
    return save_table(search_ranges(merged_trials(spark, data_dir)), source_path(spark, data_dir, "reports", "search_ranges"))


_MERGED = ("WITH merged AS (SELECT study, trial_number, fold, trial_row_id, params_json, train_score, test_score, "
           "state, finished_at FROM trial_log QUALIFY row_number() OVER (PARTITION BY study, trial_number, fold "
           "ORDER BY finished_at DESC, trial_row_id DESC) = 1),\n"
           "scores AS (SELECT study, trial_number, avg(test_score) AS mean_score, stddev_pop(test_score) AS std_score, "
           "count(*) AS n_folds, min(params_json) AS params_json FROM merged WHERE state = 'COMPLETE' "
           "AND test_score IS NOT NULL GROUP BY 1, 2)\n")

TRIAL_LOG_MERGE_SQL = _MERGED + "SELECT * FROM merged"

RANK_TRIALS_SQL = _MERGED + (
    "SELECT study, trial_number, rank::INTEGER AS rank, mean_score, std_score, n_folds, params_json FROM "
    "(SELECT *, rank() OVER (PARTITION BY study ORDER BY mean_score DESC) AS rank FROM scores) WHERE rank <= 3")

BEST_RUN_SQL = _MERGED + (
    "SELECT study, trial_number, mean_score, params_json FROM scores "
    "QUALIFY row_number() OVER (PARTITION BY study ORDER BY mean_score DESC, trial_number) = 1")
