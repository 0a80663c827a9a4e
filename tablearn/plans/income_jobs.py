"""Jobs over the census-style survey table.

Each job takes ``(spark, data_dir)``, reads the raw tables from ``data_dir``
and returns a DataFrame.  Jobs that need clean rows read the ingested table,
which is written once per session into the shared folder (see
``sources.ingest``).  Fitted statistics always come from training rows and
are applied to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.operators import features as fe
from tablearn.operators import profile, sampling
from tablearn.sources.ingest import INCOME_CATEGORIES, _ingested, income_clean_table, labelled_income
from tablearn.sources.tables import read_table

SEED = 0
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
NOMINALS = ["workclass", "marital_status", "occupation", "relationship", "race", "sex"]
ORDERED = ["workclass", "education", "marital_status", "relationship", "race"]


def income_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean survey table; the clean rows and the quarantine are written to the
    shared folder, replacing an earlier run."""
    return income_clean_table(spark, data_dir)


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


# ---------------------------------------------------------------- sampling

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_income(spark, data_dir).select("person_id")
    return sampling.holdout_split(rows, "person_id", seed=SEED).select("person_id", "split")


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = income_clean_table(spark, data_dir).where(F.col("split") == "score").select("person_id")
    return sampling.submission_ids(rows, "person_id").select("person_id", "ID")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_income(spark, data_dir).select("person_id", F.col("income_over_50k").alias("label"))
    return sampling.stratified_split(rows, "person_id", "label", seed=SEED).select("person_id", "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_income(spark, data_dir).select("person_id", F.col("income_over_50k").alias("label"))
    return sampling.stratified_folds(rows, "person_id", "label", k=5, seed=SEED).select("person_id", "label", "fold")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_income(spark, data_dir).select("person_id", "age", "education_num", "hours_per_week",
                                                   "income_over_50k")
    return sampling.sample_rows(rows, "person_id", 1000, seed=SEED)


def bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_income(spark, data_dir).select("person_id")
    return sampling.bootstrap_counts(rows, "person_id", n_trees=10, seed=SEED)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_income(spark, data_dir).select("person_id")
    return sampling.assign_batches(rows, "person_id", batch_size=256, epochs=3, seed=SEED)


# ---------------------------------------------------------------- profiling

def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_income(spark, data_dir)
    return profile.class_distribution(rows, "income_over_50k", F.col("fnlwgt")).select(
        F.col("label").cast("int"), "weight", "share")


def label_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_income(spark, data_dir)
    out = profile.label_impurity(rows, "native_country", "income_over_50k")
    return out.select(F.col("native_country").alias("country"), "n", "entropy", "gini", "majority_error")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(income_clean_table(spark, data_dir), NUMERIC, bins=10)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "income_rows").dropDuplicates(["person_id"])
    columns = [c for c in raw.columns if c not in ("split", "income_over_50k")]
    return profile.missing_report(raw, "split", columns)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_stats(income_clean_table(spark, data_dir), "split", NUMERIC, ["train", "score"])


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_percentiles(income_clean_table(spark, data_dir),
                                      ["fnlwgt", "age", "hours_per_week", "capital_gain"], rank_error=0.001)


# ---------------------------------------------------------------- binning

def bin_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    fitted = fe.fit_quantile_bin_sets(_train(clean), "age", (4, 6, 7))
    parts = [F.struct(F.lit(q).alias("q"), fe.apply_quantile_code(F.col("age"), e).alias("code"))
             for q, e in fitted.items()]
    return clean.select("person_id", F.inline(F.array(*parts)))


def bin_quantile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    q2, edges = fe.fit_distinct_quantile_bins(_train(clean), "hours_per_week", 7)
    return clean.select("person_id", F.lit(q2).cast("int").alias("q2"),
                        fe.apply_quantile_code(F.col("hours_per_week"), edges).alias("code"))


def bin_quantile_peel(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    parts = []
    for c in ("capital_gain", "capital_loss", "hours_per_week"):
        peeled, edges = fe.fit_peeled_quartiles(_train(clean), c)
        parts.append(F.struct(F.lit(c).alias("feature"),
                              fe.apply_peeled_code(F.col(c).cast("double"), peeled, edges).alias("code")))
    return clean.select("person_id", F.inline(F.array(*parts)))


def bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    return clean.select("person_id", fe.fixed_bins(F.col("hours_per_week"),
                                                   [0, 20, 40, 60, float("inf")]).alias("hours_code"))


# ---------------------------------------------------------------- encoding

def dictionary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary; the encoded table is written beside it in the shared folder."""
    return encoded_income(spark, data_dir)[1].select("feature", "value", "code")


def encoded_income(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(encoded, dictionary)`` written once per session under the ingest folder."""
    base = _ingested(spark, data_dir, "income")
    path = base + "/encoded"
    try:
        return spark.read.parquet(path + "/codes"), spark.read.parquet(path + "/dictionary")
    except Exception:
        clean = income_clean_table(spark, data_dir)
        dictionary = fe.fit_dictionary(clean, INCOME_CATEGORIES)
        dictionary.write.mode("overwrite").parquet(path + "/dictionary")
        dictionary = spark.read.parquet(path + "/dictionary")
        encoded = fe.apply_dictionary(clean, dictionary, INCOME_CATEGORIES, ["person_id"])
        encoded.write.mode("overwrite").parquet(path + "/codes")
        return spark.read.parquet(path + "/codes"), dictionary


def dictionary_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, dictionary = encoded_income(spark, data_dir)
    return fe.decode_long(encoded, dictionary, "person_id", INCOME_CATEGORIES)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    levels = read_table(spark, data_dir, "level_orders")
    return fe.ordinal_codes(clean, levels, "person_id", ORDERED)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    levels = fe.fit_levels(clean, NOMINALS)
    return fe.one_hot_long(clean, "person_id", levels)


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    counts = fe.fit_counts(_train(clean), "native_country")
    return fe.apply_counts(clean.select("person_id", "native_country"), counts, "native_country",
                           "country_count").select("person_id", "country_count")


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    means, overall = fe.fit_target_means(_train(clean), "native_country", "income_over_50k")
    out = fe.apply_target_means(clean.select("person_id", "native_country"), means, overall, "native_country",
                                "country_mean")
    return out.select("person_id", "country_mean")


def lump_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    kept = fe.fit_top_levels(_train(clean), "native_country", 5)
    return clean.select("person_id", fe.lump_rare(F.col("native_country"), kept).alias("country"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    stats = fe.moments_dict(_train(clean), NUMERIC)
    parts = [F.struct(F.lit(c).alias("feature"), fe.standardize_expr(F.col(c), *stats[c]).alias("z"))
             for c in NUMERIC]
    return clean.select("person_id", F.inline(F.array(*parts)))


def impute_null_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = income_clean_table(spark, data_dir)
    cols = ["workclass", "occupation", "native_country"]
    modes = fe.fit_modes(_train(clean), cols)
    return clean.select("person_id", *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) for c in cols],
                        "income_over_50k")


def transform_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised age under three fitting scopes: train rows, all rows, own split."""
    clean = income_clean_table(spark, data_dir).select("person_id", "split", "age")
    train = fe.moments_dict(_train(clean), ["age"])["age"]
    every = fe.moments_dict(clean, ["age"])["age"]
    per = fe.fit_moments(clean, ["age"], ["split"])
    joined = clean.join(F.broadcast(per), "split", "left")
    parts = [
        F.struct(F.lit("train").alias("scope"), fe.standardize_expr(F.col("age"), *train).alias("z")),
        F.struct(F.lit("all").alias("scope"), fe.standardize_expr(F.col("age"), *every).alias("z")),
        F.struct(F.lit("per_split").alias("scope"),
                 fe.standardize_expr(F.col("age"), F.col("age__mean"), F.col("age__std")).alias("z")),
    ]
    return joined.select("person_id", F.inline(F.array(*parts)))

