"""DuckDB statements that state, independently of Spark, what the survey jobs
return.  The tests run them over the same Parquet tables (registered as views
under their table names) and compare with the Spark results.

``INCOME_CLEAN`` is a chain of common table expressions ending in ``clean``:
the de-duplicated, trimmed, canonically spelt survey rows without quarantined
records.
"""

from tablearn.functions.keys import uniform_sql

_CATS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
         "native_country"]


def _trimmed(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '?') AS {c}"


INCOME_CLEAN = (
    "income_dedup AS (SELECT * FROM income_rows "
    "QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY received_at) = 1),\n"
    "income_trim AS (SELECT person_id, split, age, fnlwgt, education_num, capital_gain, capital_loss, "
    "hours_per_week, income_over_50k, received_at, " + ", ".join(_trimmed(c) for c in _CATS)
    + " FROM income_dedup),\n"
    "income_ok AS (SELECT * FROM income_trim WHERE person_id IS NOT NULL AND split IN ('train', 'score') "
    "AND (income_over_50k IS NULL OR income_over_50k IN (0, 1)) AND "
    + " AND ".join(f"coalesce(length({c}), 0) <= 64" for c in _CATS) + "),\n"
    "income_cells AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS value FROM income_ok" for c in _CATS) + "),\n"
    "income_freq AS (SELECT feature, lower(value) AS k, value FROM "
    "(SELECT feature, value, count(*) AS n FROM income_cells WHERE value IS NOT NULL GROUP BY ALL) "
    "QUALIFY row_number() OVER (PARTITION BY feature, lower(value) ORDER BY n DESC, value) = 1),\n"
    "income_canon AS (SELECT f.feature, f.k, coalesce(l.level, f.value) AS canonical FROM income_freq f "
    "LEFT JOIN (SELECT DISTINCT feature, lower(level) AS k, level FROM level_orders) l "
    "ON l.feature = f.feature AND l.k = f.k),\n"
    "clean AS (SELECT person_id, split, age, "
    + ", ".join(
        (f"(SELECT canonical FROM income_canon c WHERE c.feature = '{c}' AND c.k = lower(o.{c})) AS {c}"
         if c in _CATS else c)
        for c in ["workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
                  "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
                  "native_country", "income_over_50k", "received_at"])
    + " FROM income_ok o),\n"
    "labelled AS (SELECT * FROM clean WHERE split = 'train' AND income_over_50k IS NOT NULL)"
)


def with_clean(body: str) -> str:
    return "WITH " + INCOME_CLEAN + "\n" + body


INCOME_INGEST_SQL = with_clean("SELECT * FROM clean")

HOLDOUT_SPLIT_SQL = with_clean(
    f"SELECT person_id, CASE WHEN row_number() OVER (ORDER BY {uniform_sql(0, 'holdout', 'person_id')}, person_id)"
    " <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split FROM labelled")

NUMBER_ROWS_SQL = with_clean(
    "SELECT person_id, row_number() OVER (ORDER BY person_id) AS ID FROM clean WHERE split = 'score'")

STRATIFIED_FOLDS_SQL = with_clean(
    "SELECT person_id, income_over_50k AS label, CAST((row_number() OVER (PARTITION BY income_over_50k "
    f"ORDER BY {uniform_sql(0, 'folds', 'person_id')}, person_id) - 1) % 5 AS INTEGER) AS fold FROM labelled")

SAMPLE_ROWS_SQL = with_clean(
    "SELECT person_id, age, education_num, hours_per_week, income_over_50k FROM labelled "
    f"ORDER BY {uniform_sql(0, 'sample', 'person_id')}, person_id LIMIT 1000")

CLASS_DISTRIBUTION_SQL = with_clean(
    "SELECT income_over_50k AS label, sum(fnlwgt)::DOUBLE AS weight, "
    "sum(fnlwgt) / sum(sum(fnlwgt)) OVER () AS share FROM labelled GROUP BY 1 HAVING sum(fnlwgt) <> 0")

LABEL_IMPURITY_SQL = with_clean(
    "SELECT country, sum(c)::BIGINT AS n, -sum(c / t * log2(c / t)) AS entropy, 1 - sum((c / t) ^ 2) AS gini, "
    "1 - max(c / t) AS majority_error FROM (SELECT native_country AS country, income_over_50k, count(*) AS c, "
    "sum(count(*)) OVER (PARTITION BY native_country) AS t FROM labelled GROUP BY 1, 2) GROUP BY country")

_NUMS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]

HISTOGRAM_SQL = with_clean(
    "long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c}::DOUBLE AS x FROM clean WHERE {c} IS NOT NULL" for c in _NUMS) + "),\n"
    "ext AS (SELECT feature, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM long GROUP BY 1),\n"
    "grid AS (SELECT feature, b AS bin, lo + b * w AS lower, lo + b * w + w AS upper FROM ext, range(10) t(b)),\n"
    "cnt AS (SELECT l.feature, CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 9) END AS bin, count(*) AS n "
    "FROM long l JOIN ext USING (feature) GROUP BY ALL)\n"
    "SELECT g.feature, g.bin::INTEGER AS bin, lower, upper, coalesce(n, 0)::BIGINT AS n FROM grid g "
    "LEFT JOIN cnt c ON c.feature = g.feature AND c.bin = g.bin".replace("WITH ", "", 0))
HISTOGRAM_SQL = HISTOGRAM_SQL.replace("\nlong AS (", ",\nlong AS (", 1)

COLUMN_STATS_SQL = with_clean(
    ",\nlong AS (" + " UNION ALL ".join(
        f"SELECT split, '{c}' AS column_name, {c}::DOUBLE AS x FROM clean" for c in _NUMS) + ")\n"
    "SELECT split, column_name, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min, "
    "quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, "
    "max(x) AS max FROM long GROUP BY ALL")
COLUMN_STATS_SQL = COLUMN_STATS_SQL.replace("\n,\nlong", ",\nlong")

BIN_EDGES_SQL = with_clean(
    "SELECT person_id, CAST(CASE WHEN hours_per_week IS NULL OR hours_per_week <= 0 THEN -1 "
    "WHEN hours_per_week <= 20 THEN 0 WHEN hours_per_week <= 40 THEN 1 WHEN hours_per_week <= 60 THEN 2 "
    "ELSE 3 END AS INTEGER) AS hours_code FROM clean")

BIN_QUANTILE_SQL = with_clean(
    ",\n" + ",\n".join(
        f"e{q} AS (SELECT quantile_cont(age, [{', '.join(f'{i}/{q}' for i in range(1, q))}]) AS e "
        f"FROM clean WHERE split = 'train' AND age IS NOT NULL)" for q in (4, 6, 7))
    + "\n" + " UNION ALL ".join(
        f"SELECT person_id, {q} AS q, CAST(CASE WHEN age IS NULL THEN -1 ELSE "
        f"len(list_filter((SELECT e FROM e{q}), lambda x: age > x)) END AS INTEGER) AS code FROM clean"
        for q in (4, 6, 7)))

COUNT_ENCODE_SQL = with_clean(
    ",\nc AS (SELECT native_country, count(*) AS n FROM clean WHERE split = 'train' AND native_country IS NOT NULL "
    "GROUP BY 1)\nSELECT person_id, coalesce(n, 0)::BIGINT AS country_count FROM clean LEFT JOIN c USING (native_country)")
COUNT_ENCODE_SQL = COUNT_ENCODE_SQL.replace("\n,\nc AS", ",\nc AS")

TARGET_ENCODE_SQL = with_clean(
    ",\nm AS (SELECT native_country, avg(income_over_50k) AS m FROM clean WHERE split = 'train' "
    "AND native_country IS NOT NULL GROUP BY 1)\n"
    "SELECT person_id, CASE WHEN native_country IS NULL THEN NULL ELSE coalesce(m, (SELECT avg(income_over_50k) "
    "FROM clean WHERE split = 'train')) END AS country_mean FROM clean LEFT JOIN m USING (native_country)")
TARGET_ENCODE_SQL = TARGET_ENCODE_SQL.replace("\n,\nm AS", ",\nm AS")

LUMP_RARE_SQL = with_clean(
    ",\ntop AS (SELECT native_country FROM clean WHERE split = 'train' AND native_country IS NOT NULL "
    "GROUP BY 1 ORDER BY count(*) DESC, native_country LIMIT 5)\n"
    "SELECT person_id, CASE WHEN native_country IS NULL THEN NULL WHEN native_country IN (SELECT * FROM top) "
    "THEN native_country ELSE 'Other' END AS country FROM clean")
LUMP_RARE_SQL = LUMP_RARE_SQL.replace("\n,\ntop AS", ",\ntop AS")

STANDARDIZE_SQL = with_clean(
    ",\nlong AS (" + " UNION ALL ".join(
        f"SELECT person_id, split, '{c}' AS feature, {c}::DOUBLE AS x FROM clean" for c in _NUMS) + "),\n"
    "st AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS s FROM long WHERE split = 'train' GROUP BY 1)\n"
    "SELECT person_id, feature, CASE WHEN x IS NULL THEN NULL WHEN s IS NULL OR s = 0 THEN 0.0 "
    "ELSE (x - m) / s END AS z FROM long JOIN st USING (feature)")
STANDARDIZE_SQL = STANDARDIZE_SQL.replace("\n,\nlong", ",\nlong")

IMPUTE_NULL_MODE_SQL = with_clean(
    ",\n" + ",\n".join(
        f"mode_{c} AS (SELECT {c} AS v FROM clean WHERE split = 'train' AND {c} IS NOT NULL GROUP BY 1 "
        f"ORDER BY count(*) DESC, {c} LIMIT 1)" for c in ["workclass", "occupation", "native_country"])
    + "\nSELECT person_id, " + ", ".join(
        f"coalesce({c}, (SELECT v FROM mode_{c})) AS {c}" for c in ["workclass", "occupation", "native_country"])
    + ", income_over_50k FROM clean")
IMPUTE_NULL_MODE_SQL = IMPUTE_NULL_MODE_SQL.replace("\n,\nmode_", ",\nmode_", 1)

TRANSFORM_SPLITS_SQL = with_clean(
    ",\ntr AS (SELECT avg(age) AS m, stddev_pop(age) AS s FROM clean WHERE split = 'train'),\n"
    "al AS (SELECT avg(age) AS m, stddev_pop(age) AS s FROM clean),\n"
    "ps AS (SELECT split, avg(age) AS m, stddev_pop(age) AS s FROM clean GROUP BY 1),\n"
    "z AS (SELECT person_id, 'train' AS scope, age, m, s FROM clean, tr UNION ALL "
    "SELECT person_id, 'all', age, m, s FROM clean, al UNION ALL "
    "SELECT person_id, 'per_split', age, m, s FROM clean JOIN ps USING (split))\n"
    "SELECT person_id, scope, CASE WHEN age IS NULL THEN NULL WHEN s IS NULL OR s = 0 THEN 0.0 "
    "ELSE (age - m) / s END AS z FROM z")
TRANSFORM_SPLITS_SQL = TRANSFORM_SPLITS_SQL.replace("\n,\ntr AS", ",\ntr AS")

DICTIONARY_ENCODE_SQL = with_clean(
    ",\ncells AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS feature, {c} AS value FROM clean WHERE {c} IS NOT NULL" for c in _CATS) + ")\n"
    "SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code "
    "FROM cells")
DICTIONARY_ENCODE_SQL = DICTIONARY_ENCODE_SQL.replace("\n,\ncells", ",\ncells")

DICTIONARY_DECODE_SQL = with_clean(
    "\n" + " UNION ALL ".join(f"SELECT person_id, '{c}' AS feature, {c} AS value FROM clean" for c in _CATS))

_ORD = ["workclass", "education", "marital_status", "relationship", "race"]
ORDINAL_ENCODE_SQL = with_clean(
    ",\nlong AS (" + " UNION ALL ".join(
        f"SELECT person_id, '{c}' AS feature, {c} AS value FROM clean" for c in _ORD) + ")\n"
    "SELECT person_id, l.feature, CAST(CASE WHEN value IS NULL THEN coalesce((SELECT position FROM level_orders o "
    "WHERE o.feature = l.feature AND o.level = '?'), -1) ELSE (SELECT position FROM level_orders o "
    "WHERE o.feature = l.feature AND o.level = l.value) END AS INTEGER) AS code FROM long l")
ORDINAL_ENCODE_SQL = ORDINAL_ENCODE_SQL.replace("\n,\nlong", ",\nlong")

_NOMINALS = ["workclass", "marital_status", "occupation", "relationship", "race", "sex"]
ONE_HOT_SQL = with_clean(
    ",\nlevels AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS col, {c} AS level FROM clean WHERE {c} IS NOT NULL" for c in _NOMINALS) + "),\n"
    "cells AS (" + " UNION ALL ".join(
        f"SELECT person_id, '{c}' AS col, {c} AS v FROM clean" for c in _NOMINALS) + ")\n"
    "SELECT person_id, col || '_' || level AS indicator, CAST(coalesce(v = level, false) AS INTEGER) AS value "
    "FROM cells JOIN levels USING (col)")
ONE_HOT_SQL = ONE_HOT_SQL.replace("\n,\nlevels", ",\nlevels")

MISSING_REPORT_SQL = (
    "WITH d AS (SELECT * FROM income_rows QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY received_at) = 1),\n"
    "long AS (" + " UNION ALL ".join(
        (f"SELECT split, '{c}' AS column_name, CASE WHEN {c} IS NULL OR trim({c}) = '?' THEN 1 ELSE 0 END AS m FROM d"
         if c in _CATS else f"SELECT split, '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 1 ELSE 0 END AS m FROM d")
        for c in ["person_id", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                  "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
                  "native_country", "received_at"]) + "),\n"
    "per AS (SELECT split, column_name, count(*) AS n_rows, sum(m)::BIGINT AS n_missing FROM long GROUP BY ALL)\n"
    "SELECT split, column_name, n_rows, n_missing, n_missing / n_rows AS share FROM per UNION ALL "
    "SELECT split, '*', max(n_rows), sum(n_missing)::BIGINT, sum(n_missing) / max(n_rows) FROM per GROUP BY split")
