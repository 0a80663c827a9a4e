"""Jobs over the card accounts: the pairwise correlation matrix and the
principal-component projection of the amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.operators import pca, profile
from tablearn.sources.tables import read_table

NUMERIC = ["limit_bal", "sex", "education", "marriage", "age", "pay_0", "pay_2", "pay_3", "pay_4", "pay_5",
           "pay_6", "bill_amt1", "bill_amt2", "bill_amt3", "bill_amt4", "bill_amt5", "bill_amt6",
           "pay_amt1", "pay_amt2", "pay_amt3", "pay_amt4", "pay_amt5", "pay_amt6",
           "default_payment_next_month"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every column pair on pairwise-complete rows, one aggregation."""
    return profile.correlation_matrix(read_table(spark, data_dir, "credit_accounts"), NUMERIC)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count({a} + {b}) >= 2 AND "
    f"stddev_pop({a}::DOUBLE) FILTER (WHERE {b} IS NOT NULL) > 0 AND "
    f"stddev_pop({b}::DOUBLE) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r, "
    f"count({a} + {b}) AS n FROM credit_accounts"
    for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:])


AMOUNTS = ["limit_bal", "age", "bill_amt1", "bill_amt2", "bill_amt3", "bill_amt4", "bill_amt5", "bill_amt6",
           "pay_amt1", "pay_amt2", "pay_amt3", "pay_amt4", "pay_amt5", "pay_amt6"]


def pca_project(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Accounts projected on the top three principal components of the centred amounts."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    mean, cov, _ = pca.covariance(accounts, AMOUNTS)
    comps = pca.components(cov, k)
    pcs = pca.project(AMOUNTS, mean, comps)
    return accounts.select("account_id", *[c.alias(f"pc{j + 1}") for j, c in enumerate(pcs)])
