"""Feature recipes and mutual-information ranking checked with pandas over
the clean survey rows of the small and odd tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablearn.operators import features as fe
from tablearn.plans import recipe_jobs as rj
from tablearn.session import source_path
from tablearn.sources.ingest import income_clean_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recipe_categorical_by_hand(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    clean = income_clean_table(spark, data_dir).toPandas()
    got = rj.recipe_categorical(spark, data_dir).toPandas().set_index("person_id").sort_index()
    assert len(got) == len(clean) and got.index.is_unique

    train = clean[clean["split"] == "train"]
    means = train.dropna(subset=["native_country"]).groupby("native_country")["income_over_50k"].mean()
    overall = train["income_over_50k"].mean()
    country = clean["native_country"].map(lambda c: None if c is None else means.get(c, overall)).astype(float)
    std = country.std(ddof=0)
    expected = ((country - country.mean()) / std) if std > 0 else country * 0
    expected.index = clean["person_id"]
    both = pd.concat([got["country"], expected.rename("e")], axis=1)
    assert ((both["country"] - both["e"]).abs().fillna(0) < 1e-9).all()
    assert (both["country"].isna() == both["e"].isna()).all()

    hours = clean.set_index("person_id")["hours_per_week"]
    bins = hours.map(lambda h: -1 if h is None or (isinstance(h, float) and math.isnan(h)) or h <= 0
                     else 0 if h <= 20 else 1 if h <= 40 else 2 if h <= 60 else 3)
    assert (got["hours_code"] == bins.reindex(got.index)).all()
    for c in rj.NOMINALS:
        raw = clean.set_index("person_id")[c].reindex(got.index)
        assert (got[c] == raw.fillna("nan")).all()


def test_recipe_interactions_terms(spark, small_dir):
    got = rj.recipe_interactions(spark, small_dir).toPandas()
    inputs = rj.INTERACTION_INPUTS
    names = {"1", *inputs} | {f"{a} {b}" for i, a in enumerate(inputs) for b in inputs[i + 1:]}
    assert len(names) == 16
    terms = got[got["feature"].isin(names)]
    per_person = terms.groupby("person_id")["feature"].nunique()
    assert (per_person == 16).all()
    assert (terms[terms["feature"] == "1"]["value"] == 0).all()
    for name, grp in terms.groupby("feature"):
        vals = grp["value"].dropna()
        if name != "1" and len(vals) and vals.std(ddof=0) > 0:
            assert abs(vals.mean()) < 1e-9
            assert abs(vals.std(ddof=0) - 1) < 1e-9


def test_mutual_information_by_hand(spark, small_dir):
    clean = income_clean_table(spark, small_dir)
    train_sp = clean.where("split = 'train'")
    train = train_sp.toPandas()
    codes = {}
    for c in rj.MI_BINNED:
        _, edges = fe.fit_distinct_quantile_bins(train_sp, c, 7)
        inner = edges[1:-1]
        codes[c] = train[c].map(lambda x: -1 if pd.isna(x) else sum(1 for e in inner if x > e))
    got = {r["feature"]: (r["mi"], r["rank"]) for r in rj.rank_mutual_information(spark, small_dir).collect()}
    y = train["income_over_50k"]
    mis = {}
    for c in rj.MI_LEVELS + rj.MI_BINNED:
        x = codes[c] if c in codes else train[c].fillna("\u0000null")
        joint = pd.crosstab(x, y).to_numpy().astype(float)
        p = joint / joint.sum()
        px, py = p.sum(axis=1, keepdims=True), p.sum(axis=0, keepdims=True)
        nz = p > 0
        mis[c] = float((p[nz] * np.log(p[nz] / (px @ py)[nz])).sum())
        assert abs(got[c][0] - mis[c]) < 1e-9
    order = sorted(mis, key=lambda c: (-round(mis[c], 12), (rj.MI_LEVELS + rj.MI_BINNED).index(c)))
    assert [c for c in sorted(got, key=lambda c: got[c][1])] == order


def _stored(spark, data_dir, name):
    """The stored feature tables of a recipe in long form, by the names stored with them."""
    folder = source_path(spark, data_dir, "recipes", name)
    columns = spark.read.parquet(f"{folder}/stats").where("step = 'column'").orderBy(F.col("level").cast("int")).collect()
    rows = spark.read.parquet(f"{folder}/features").select("person_id", "x").collect()
    assert len({r["person_id"] for r in rows}) == len(rows)  # one row per person
    return {(r["person_id"], c["feature"]): v for r in rows for c, v in zip(columns, r["x"], strict=True)}


def test_stored_interactions_have_a_row_per_person(spark, small_dir):
    got = rj.recipe_interactions(spark, small_dir).collect()
    assert {(r["person_id"], r["feature"]): r["value"] for r in got} == _stored(spark, small_dir, "interactions")


def test_stored_dummies_have_a_row_per_person(spark, small_dir):
    got = rj.recipe_dummies(spark, small_dir).collect()
    assert {(r["person_id"], r["feature"]): r["value"] for r in got} == _stored(spark, small_dir, "dummies")


def test_stored_imputed_features_have_a_row_per_person(spark, small_dir):
    got = rj.recipe_imputed(spark, small_dir)
    assert got.columns == ["person_id", "split", "feature", "value", "label"]
    assert {(r["person_id"], r["feature"]): r["value"] for r in got.collect()} == _stored(spark, small_dir, "imputed")
