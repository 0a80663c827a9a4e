"""Trial settings as one row per parameter."""

import json
import math
import random

from tablearn.plans.trial_jobs import latest_per_key, params_long, search_ranges


def _settings(spark, texts):
    rows = [("s", i, None, text) for i, text in enumerate(texts)]
    return params_long(spark.createDataFrame(rows, "study string, trial_number int, fold int, params_json string"))


def test_values_keep_their_text_and_kind(spark):
    text = r'{"rate": 0.000675, "five": "5", "yes": "true", "on": true, "one": 1.0, "n": -3, "s": "x:1, \"2\"", "z": null}'
    params, quarantine = _settings(spark, [text])
    assert {r.param: (r.value, r.kind) for r in params.collect()} == {
        "rate": ("0.000675", "float"), "five": ("5", "string"), "yes": ("true", "string"), "on": ("true", "bool"),
        "one": ("1.0", "float"), "n": ("-3", "int"), "s": ('x:1, "2"', "string"), "z": ("null", "string")}
    assert quarantine.count() == 0


def test_anything_but_one_object_is_set_aside(spark):
    bad = ['{"a":1} x', '{"a":1} {"b":2}', '{"a":1}, {"b":2}', '{"a":1}] {}', "[1]", '{"a":}', "", None]
    params, quarantine = _settings(spark, bad + [' {"a": 7 } '])
    assert [(r.trial_number, r.value) for r in params.collect()] == [(len(bad), "7")]
    assert sorted(r.trial_number for r in quarantine.collect()) == list(range(len(bad)))


def plain_ranges(trials):
    """``trials``: mean score and settings by study and number."""
    out = {}
    for family in {study.split("_")[0] for study, _ in trials}:
        mine = {key: trial for key, trial in trials.items() if key[0].split("_")[0] == family}
        scores = sorted((score for score, _ in mine.values()), reverse=True)
        last = scores[math.ceil(len(scores) / 10) - 1]
        top = min(key for key, (score, _) in mine.items() if score >= scores[0] - 1e-12)
        good = [settings for score, settings in mine.values() if score >= last - 1e-12]
        for param in {p for settings in good for p in settings}:
            held, tried = ([s[param] for s in group if param in s] for group in (good, [s for _, s in mine.values()]))
            out[family, param] = (min(held), max(held), min(tried), max(tried), mine[top][1].get(param), len(held))
    return out


def test_search_ranges_match_plain_loop(spark):
    rng = random.Random(7)
    trials, log = {}, []
    for study, n in (("gbt_a", 23), ("gbt_b", 9), ("logit", 4)):
        for i in range(n):
            settings = {p: rng.choice([0.5, 2, 3.25, -1]) for p in ("rate", "depth", "c") if rng.random() < 0.8}
            scores = [rng.choice([0.5, 0.75, 0.875]) for _ in range(2)]
            trials[study, i] = (sum(scores) / 2, settings)
            log += [(study, i, fold, len(log) + fold, json.dumps(settings | {"kind": "x"}), 0.5, s, "COMPLETE", 5) for fold, s in enumerate(scores)]
    log += [("gbt_a", 99, 0, 900, '{"rate": 1000}', 0.5, None, "FAIL", 5)] + log[:7]
    table = spark.createDataFrame(log, "study string, trial_number int, fold int, trial_row_id long, params_json string, train_score double, "
                                       "test_score double, state string, finished_at long")
    got = {(r["family"], r["param"]): tuple(r)[2:] for r in search_ranges(latest_per_key(table)).collect()}
    assert got == plain_ranges(trials)
