"""Measures that must agree with each other."""
from tablearn.plans import score_jobs


def test_error_and_accuracy_cover_the_same_rows(spark, odd_dir):
    errors = {r.model_tag: (r.error, r.n) for r in score_jobs.error_rate(spark, odd_dir).collect()}
    report = score_jobs.classification_report(spark, odd_dir).where("entry = 'accuracy'").collect()
    assert errors.keys() == {r.model_tag for r in report}
    for r in report:
        error, n = errors[r.model_tag]
        assert n == r.support and abs(error + r.precision - 1) < 1e-12
