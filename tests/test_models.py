"""Learning jobs, measured on orders held out of training."""

from __future__ import annotations

from starmart.plans import jobs


def test_review_model_beats_base_rate_on_held_out(spark, sf01):
    pdf = jobs.review_score_model(spark, sf01).toPandas()
    assert len(pdf) > 100
    assert pdf["p_low_review"].between(0.0, 1.0).all()
    base = pdf["is_low_review"].mean()
    brier_model = ((pdf["p_low_review"] - pdf["is_low_review"]) ** 2).mean()
    brier_base = ((base - pdf["is_low_review"]) ** 2).mean()
    assert brier_model < brier_base


def test_delivery_model_not_worse_than_mean_on_held_out(spark, sf01):
    pdf = jobs.delivery_time_model(spark, sf01).toPandas()
    assert len(pdf) > 100
    mae_model = (pdf["actual_days"] - pdf["predicted_days"]).abs().mean()
    mae_base = (pdf["actual_days"] - pdf["actual_days"].mean()).abs().mean()
    assert mae_model <= mae_base * 1.05
