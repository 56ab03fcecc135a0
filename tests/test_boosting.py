"""Boosted trees: what they learn, when they stop, and features built once for each job."""

import numpy as np
import pytest

from riskloom.operators import training
from riskloom.plans import models


@pytest.mark.parametrize("job", [models.score_transactions, models.retrain_model])
def test_a_job_builds_its_features_once(spark, sf0001, monkeypatch, job):
    built, features, fit, validate = [], models.features, training.fit_with_patience, training.cross_validate
    monkeypatch.setattr(models, "features", lambda *a: built.append(a) or features(*a))
    monkeypatch.setattr(training, "fit_with_patience", lambda rows, held: fit(rows, held, most=2))
    monkeypatch.setattr(training, "cross_validate", lambda train, folds: validate(train, folds, rounds=1))
    monkeypatch.setattr(training.ModelCache, "_models", {})
    assert job(spark, sf0001).count() > 0
    assert len(built) == 1
