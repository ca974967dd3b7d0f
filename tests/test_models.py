"""Listener models: segment consistency, probability ranges and reported AUC."""

import numpy as np

from playmart import jobs
from playmart.plans import models


def test_segments_are_nearest_own_mean(spark, sf001):
    rows = jobs.listener_segments(spark, sf001).collect()
    x = np.array([[r.plays, r.listen_hours, r.sessions, r.paid_share] for r in rows], dtype=float)
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    seg = np.array([r.segment for r in rows])
    assert set(seg) == set(range(5))
    means = np.array([z[seg == j].mean(axis=0) for j in range(5)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(seg)), seg]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_churn_and_upgrade_scores(spark, sf001):
    scores, auc = models.churn_model(jobs._events(spark, sf001))
    p = [r.churn_probability for r in scores.collect()]
    assert p and all(0.0 <= v <= 1.0 for v in p)
    assert auc != auc or 0.0 <= auc <= 1.0
    up, up_auc = models.upgrade_propensity(jobs._events(spark, sf001), jobs._batch_events(spark, sf001))
    q = [r.upgrade_probability for r in up.collect()]
    assert q and all(0.0 <= v <= 1.0 for v in q)
    print("churn AUC", auc, "upgrade AUC", up_auc)
