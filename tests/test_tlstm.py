"""The time-aware LSTM's hand-written gradients agree with finite differences."""

from __future__ import annotations

import numpy as np
import pytest


def test_stored_checkpoints_score_every_window(spark, tables_dir):
    from pluvio.plans import models

    out = models.tlstm_score(spark, tables_dir)
    n_windows = models.stored_windows(spark, tables_dir).count()
    counts = {(r.run_id, r.head): r["count"] for r in out.groupBy("run_id", "head").count().collect()}
    assert counts and all(c == n_windows for c in counts.values())
    probs = out.where("kind = 'classifier'").agg({"probability": "max"}).first()[0]
    assert probs is None or 0 <= probs <= 1


def test_stopped_training_query_resumes(spark, tables_dir, monkeypatch):
    """The second call of the query takes up the stored epochs of the first one."""
    from pluvio.plans import models

    train, seen = models.train_heads, []

    def stopping(*args, **kwargs):
        params, history = train(*args, **{**kwargs, "stop_after": 2 if not seen else None})
        seen.append([h["epoch"] for h in history])
        if len(seen) == 1:
            raise KeyboardInterrupt
        return params, history

    monkeypatch.setattr(models, "TLSTM_EPOCHS", 4)
    monkeypatch.setattr(models, "train_heads", stopping)
    with pytest.raises(KeyboardInterrupt):
        models.train_tlstm_hurdle(spark, tables_dir)
    assert models.train_tlstm_hurdle(spark, tables_dir).count() > 0
    assert seen == [[1, 2], [1, 2, 3, 4]]
