"""Models handed over by files: model directories, tuning, promotion, and the whole
way from landed files to documents."""

import json
import os

import numpy as np
import pytest

from barcast.operators import scoring
from barcast.plans import training


@pytest.fixture()
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


def descent(x, y, reg, mix):
    """The elastic net over standardised columns, one coefficient at a time."""
    spread = x.std(0)
    z, target, w = (x - x.mean(0)) / np.where(spread > 0, spread, 1), (y - y.mean()) / y.std(), np.zeros(x.shape[1])
    size = reg / y.std()
    for _ in range(20000):
        before = w.copy()
        for j in np.flatnonzero(spread > 0):
            part = z[:, j] @ (target - z @ w + z[:, j] * w[j]) / len(y)
            w[j] = np.sign(part) * max(abs(part) - size * mix, 0) / (1 + size * (1 - mix))
        if np.abs(w - before).max() < 1e-11:
            break
    weights = w * y.std() / np.where(spread > 0, spread, 1)
    return weights, y.mean() - weights @ x.mean(0)


def test_tuned_penalties_have_the_least_error_on_the_newest_examples(spark, small):
    report = {r.symbol: r for r in training.tune_symbol_models(spark, small).collect()}
    examples = training.label_next_close(spark, small).toPandas().sort_values(["time_s", "line_id"])
    sizes = examples.groupby("symbol").size()
    assert set(report) == set(sizes[sizes >= 10].index)
    for symbol in sorted(report)[:3]:
        rows = examples[examples.symbol == symbol]
        x, y, held = rows[["open", "high", "low", "close"]].to_numpy(), rows["label"].to_numpy(), len(rows) // 5
        errors = {}
        for pair in training.PENALTIES:
            weights, intercept = descent(x[:-held], y[:-held], *pair)
            errors[pair] = np.sqrt(np.mean((x[-held:] @ weights + intercept - y[-held:]) ** 2))
        row = report[symbol]
        assert (row.n_train, row.n_validation) == (len(rows) - held, held)
        assert row.rmse == pytest.approx(min(errors.values()), rel=1e-3)
        assert row.default_rmse == pytest.approx(errors[0.3, 0.8], rel=1e-3)
        assert errors[row.reg_param, row.elastic_net_param] <= min(errors.values()) * 1.001


def test_better_models_are_promoted_once(spark, small, tmp_path):
    registry = str(tmp_path / "registry")
    before = spark.read.parquet(f"{small}/model_registry.parquet").cache()
    before.write.parquet(registry)
    report = {r.symbol: r for r in training.promote_retrained_models(spark, small, registry).collect()}
    after = spark.read.parquet(registry).cache()
    promoted = {s for s, r in report.items() if r.promoted}
    assert promoted and before.exceptAll(after).isEmpty() and after.count() == before.count() + len(promoted)
    assert after.count() == after.select("model_id").distinct().count()
    old = {r.symbol: r for r in scoring.latest_models(before).collect()}
    new = {r.symbol: r for r in scoring.latest_models(after).collect()}
    assert {s for s in new if new[s] != old.get(s)} == promoted
    assert all(new[s].version == report[s].new_version for s in promoted)
    again = training.promote_retrained_models(spark, small, registry)
    assert again.where("promoted").isEmpty() and spark.read.parquet(registry).count() == after.count()
