"""The per-symbol elastic net: exact optimum, agreement with MLlib, and
the saved model table."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from barcast.plans.training import fit_examples, train_split_models


def examples(spark, n=400, seed=3, symbols=("A", "B")):
    rng = np.random.default_rng(seed)
    rows = []
    for s_i, sym in enumerate(symbols):
        price = 100.0 + 50 * s_i
        for i in range(n):
            price += rng.normal(0, 1)
            o, c = price + rng.normal(0, 0.3), price + rng.normal(0, 0.3)
            h, lo = max(o, c) + abs(rng.normal(0, 0.2)), min(o, c) - abs(rng.normal(0, 0.2))
            rows.append((i + s_i * n, sym, i * 300, o, h, lo, c, price + rng.normal(0, 0.5)))
    return spark.createDataFrame(rows, "line_id long, symbol string, time_s long, open double, high double, "
                                       "low double, close double, label double")


def objective(x, y, coef, intercept):
    mu, sd = x.mean(0), x.std(0)
    sy = y.std()
    w = coef * sd / sy
    R = np.corrcoef(x, rowvar=False)
    r = np.array([np.cov(x[:, j], y, bias=True)[0, 1] / (sd[j] * sy) for j in range(x.shape[1])])
    lam = 0.3 / sy
    return 0.5 * w @ R @ w - r @ w + lam * (0.8 * np.abs(w).sum() + 0.1 * w @ w)


def test_exact_fit_is_the_minimum(spark):
    df = examples(spark)
    fitted = {r.symbol: r for r in fit_examples(df).collect()}
    pdf = df.toPandas()
    rng = np.random.default_rng(0)
    for sym, row in fitted.items():
        part = pdf[pdf.symbol == sym]
        x, y = part[["open", "high", "low", "close"]].to_numpy(), part["label"].to_numpy()
        coef = np.array(row.coefficients)
        best = objective(x, y, coef, row.intercept)
        assert abs(best - row.objective) <= 1e-9 * max(1.0, abs(best))
        for _ in range(200):
            trial = coef + rng.normal(0, 1e-3, 4)
            assert objective(x, y, trial, row.intercept) >= best - 1e-12
        assert abs(row.intercept - (y.mean() - coef @ x.mean(0))) < 1e-9


def test_agrees_with_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    df = examples(spark, symbols=("A",))
    ours = fit_examples(df).first()
    data = VectorAssembler(inputCols=["open", "high", "low", "close"], outputCol="features").transform(df)
    model = LinearRegression(maxIter=500, regParam=0.3, elasticNetParam=0.8, tol=1e-12,
                             labelCol="label").fit(data)
    pdf = df.toPandas()
    x, y = pdf[["open", "high", "low", "close"]].to_numpy(), pdf["label"].to_numpy()
    theirs = objective(x, y, model.coefficients.toArray(), model.intercept)
    assert ours.objective <= theirs + 1e-7 * abs(theirs)
    pred_ours = x @ np.array(ours.coefficients) + ours.intercept
    pred_theirs = x @ model.coefficients.toArray() + model.intercept
    assert np.max(np.abs(pred_ours - pred_theirs)) < 1e-2


def test_constant_label_and_feature(spark):
    df = spark.createDataFrame([(i, "A", i, 1.0, float(i), float(i % 3), float(i), 5.0) for i in range(10)],
                               "line_id long, symbol string, time_s long, open double, high double, "
                               "low double, close double, label double")
    row = fit_examples(df).first()
    assert row.coefficients == [0.0, 0.0, 0.0, 0.0] and row.intercept == 5.0


def test_split_training_reports_test_rmse(spark):
    df = examples(spark)
    models = {r.symbol: r for r in train_split_models(df).collect()}
    pdf = df.toPandas()
    from barcast.operators.history import split_flag
    flags = dict(df.select("line_id", split_flag(42, F.col("symbol"), F.col("time_s"))).collect())
    for sym, m in models.items():
        part = pdf[pdf.symbol == sym]
        test = part[part.line_id.map(flags)]
        pred = test[["open", "high", "low", "close"]].to_numpy() @ np.array(m.coefficients) + m.intercept
        rmse = float(np.sqrt(np.mean((pred - test["label"].to_numpy()) ** 2)))
        assert m.n_train + m.n_test == len(part)
        assert abs(m.rmse - rmse) < 1e-6 * max(1.0, rmse)
