"""The ridge model's Spark jobs agree with direct NumPy refits."""

import numpy as np
import pytest

from turnstile.plans import model

GRID = model.PENALTY_GRID


def _rows():
    # Invented training rows: 'Amical' alone holds the baseline competition level,
    # 'Annexe' alone holds a non-baseline venue level, and two rows share all features.
    base = [
        (1, "Championnat", "Arena", 10, 1, 900.0), (2, "Championnat", "Arena", 11, 0, 700.0),
        (3, "Championnat", "Salle", 12, 1, 500.0), (4, "Coupe", "Arena", 1, 0, 1200.0),
        (5, "Coupe", "Salle", 2, 1, 650.0), (6, "Playoffs", "Arena", 5, 1, 2100.0),
        (7, "Playoffs", "Arena", 6, 0, 1800.0), (8, "Championnat", "Salle", 3, 0, 420.0),
        (9, "Amical", "Arena", 8, 1, 300.0), (10, "Championnat", "Annexe", 4, 1, 380.0),
        (11, "Coupe", "Arena", 1, 0, 1150.0), (12, "Championnat", "Arena", 9, 1, 880.0),
    ]
    return base


def _train_df(spark, rows):
    return spark.createDataFrame(
        rows, "session_id bigint, competition_name string, venue_name string, month int, "
              "is_weekend int, y double")


def _encode(rows, levels=None):
    if levels is None:
        levels = {i: sorted({r[i] for r in rows}) for i in (1, 2)}
    x = []
    for r in rows:
        feats = [1.0 if r[1] == lvl else 0.0 for lvl in levels[1][1:]]
        feats += [1.0 if r[2] == lvl else 0.0 for lvl in levels[2][1:]]
        x.append([1.0, *feats, float(r[3]), float(r[4])])
    return np.array(x), levels


def _fit(x, y, a):
    p = np.eye(x.shape[1])
    p[0, 0] = 0.0
    return np.linalg.solve(x.T @ x + a * p, x.T @ y)


def _loo_mse(rows, a):
    errs = []
    for i in range(len(rows)):
        x, _ = _encode(rows)
        y = np.array([r[5] for r in rows])
        keep = [j for j in range(len(rows)) if j != i]
        beta = _fit(x[keep], y[keep], a)
        errs.append((y[i] - x[i] @ beta) ** 2)
    return float(np.mean(errs))


def test_gram_of_many_venues(spark):
    rows = [(i, "Coupe" if i % 3 else "Amical", f"V{i % 500:03}", i % 12 + 1, i % 2, float(i)) for i in range(1000)]
    train = _train_df(spark, rows)
    g, b, n = model.gram(train, model.fit_encoding(train))
    z, _ = _encode(rows)
    y = np.array([r[5] for r in rows])
    assert n == 1000 and np.allclose(g, z.T @ z) and np.allclose(b, z.T @ y)


def test_ridge_fit_matches_numpy(spark):
    rows = _rows()
    got = {r["term"]: r["coefficient"] for r in model.ridge_fit(_train_df(spark, rows), 1.0).collect()}
    x, levels = _encode(rows)
    beta = _fit(x, np.array([r[5] for r in rows]), 1.0)
    terms = ["intercept", *[f"competition_name={lv}" for lv in levels[1][1:]],
             *[f"venue_name={lv}" for lv in levels[2][1:]], "month", "is_weekend"]
    assert list(got) == terms or set(got) == set(terms)
    for t, b in zip(terms, beta):
        assert got[t] == pytest.approx(b, rel=1e-9, abs=1e-6)


def test_penalty_search_matches_refits(spark):
    rows = _rows()
    got = {r["alpha"]: (r["loo_mse"], r["chosen"]) for r in model.penalty_search(_train_df(spark, rows)).collect()}
    assert len(got) == 30
    expected = {a: _loo_mse(rows, a) for a in GRID}
    for a in GRID:
        assert got[a][0] == pytest.approx(expected[a], rel=1e-7)
    best = min(GRID, key=lambda a: (expected[a], a))
    assert [a for a, (_, c) in got.items() if c] == [best]


def _nested(rows):
    preds = {}
    for i, held in enumerate(rows):
        rest = [r for j, r in enumerate(rows) if j != i]
        alpha = min(GRID, key=lambda a: (_loo_mse(rest, a), a))
        x, levels = _encode(rest)
        beta = _fit(x, np.array([r[5] for r in rest]), alpha)
        xi, _ = _encode([held], levels)
        preds[held[0]] = (float(xi[0] @ beta), alpha)
    return preds


def test_nested_loo_matches_refits(spark):
    rows = _rows()
    got = {r["session_id"]: (r["predicted"], r["alpha"], r["actual"])
           for r in model.nested_loo_predictions(_train_df(spark, rows)).collect()}
    expected = _nested(rows)
    assert set(got) == set(expected)
    for sid, (p, a) in expected.items():
        assert got[sid][1] == pytest.approx(a)
        assert got[sid][0] == pytest.approx(p, rel=1e-7, abs=1e-6)


def test_validation_metrics(spark):
    preds = spark.createDataFrame([(1, 10.0, 12.0), (2, 20.0, 17.0), (3, 30.0, 30.0)],
                                  "session_id bigint, actual double, predicted double")
    r = model.validation_metrics(preds).first()
    e = np.array([-2.0, 3.0, 0.0])
    y = np.array([10.0, 20.0, 30.0])
    assert r["n"] == 3
    assert r["mae"] == pytest.approx(np.mean(np.abs(e)))
    assert r["r2"] == pytest.approx(1 - np.sum(e ** 2) / np.sum((y - y.mean()) ** 2))
    assert r["mae_pct_of_mean"] == pytest.approx(np.mean(np.abs(e)) / y.mean() * 100)
    flat = spark.createDataFrame([(1, 5.0, 4.0), (2, 5.0, 6.0)], "session_id bigint, actual double, predicted double")
    assert model.validation_metrics(flat).first()["r2"] is None


def test_score_treats_unseen_and_baseline_levels_as_zero(spark):
    coefs = {"intercept": 100.0, "competition_name=Coupe": 10.0, "venue_name=Salle": -5.0,
             "month": 2.0, "is_weekend": 7.0}
    df = spark.createDataFrame(
        [(1, "Coupe", "Salle", 3, 1), (2, "Inconnue", "Arena", 1, 0), (3, None, "Salle", 1, 0),
         (4, "Coupe", "Salle", 600, 0)],
        "scenario_id bigint, competition_name string, venue_name string, month int, is_weekend int")
    got = {r["scenario_id"]: r["predicted_revenue"] for r in model.score(df, coefs).collect()}
    assert got[1] == pytest.approx(100 + 10 - 5 + 6 + 7)
    assert got[2] == pytest.approx(102.0)
    assert got[3] is None
    assert got[4] == pytest.approx(1305.0)
