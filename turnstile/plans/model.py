"""Ridge regression of match revenue, validated by exact (nested) leave-one-out.

Features: competition and venue one-hot encoded with the alphabetically first
level dropped (an unseen level is all zeros), plus month and weekend flag as
plain numbers. The intercept is not penalised. The loss at penalty ``a`` is
``sum((y - b0 - x.w)^2) + a * sum(w^2)`` on unscaled features.

Everything that grows with the data is a Spark aggregate: one pass gives
``ZᵀZ`` and ``Zᵀy``; only the (p+1)×(p+1) solve runs on the driver, as in
MLlib's normal-equation solver. Leave-one-out errors use the hat-matrix
identity ``e_i / (1 - h_ii)`` at every penalty in one pass. Nested
leave-one-out groups training rows into cells of equal features: pairs of cells,
whose number the feature domain bounds, give what every row then needs.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import difference_text, money_text
from turnstile.operators import lookup_join

CATEGORICAL = ("competition_name", "venue_name")
NUMERIC = ("month", "is_weekend")
# Penalty grid: 30 values spaced evenly in log scale from 0.01 to 1000.
PENALTY_GRID = [float(10 ** (-2 + 5 * k / 29)) for k in range(30)]


def training_rows(history: DataFrame) -> DataFrame:
    """Matches with every feature and the target known; ``y`` is total revenue."""
    needed = [*CATEGORICAL, *NUMERIC, "total_revenue"]
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return history.where(cond).select(
        "session_id", *CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.col("total_revenue").cast("double").alias("y"))


@dataclass(frozen=True)
class Encoding:
    """Levels of each categorical feature, sorted by code point; the first is the baseline."""
    levels: dict

    @property
    def columns(self) -> list[str]:
        cols = [f"{c}={lvl}" for c in CATEGORICAL for lvl in self.levels.get(c, [])[1:]]
        return cols + list(NUMERIC)

    def design(self) -> list[Column]:
        """Design columns in ``columns`` order (no intercept)."""
        out = []
        for c in CATEGORICAL:
            for lvl in self.levels.get(c, [])[1:]:
                out.append((F.col(c) == F.lit(lvl)).cast("double"))
        out += [F.col(c).cast("double") for c in NUMERIC]
        return out


def fit_encoding(train: DataFrame) -> Encoding:
    """Distinct levels of the fitting rows, in one pass (a bounded domain, so it is collected)."""
    row = train.agg(*[F.collect_set(c).alias(c) for c in CATEGORICAL]).first()
    return Encoding({c: sorted(row[c] or []) for c in CATEGORICAL})


def _with_design(train: DataFrame, enc: Encoding) -> tuple[DataFrame, list[str]]:
    names = [f"z{j}" for j in range(len(enc.columns) + 1)]
    cols = [F.lit(1.0).alias("z0")] + [c.alias(f"z{j + 1}") for j, c in enumerate(enc.design())]
    return train.select("session_id", "y", *CATEGORICAL, *NUMERIC, *cols), names


def gram(train: DataFrame, enc: Encoding) -> tuple[np.ndarray, np.ndarray, int]:
    """``ZᵀZ``, ``Zᵀy`` and the row count, from one distributed aggregate.

    A design row has one entry other than zero for each feature, however many
    levels there are. Only products of such entries are summed.
    """
    q = len(enc.columns) + 1
    entries, before = [(F.lit(0), F.lit(1.0))], 1
    for c in CATEGORICAL:
        levels = enc.levels.get(c, [])[1:]
        if levels:
            level = F.array_position(F.array(*map(F.lit, levels)), F.col(c))
            entries.append((level + (before - 1), F.when(level > 0, 1.0)))
        before += len(levels)
    entries += [(F.lit(before + i), F.col(c)) for i, c in enumerate(NUMERIC)] + [(F.lit(q), F.col("y"))]
    cells = F.array(*[F.struct(at.cast("int").alias("at"), v.cast("double").alias("v")) for at, v in entries])
    sums = (
        train.select(F.filter(cells, lambda e: e["v"] != 0).alias("cells"))
        .select("cells", F.explode("cells").alias("a")).select("a", F.explode("cells").alias("b"))
        .where("a.at <= b.at").groupBy(F.col("a.at").alias("j"), F.col("b.at").alias("k"))
        .agg(F.sum(F.col("a.v") * F.col("b.v")).alias("total")).collect()
    )
    g = np.zeros((q + 1, q + 1))
    for j, k, total in sums:
        g[j, k] = g[k, j] = total
    return g[:q, :q], g[:q, q], int(g[0, 0])


def solve(g: np.ndarray, b: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of the penalised normal matrix and the coefficients at ``alpha``."""
    p = np.eye(len(b))
    p[0, 0] = 0.0
    inv = np.linalg.pinv(g + alpha * p)
    return inv, inv @ b


_MODELS_TYPE = "array<struct<alpha:double,beta:array<double>,inv:array<double>>>"


def _models(g, b, alphas) -> Column:
    """Every penalty's (alpha, beta, flattened inverse) as one constant column.

    The values travel as one JSON text (doubles round-trip exactly), which keeps
    the plan small however many penalties and design columns there are.
    """
    items = []
    for a in alphas:
        inv, beta = solve(g, b, a)
        items.append({"alpha": float(a), "beta": [float(v) for v in beta],
                      "inv": [float(v) for v in inv.ravel()]})
    return F.from_json(F.lit(json.dumps(items)), _MODELS_TYPE)


def _dot(a: Column, b: Column) -> Column:
    """Inner product of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def _matvec(flat: Column, v: Column, q: int) -> Column:
    """Product of a row-major q×q matrix (flattened) and a vector."""
    return F.transform(F.sequence(F.lit(0), F.lit(q - 1)),
                       lambda i: _dot(F.slice(flat, i * q + 1, q), v))


def _residuals(train: DataFrame, enc: Encoding, alphas) -> tuple[DataFrame, int]:
    """Per training row and penalty: design row ``z``, ``A z``, residual ``e`` and leverage ``h``."""
    g, b, _ = gram(train, enc)
    rows, z = _with_design(train, enc)
    q = len(z)
    per = rows.select("session_id", "y", F.array(*[F.col(c) for c in z]).alias("z"),
                      F.explode(_models(g, b, alphas)).alias("m"))
    with_az = per.select("session_id", "y", "z", F.col("m.alpha").alias("alpha"),
                         (F.col("y") - _dot(F.col("z"), F.col("m.beta"))).alias("e"),
                         _matvec(F.col("m.inv"), F.col("z"), q).alias("az"))
    return with_az.withColumn("h", _dot(F.col("z"), F.col("az"))), q


def penalty_search(train: DataFrame, enc: Encoding | None = None, alphas=PENALTY_GRID) -> DataFrame:
    """Leave-one-out mean squared error per penalty; the least (then smallest) is chosen."""
    enc = enc or fit_encoding(train)
    res, _ = _residuals(train, enc, alphas)
    mse = res.groupBy("alpha").agg(
        F.avg(F.pow(F.try_divide(F.col("e"), 1.0 - F.col("h")), 2)).alias("loo_mse"))
    best = F.min(F.struct("loo_mse", "alpha")).over(Window.partitionBy(F.lit(0)))
    return mse.select("alpha", "loo_mse", (best["alpha"] == F.col("alpha")).alias("chosen"))


def chosen_penalty(search: DataFrame) -> float:
    return float(search.where("chosen").select("alpha").first()[0])


def ridge_fit(train: DataFrame, alpha: float, enc: Encoding | None = None) -> DataFrame:
    """Coefficients (``intercept`` and each design column) of the fit at ``alpha``."""
    enc = enc or fit_encoding(train)
    g, b, _ = gram(train, enc)
    _, beta = solve(g, b, alpha)
    spark = train.sparkSession
    terms = ["intercept", *enc.columns]
    return spark.createDataFrame([(t, float(v)) for t, v in zip(terms, beta)],
                                 "term string, coefficient double")


def design_matrix(train: DataFrame, enc: Encoding | None = None) -> DataFrame:
    """Long form of the design matrix: (session_id, feature, value)."""
    enc = enc or fit_encoding(train)
    pairs = [F.struct(F.lit(name).alias("feature"), col.alias("value"))
             for name, col in zip(enc.columns, enc.design())]
    return train.select("session_id", F.explode(F.array(*pairs)).alias("d")) \
        .select("session_id", "d.feature", "d.value")


@dataclass(frozen=True)
class TrainedModel:
    encoding: Encoding
    alpha: float
    coefficients: dict


def train(train_rows: DataFrame, alphas=PENALTY_GRID) -> TrainedModel:
    """Encode, choose the penalty by leave-one-out, fit on all rows."""
    enc = fit_encoding(train_rows)
    alpha = chosen_penalty(penalty_search(train_rows, enc, alphas))
    g, b, _ = gram(train_rows, enc)
    _, beta = solve(g, b, alpha)
    return TrainedModel(enc, alpha, dict(zip(["intercept", *enc.columns], map(float, beta))))


def save_model(train_rows: DataFrame, history: DataFrame, out_dir: str, alphas=PENALTY_GRID) -> TrainedModel:
    """Train, validate and write the model as tables under ``out_dir``.

    Writes ``coefficients`` (term, coefficient, alpha), ``levels`` (feature,
    level, is_baseline), ``history`` (the training history), ``predictions``
    (nested leave-one-out) and ``metrics`` (MAE, R², relative MAE, n).
    """
    spark = train_rows.sparkSession
    trained = train(train_rows, alphas)
    coefficient_table(trained, spark).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    level_table(trained, spark).write.mode("overwrite").parquet(f"{out_dir}/levels")
    history.write.mode("overwrite").parquet(f"{out_dir}/history")
    predictions = nested_loo_predictions(train_rows, alphas)
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    validation_metrics(spark.read.parquet(f"{out_dir}/predictions")) \
        .write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return trained


def load_coefficients(spark, out_dir: str) -> dict:
    """Coefficients of a saved model, by term (a table of one row per design column)."""
    return {r["term"]: r["coefficient"] for r in spark.read.parquet(f"{out_dir}/coefficients").collect()}


def coefficient_table(model: TrainedModel, spark) -> DataFrame:
    return spark.createDataFrame(
        [(t, c, model.alpha) for t, c in model.coefficients.items()],
        "term string, coefficient double, alpha double")


def level_table(model: TrainedModel, spark) -> DataFrame:
    """Encoding levels with their baseline flag."""
    rows = [(c, lvl, i == 0) for c in CATEGORICAL for i, lvl in enumerate(model.encoding.levels.get(c, []))]
    return spark.createDataFrame(rows, "feature string, level string, is_baseline boolean")


def score(rows: DataFrame, coefficients: dict, out: str = "predicted_revenue") -> DataFrame:
    """Add the model's prediction; null unless all four features are known; never clamped."""
    terms = F.create_map(*[x for t, c in coefficients.items() for x in (F.lit(t), F.lit(float(c)))])

    def term(name: Column) -> Column:
        return F.coalesce(F.try_element_at(terms, name), F.lit(0.0))

    known = F.lit(True)
    for c in (*CATEGORICAL, *NUMERIC):
        known = known & F.col(c).isNotNull()
    value = (F.lit(float(coefficients.get("intercept", 0.0)))
             + term(F.concat(F.lit("competition_name="), F.col("competition_name")))
             + term(F.concat(F.lit("venue_name="), F.col("venue_name")))
             + F.col("month").cast("double") * F.lit(float(coefficients.get("month", 0.0)))
             + F.col("is_weekend").cast("double") * F.lit(float(coefficients.get("is_weekend", 0.0))))
    return rows.withColumn(out, F.when(known, value))


def _baseline_singletons(train: DataFrame, enc: Encoding) -> list:
    """Rows that alone hold a baseline level: dropping them changes the encoding."""
    ids = set()
    for c in CATEGORICAL:
        levels = enc.levels.get(c, [])
        if not levels:
            continue
        hit = train.where(F.col(c) == F.lit(levels[0])).select("session_id").limit(2).collect()
        if len(hit) == 1:
            ids.add(hit[0][0])
    return sorted(ids)


def nested_loo_predictions(train_rows: DataFrame, alphas=PENALTY_GRID) -> DataFrame:
    """Each row predicted by a model that never saw it, a row without a session id included."""
    no_id = F.lit(-2 ** 63)  # stands for a missing id, which would match nothing in a join
    rows = train_rows.withColumn("session_id", F.coalesce("session_id", no_id))
    return _nested_loo(rows, alphas).withColumn("session_id", F.nullif("session_id", no_id))


def _cell_terms(train_rows: DataFrame, enc: Encoding, alphas) -> DataFrame:
    """Per cell of equal features: its ``fits``, what each penalty's inner error needs to know of all other cells.

    The inner error of a row with residual ``e`` is a quadratic in ``e`` whose
    coefficients ``c0, c1, c2`` only depend on the row's cell. They are summed over
    pairs of cells, whose number the feature domain bounds.
    """
    features = [*CATEGORICAL, *NUMERIC]
    g, b, _ = gram(train_rows, enc)
    q = len(b)
    cells = train_rows.groupBy(*features).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("var"))
    design = F.array(F.lit(1.0), *enc.design())
    per = cells.select(F.struct(*features).alias("cell"), "n", "mean", "var", design.alias("z"),
                       F.explode(_models(g, b, alphas)).alias("m")) \
        .withColumn("az", _matvec(F.col("m.inv"), F.col("z"), q)) \
        .select("cell", "n", F.col("m.alpha").alias("alpha"), "z", "az", _dot(F.col("z"), F.col("m.beta")).alias("fit"),
                _dot(F.col("z"), F.col("az")).alias("h"), "mean", "var") \
        .withColumn("s1", F.col("n") * (F.col("mean") - F.col("fit"))) \
        .withColumn("s2", F.col("n") * (F.col("var") + F.pow(F.col("mean") - F.col("fit"), 2))).drop("mean", "var")
    other = per.select("alpha", *[F.col(c).alias(f"o_{c}") for c in ("cell", "n", "z", "h", "s1", "s2")])
    a, together = 1.0 - F.col("h"), F.col("together")
    d = F.pow(a * (1.0 - F.col("o_h")) - together * together, 2)
    apart = F.col("cell") != F.col("o_cell")

    def total(x: Column) -> Column:
        return F.coalesce(F.sum(F.when(apart, F.try_divide(x, d))), F.lit(0.0))

    return lookup_join(per, other, "alpha", "inner").withColumn("together", _dot(F.col("az"), F.col("o_z"))) \
        .groupBy("cell", "alpha", "n", "fit", "h", "s1", "s2").agg(
            total(a * a * F.col("o_s2")).alias("c0"), total(2.0 * a * together * F.col("o_s1")).alias("c1"),
            total(together * together * F.col("o_n")).alias("c2")) \
        .groupBy("cell").agg(F.collect_list(F.struct("alpha", "n", "fit", "h", "s1", "s2", "c0", "c1", "c2")).alias("fits"))


def _nested_loo(train_rows: DataFrame, alphas) -> DataFrame:
    """Each row predicted by a model whose encoding, penalty and fit never saw it.

    With row i held out, the inner leave-one-out residual of row j is
    ``((1-h_ii) e_j + h_ij e_i) / ((1-h_ii)(1-h_jj) - h_ij²)`` in full-fit
    terms. Rows with equal features share ``h``, so the inner errors are summed
    over cells of such rows; only the rest of the row's own cell is added here. A
    row that alone holds a baseline level changes the encoding when held out; such
    rows (at most one per categorical feature) are refitted from scratch without it.
    """
    enc = fit_encoding(train_rows)
    terms = _cell_terms(train_rows, enc, alphas)

    def judged(fit: Column) -> Column:
        """Inner error, penalty and held-out prediction of the row at one penalty."""
        e, h = F.col("y") - fit["fit"], fit["h"]
        a, n = 1.0 - h, fit["n"] - 1
        s1, s2 = fit["s1"] - e, fit["s2"] - e * e
        own = F.try_divide(a * a * s2 + 2.0 * a * h * e * s1 + h * h * e * e * n, F.pow(a * a - h * h, 2))
        error = fit["c0"] + fit["c1"] * e + fit["c2"] * e * e + F.when(n > 0, F.coalesce(own, F.lit(0.0))).otherwise(0.0)
        return F.struct(error.alias("error"), fit["alpha"].alias("alpha"),
                        (F.col("y") - F.try_divide(e, a)).alias("predicted"))

    rows = train_rows.select("session_id", "y", F.struct(*CATEGORICAL, *NUMERIC).alias("cell"))
    best = F.array_min(F.transform("fits", judged))
    preds = lookup_join(rows, terms, "cell", "inner").withColumn("best", best).select(
        "session_id", F.col("y").alias("actual"), "best.predicted", "best.alpha")

    special = _baseline_singletons(train_rows, enc)
    if not special:
        return preds
    redone = []
    for sid in special:
        rest = train_rows.where(F.col("session_id") != F.lit(sid))
        model = train(rest, alphas)
        held = score(train_rows.where(F.col("session_id") == F.lit(sid)), model.coefficients, "predicted")
        redone.append(held.select("session_id", F.col("y").alias("actual"), "predicted",
                                  F.lit(model.alpha).alias("alpha")))
    out = preds.where(~F.col("session_id").isin(special))
    for r in redone:
        out = out.unionByName(r)
    return out


def validation_metrics(predictions: DataFrame) -> DataFrame:
    """MAE, R², MAE as a share of mean revenue and row count of pooled predictions."""
    e = F.col("actual") - F.col("predicted")
    stats = predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        F.var_pop("actual").alias("var"),
        F.avg("actual").alias("mean"),
    )
    return stats.select(
        "n", "mae",
        F.when(F.col("var") > 0, 1.0 - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"),
        F.when(F.col("mean") != 0, F.col("mae") / F.col("mean") * 100.0).alias("mae_pct_of_mean"),
    )


def forecast_season(history: DataFrame, season_end: dt.date) -> DataFrame:
    """Forecast of every match after ``season_end``, by a model that is trained on the matches up to it.

    Only the features of later matches are read, never their sales.
    """
    past = training_rows(history.where(F.col("match_date") <= F.lit(season_end)))
    ahead = history.where(F.col("match_date") > F.lit(season_end))
    return score(ahead, train(past).coefficients).select(
        "session_id", "match_date", "opponent", "competition_name", "venue_name", "predicted_revenue")


def forecast_report(forecasts: DataFrame, mae: float | None) -> DataFrame:
    """Forecast figures as display text: prediction, last revenue, signed difference and error margin."""
    return forecasts.select(
        "scenario_id", "opponent", money_text("predicted_revenue").alias("predicted"),
        money_text("last_total_revenue").alias("last_actual"), difference_text("delta").alias("delta"),
        F.concat(F.lit("± "), money_text(F.lit(mae).cast("double"))).alias("margin"))


def forecast_vs_last_meeting(scenarios: DataFrame, last_meetings: DataFrame, coefficients: dict,
                             mae: float | None) -> DataFrame:
    """Score each scenario, unset features taken from the last meeting with its opponent.

    Returns the prediction, that meeting's session and revenue, the difference
    and a band of plus or minus the model's validated mean absolute error.
    """
    last = last_meetings.select(
        "opponent", "last_session_id", "last_total_revenue", "last_competition_name", "last_venue_name",
        "last_month", "last_is_weekend")
    filled = lookup_join(scenarios.where(F.col("opponent").isNotNull()), last, "opponent", spread_by="scenario_id") \
        .unionByName(scenarios.where(F.col("opponent").isNull()), allowMissingColumns=True) \
        .select(
            "scenario_id", "opponent",
            F.coalesce("competition_name", "last_competition_name").alias("competition_name"),
            F.coalesce("venue_name", "last_venue_name").alias("venue_name"),
            F.coalesce(F.col("month").cast("int"), F.col("last_month")).alias("month"),
            F.coalesce(F.col("is_weekend").cast("int"), F.col("last_is_weekend")).alias("is_weekend"),
            "last_session_id", "last_total_revenue")
    scored = score(filled, coefficients)
    band = F.lit(mae).cast("double")
    return scored.select(
        "scenario_id", "opponent", "competition_name", "venue_name", "month", "is_weekend",
        "predicted_revenue", "last_session_id", "last_total_revenue",
        (F.col("predicted_revenue") - F.col("last_total_revenue")).alias("delta"),
        (F.col("predicted_revenue") - band).alias("low"),
        (F.col("predicted_revenue") + band).alias("high"),
    )
