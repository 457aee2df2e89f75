"""Short French texts on a season's revenue and on each forecast.

A reader of a report, or a language model that writes one, gets the finding
first and the figures that support it after. Built with column expressions, so
any number of scenarios is described in parallel.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import french_month, money_text, signed_money_text


def _sentence(template: str, *values: Column) -> Column:
    """The template with its ``%s`` filled, or an empty text when a value is null."""
    known = reduce(and_, [v.isNotNull() for v in values])
    return F.when(known, F.format_string(template, *values)).otherwise("")


def kpi_briefs(kpis: DataFrame, first_date, last_date, competitions) -> DataFrame:
    """One text per KPI row: what a match brings in, how full the hall was, and the two extremes."""
    scope = " / ".join(competitions)
    dates = f" ({first_date.isoformat()} – {last_date.isoformat()})" if first_date and last_date else ""
    text = F.concat(
        F.lit(f"Saison{dates}, {scope}. "),
        _sentence("Un match rapporte en moyenne %s, ", money_text("mean_revenue")),
        _sentence("soit %s au total ", money_text("total_revenue")),
        _sentence("sur %s rencontres. ", F.col("matches").cast("string")),
        _sentence("La salle était remplie à %s %%. ", F.format_number("mean_fill_rate_pct", 1)),
        _sentence("Les recettes vont de « %s » à « %s ».", F.col("worst_match"), F.col("best_match")))
    return kpis.select(F.lit("kpi").alias("kind"), F.lit(None).cast("bigint").alias("scenario_id"),
                       F.when(F.col("total_revenue").isNull(), F.concat(text, F.lit("Recettes : n.c."))).otherwise(text)
                       .alias("text"))


def forecast_briefs(forecasts: DataFrame, matches_trained: int) -> DataFrame:
    """One text per scenario: the expected range, the change since the last meeting, then the fixture."""
    change = F.when(F.col("delta") > 0, F.lit("en hausse")).when(F.col("delta") < 0, F.lit("en baisse")) \
        .when(F.col("delta") == 0, F.lit("stable"))
    fixture = F.concat_ws(
        ", ", "competition_name", "venue_name", F.lower(french_month("month")),
        F.when(F.col("is_weekend") == 1, "samedi ou dimanche").when(F.col("is_weekend") == 0, "du lundi au vendredi"))
    text = F.concat(
        F.coalesce(F.concat(F.lit("Contre "), F.col("opponent")), F.lit("Adversaire à désigner")), F.lit(" : "),
        F.coalesce(F.concat(money_text("predicted_revenue"), F.lit(" attendus")), F.lit("prévision n.c.")),
        _sentence(", entre %s et %s", money_text("low"), money_text("high")), F.lit(". "),
        _sentence("Tendance %s (%s) depuis la dernière venue. ", change, signed_money_text("delta")),
        F.lit("Affiche : "), fixture, F.lit(f". Base : {matches_trained} matchs."))
    return forecasts.select(F.lit("forecast").alias("kind"), "scenario_id", text.alias("text"))
