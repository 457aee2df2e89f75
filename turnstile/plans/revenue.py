"""Revenue analytics: the per-match mart and the reports built on it.

Revenue means tickets plus concessions. Shop sales, delivery charges and
payments are reported separately and never added in. Facts are aggregated
per match before any join, so joins never multiply fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import day_name, opponent_of, weekend_flag

MONEY = "decimal(18,2)"


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def _money_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


def revenue_per_match(matches: DataFrame, tickets: DataFrame, concessions: DataFrame) -> DataFrame:
    """Ticket and concession revenue, tickets sold and fill rate for every match.

    A match without sales shows zeros; facts with a null or unknown match
    count nowhere. The fill rate is neither rounded nor capped, and null when
    the capacity is unknown or zero.
    """
    ticket_totals = tickets.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.sum("amount").alias("_t"), F.count("ticket_id").alias("_sold"))
    stand_totals = concessions.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.sum("amount").alias("_c"))
    joined = (
        matches.select("session_id", "name", "match_date", "competition_name", "venue_name",
                       "venue_capacity")
        .join(ticket_totals, "session_id", "left")
        .join(stand_totals, "session_id", "left")
    )
    ticket_revenue = F.coalesce(F.col("_t"), _zero()).cast(MONEY)
    concession_revenue = F.coalesce(F.col("_c"), _zero()).cast(MONEY)
    sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    return joined.select(
        "session_id", "name", "match_date", "competition_name", "venue_name",
        ticket_revenue.alias("ticket_revenue"),
        concession_revenue.alias("concession_revenue"),
        (ticket_revenue + concession_revenue).cast(MONEY).alias("total_revenue"),
        sold.alias("tickets_sold"),
        (F.try_divide(sold.cast("double"), F.col("venue_capacity").cast("double")) * 100.0)
        .alias("fill_rate_pct"),
    )


# Default KPI selection: the three home competitions over the 2025-2026 season.
DEFAULT_COMPETITIONS = ("Championnat", "Coupe d'Europe", "Playoffs")
DEFAULT_SEASON = (dt.date(2025, 7, 1), dt.date(2026, 6, 30))


def revenue_kpis(mart: DataFrame, competitions=DEFAULT_COMPETITIONS,
                 date_range: tuple[dt.date, dt.date] | None = DEFAULT_SEASON) -> DataFrame:
    """Count, total and mean revenue, best and worst match and mean fill rate of a selection.

    An empty selection gives no row. Ties for best and worst go to the earliest
    match, then the smallest session id.
    """
    chosen = mart.where(F.col("competition_name").isin(list(competitions)))
    if date_range is not None:
        chosen = chosen.where(F.col("match_date").between(F.lit(date_range[0]), F.lit(date_range[1])))
    match = F.struct("session_id", "name")
    best_rank = F.struct(F.col("total_revenue"), -F.unix_date("match_date"), -F.col("session_id"))
    worst_rank = F.struct(F.col("total_revenue"), F.unix_date("match_date"), F.col("session_id"))
    return chosen.agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.avg("total_revenue").cast("double").alias("mean_revenue"),
        F.max_by(match, best_rank).alias("_best"),
        F.min_by(match, worst_rank).alias("_worst"),
        F.avg("fill_rate_pct").alias("mean_fill_rate_pct"),
    ).where(F.col("matches") > 0).select(
        "matches", "total_revenue", "mean_revenue",
        F.col("_best.session_id").alias("best_session_id"), F.col("_best.name").alias("best_match"),
        F.col("_worst.session_id").alias("worst_session_id"), F.col("_worst.name").alias("worst_match"),
        "mean_fill_rate_pct",
    )


def match_history(mart: DataFrame) -> DataFrame:
    """Training history: total revenue with opponent, month, weekday name and weekend flag."""
    return mart.select(
        "session_id", "name", opponent_of("name").alias("opponent"), "match_date",
        "competition_name", "venue_name",
        F.month("match_date").alias("month"),
        day_name("match_date").alias("day_name"),
        weekend_flag("match_date").alias("is_weekend"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
    )


def returning_buyers(tickets: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match: its distinct buyers, how many are new, came to an earlier match, or come to a later one.

    Other matches on the same date count as neither earlier nor later. A buyer's
    first and last match date say all that is needed, so no buyer's matches are
    compared with one another.
    """
    dates = matches.where(F.col("match_date").isNotNull()).select("session_id", "match_date")
    visits = tickets.where(F.col("ext_id").isNotNull()).select("ext_id", "session_id").distinct().join(dates, "session_id")
    span = visits.groupBy("ext_id").agg(F.min("match_date").alias("first"), F.max("match_date").alias("last"))
    came_before, comes_later = F.col("first") < F.col("match_date"), F.col("last") > F.col("match_date")
    return visits.join(span, "ext_id").groupBy("session_id", "match_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(~came_before).alias("new_buyers"),
        F.count_if(came_before).alias("returning_buyers"),
        F.count_if(comes_later).alias("back_later"))


def concession_uptake(tickets: DataFrame, concessions: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match: its ticket buyers, those who also buy food and drink there, and the stands' revenue by kind of buyer.

    Both sides are reduced to one row for each match and customer before they meet.
    """
    pair = ["session_id", "ext_id"]
    buyers = tickets.where(F.col("session_id").isNotNull() & F.col("ext_id").isNotNull()).select(*pair).distinct() \
        .withColumn("buys_tickets", F.lit(True))
    sales = concessions.where(F.col("session_id").isNotNull()).groupBy(*pair).agg(F.sum("amount").alias("spent")) \
        .withColumn("buys_food", F.lit(True))
    ticket, food = F.col("buys_tickets").isNotNull(), F.col("buys_food").isNotNull()
    totals = buyers.join(sales, pair, "full").groupBy("session_id").agg(
        F.count_if(ticket).alias("ticket_buyers"), F.count_if(ticket & food).alias("stand_buyers"),
        F.sum(F.when(ticket, F.col("spent"))).alias("buyer_amount"),
        F.sum(F.when(~ticket & F.col("ext_id").isNotNull(), F.col("spent"))).alias("other_amount"),
        F.sum(F.when(F.col("ext_id").isNull(), F.col("spent"))).alias("anonymous_amount"))
    return matches.select("session_id", "match_date").join(totals, "session_id", "left").select(
        "session_id", "match_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ticket_buyers", "stand_buyers")],
        *[F.coalesce(c, _zero()).cast(MONEY).alias(c) for c in ("buyer_amount", "other_amount", "anonymous_amount")])


def revenue_drivers(history: DataFrame) -> DataFrame:
    """Mean revenue for each competition, venue, weekday and month, and the share of the variance each factor explains.

    Rows are counted, averaged and squared once for each factor's levels; the
    shares follow from these few figures.
    """
    factors = ["competition_name", "venue_name", "day_name", "month"]
    level = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors]))
    revenue = F.col("total_revenue")
    levels = history.select("total_revenue", level.alias("of")).where(F.col("of.level").isNotNull()) \
        .groupBy("of.factor", "of.level").agg(
        F.count(revenue).alias("matches"), F.avg(revenue).alias("mean_revenue"), F.var_pop(revenue).alias("variance"),
        F.min(revenue).alias("least"), F.max(revenue).alias("most"))
    factor = Window.partitionBy("factor")
    n, mean = F.col("matches"), F.col("mean_revenue")
    apart = levels.withColumn("overall", F.sum(n * mean).over(factor) / F.sum(n).over(factor)) \
        .withColumn("between", F.sum(n * F.pow(mean - F.col("overall"), 2)).over(factor))
    share = F.col("between") / (F.col("between") + F.sum(n * F.col("variance")).over(factor))
    varies = F.min("least").over(factor) < F.max("most").over(factor)
    return apart.select("factor", "level", "matches", "mean_revenue", F.when(varies, share).alias("explained_share"))


def head_to_head(history: DataFrame) -> DataFrame:
    """Per opponent: number of meetings and the latest meeting's details."""
    last = F.struct("session_id", "match_date", "total_revenue", "competition_name", "venue_name",
                    "month", "is_weekend")
    rank = F.struct(F.col("match_date").isNotNull(), F.col("match_date"), F.col("session_id"))
    return history.where(F.col("opponent").isNotNull()).groupBy("opponent").agg(
        F.count(F.lit(1)).cast("bigint").alias("meetings"),
        F.max_by(last, rank).alias("_l"),
    ).select(
        "opponent", "meetings",
        F.col("_l.session_id").alias("last_session_id"),
        F.col("_l.match_date").alias("last_match_date"),
        F.col("_l.total_revenue").alias("last_total_revenue"),
        F.col("_l.competition_name").alias("last_competition_name"),
        F.col("_l.venue_name").alias("last_venue_name"),
        F.col("_l.month").alias("last_month"),
        F.col("_l.is_weekend").alias("last_is_weekend"),
    )


EXPORT_COLUMNS = ["match_id", "match", "date", "competition", "lieu", "revenu_billetterie",
                  "revenu_buvette", "revenu_total", "nb_billets", "taux_remplissage_pct"]


def revenue_export(mart: DataFrame) -> DataFrame:
    """The gold export: French column names, fill rate rounded half to even, chronological."""
    return mart.select(
        F.col("session_id").alias("match_id"), F.col("name").alias("match"),
        F.col("match_date").alias("date"), F.col("competition_name").alias("competition"),
        F.col("venue_name").alias("lieu"),
        F.col("ticket_revenue").alias("revenu_billetterie"),
        F.col("concession_revenue").alias("revenu_buvette"),
        F.col("total_revenue").alias("revenu_total"),
        F.col("tickets_sold").alias("nb_billets"),
        F.bround("fill_rate_pct", 1).alias("taux_remplissage_pct"),
    ).orderBy("date", "match_id")


def value_domains(mart: DataFrame) -> DataFrame:
    """Filter domains: competitions, venues, opponents, first and last date, highest revenue.

    Lists are sorted by Unicode code point; text is compared exactly.
    """
    return mart.agg(
        F.array_sort(F.collect_set("competition_name")).alias("competitions"),
        F.array_sort(F.collect_set("venue_name")).alias("venues"),
        F.array_sort(F.collect_set(opponent_of("name"))).alias("opponents"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.max("total_revenue").alias("max_total_revenue"),
    )


def revenue_by_month(mart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly totals of the mart over the calendar's days."""
    days = calendar.select(F.col("date").alias("match_date"), "year", "month", "is_weekend")
    joined = mart.join(F.broadcast(days), "match_date", "inner")
    return joined.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.count(F.when(F.col("is_weekend"), F.lit(1))).cast("bigint").alias("weekend_matches"),
        _money_sum("ticket_revenue").alias("ticket_revenue"),
        _money_sum("concession_revenue").alias("concession_revenue"),
        _money_sum("total_revenue").alias("total_revenue"),
        F.sum("tickets_sold").cast("bigint").alias("tickets_sold"),
    )


def known_match(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Facts whose session is one of the match dimension's (a semi join)."""
    from turnstile.operators import lookup_join
    sessions = matches.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    return lookup_join(facts, sessions, "session_id", "left_semi")


def concession_family_mix(concessions: DataFrame, matches: DataFrame) -> DataFrame:
    """Transactions, units and revenue per match and product family."""
    return known_match(concessions, matches).groupBy("session_id", "family").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _money_sum("amount").alias("amount"),
    )


def ticket_revenue_by_category(tickets: DataFrame, matches: DataFrame) -> DataFrame:
    """Live tickets and ticket revenue per match and seat category."""
    return known_match(tickets, matches).groupBy("session_id", "category_id").agg(
        F.count("ticket_id").cast("bigint").alias("tickets"),
        _money_sum("amount").alias("amount"),
    )


def shop_attribution_summary(shop: DataFrame) -> DataFrame:
    """Shop lines, buyers, totals and credit notes per attributed match; unattributed in a null row."""
    return shop.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("ext_id").cast("bigint").alias("buyers"),
        _money_sum("total").alias("total"),
        F.count(F.when(F.col("total") < 0, F.lit(1))).cast("bigint").alias("credit_notes"),
    )


def customer_spend(customers: DataFrame, tickets: DataFrame, concessions: DataFrame,
                   shop: DataFrame) -> DataFrame:
    """Spend of each conformed customer across ticketing, concessions and the shop.

    Each source is aggregated to one row per key first, so the box-office key,
    however many rows it holds, is reduced map-side before any join.
    """
    t = tickets.where(F.col("ext_id").isNotNull()).groupBy("ext_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"), F.sum("amount").alias("_ta"))
    c = concessions.where(F.col("ext_id").isNotNull()).groupBy("ext_id").agg(F.sum("amount").alias("_ca"))
    s = shop.where(F.col("ext_id").isNotNull()).groupBy("ext_id").agg(F.sum("total").alias("_sa"))
    joined = customers.join(t, "ext_id", "left").join(c, "ext_id", "left").join(s, "ext_id", "left")
    ta = F.coalesce(F.col("_ta"), _zero()).cast(MONEY)
    ca = F.coalesce(F.col("_ca"), _zero()).cast(MONEY)
    sa = F.coalesce(F.col("_sa"), _zero()).cast(MONEY)
    return joined.select(
        "ext_id", "customer_id", F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        ta.alias("ticket_amount"), ca.alias("concession_amount"), sa.alias("shop_total"),
        (ta + ca + sa).cast(MONEY).alias("total_spend"),
    )


def concession_date_mapping(concessions: DataFrame, matches: DataFrame) -> DataFrame:
    """Per concession date: transactions, amount, sessions sharing the date and the receiving match."""
    per_date = concessions.where(F.col("match_date").isNotNull()).groupBy("match_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"), F.sum("amount").cast(MONEY).alias("amount"))
    sessions = matches.where(F.col("match_date").isNotNull()).groupBy("match_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"), F.min("session_id").alias("_only"))
    return per_date.join(sessions, "match_date", "left").select(
        "match_date", "transactions", "amount",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.when(F.col("sessions") == 1, F.col("_only")).alias("session_id"),
    )


def ticket_sales_pace(tickets: DataFrame, matches: DataFrame) -> DataFrame:
    """Live tickets per match and days before it, with the running total from the earliest day.

    Tickets are counted per (match, day) first; the running total is a window
    over those small per-day rows, never over ticket rows.
    """
    dated = tickets.where(F.col("ticket_date").isNotNull()).join(
        matches.where(F.col("match_date").isNotNull() & F.col("session_id").isNotNull())
        .select("session_id", "match_date"), "session_id", "inner")
    per_day = dated.groupBy("session_id", F.datediff("match_date", "ticket_date").alias("days_before")) \
        .agg(F.count("ticket_id").cast("bigint").alias("tickets"))
    running = Window.partitionBy("session_id").orderBy(F.desc("days_before")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("session_id", F.col("days_before").cast("int").alias("days_before"), "tickets",
                          F.sum("tickets").over(running).cast("bigint").alias("cumulative_tickets"))


def approx_distinct_buyers(tickets: DataFrame, matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per match (relative error ``rsd``)."""
    return known_match(tickets.where(F.col("ext_id").isNotNull()), matches).groupBy("session_id").agg(
        F.approx_count_distinct("ext_id", rsd).cast("double").alias("buyers_estimate"))


def approx_amount_quantiles(tickets: DataFrame, matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of live ticket prices per match (rank error 1/accuracy)."""
    rows = known_match(tickets.where(F.col("amount").isNotNull()), matches)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("session_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")) \
        .select("session_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def write_revenue_export(export: DataFrame, path: str) -> None:
    """Write the gold export as one CSV file: header, comma, quotes doubled, UTF-8 with a byte-order mark.

    The export has one row per match, so a single output file is bounded. Rows
    keep the chronological order of ``revenue_export``; the previous export at
    ``path`` is replaced.
    """
    from turnstile.sources.delimited import write_csv
    write_csv(export, path, EXPORT_COLUMNS, bom=True, in_order=["date", "match_id"])


def sorted_labels(df: DataFrame, column: str, collation: str | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` with their rank, by code point or by a locale collation.

    ``collation`` names a Spark collation such as ``"fr"`` (French alphabetical
    order: accents and case after the base letter); the rank is a window over
    the distinct labels, which are bounded by the dimension they come from.
    """
    labels = df.where(F.col(column).isNotNull()).select(F.col(column).alias("label")).distinct()
    key = F.collate(F.col("label"), collation) if collation else F.col("label")
    order = Window.orderBy(key, F.col("label"))
    return labels.select("label", F.row_number().over(order).cast("bigint").alias("rank"))
