"""The seven reporting marts over the processed bookings, spend and leads tables.

They reproduce the established numbers, including their known quirks: the channel
cost mart sums spend after a one-to-many join, campaign attribution charges every
booking its day's whole channel spend, and the performance summary joins on the
day alone. Corrected variants are separate functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.channels import source_of
from funnelkit.functions.times import parse_day, utc_day

MART_NAMES = (
    "daily_calls_booked_by_source",
    "cost_per_booking_by_channel",
    "bookings_trend_over_time",
    "channel_attribution",
    "booking_volume_by_timeslot",
    "meeting_load_per_employee",
    "channel_performance_summary",
)


# Money is summed as an exact decimal and only then turned into a double, so the
# result does not depend on the order in which partitions add up.
MONEY = "decimal(26,9)"


def money_sum(amount: Column, rows: Column | int = 1, share_of: Column | None = None) -> Column:
    """Sum of amounts as a double, each counted for ``rows`` or divided by ``share_of``; null when all are null.

    Amounts that a decimal can't hold unchanged (very large ones, or with more than nine
    decimals) are summed as doubles beside the others, so none stops or bends the sum.
    """
    exact = amount.try_cast(MONEY)
    fits = exact.cast("double") == amount.cast("double")
    whole, rest = exact * rows, amount.cast("double") * rows
    if share_of is not None:
        whole, rest = exact / share_of, amount.cast("double") / share_of
    parts = [F.sum(F.when(fits, whole)).cast("double"), F.sum(F.when(~F.coalesce(fits, F.lit(False)), rest))]
    return F.when(F.count(amount) > 0, F.coalesce(parts[0], F.lit(0.0)) + F.coalesce(parts[1], F.lit(0.0)))


def _with_day_and_source(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("booking_date", utc_day(F.col("booked_at"))).withColumn(
        "source", source_of(F.col("channel"))
    )


def _spend_side(spend: DataFrame) -> DataFrame:
    """Spend keyed for joining; adaptive execution broadcasts it once its real size proves small."""
    return spend.select(F.col("channel").alias("_s_channel"), F.col("date").alias("_s_date"), F.col("spend"))


def daily_calls_booked_by_source(bookings: DataFrame) -> DataFrame:
    """(booking_date, source, bookings): booking rows with an id, per UTC day and source."""
    return (
        _with_day_and_source(bookings)
        .groupBy("booking_date", "source")
        .agg(F.count("booking_id").alias("bookings"))
    )


def cost_per_booking_by_channel(spend: DataFrame, bookings: DataFrame) -> DataFrame:
    """(channel, total_spend, bookings, cost_per_booking) per spend channel.

    A day's spend counts once per matching booking row (at least once), as a spend-side
    left join would; this is computed from per-day booking counts so the booking rows
    are never fanned out. Bookings are distinct ids on days that have spend.
    """
    keyed = bookings.filter(F.col("channel").isNotNull()).withColumn("_day", utc_day(F.col("booked_at")))
    per_day = keyed.filter(F.col("_day").isNotNull()).groupBy("channel", "_day").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_day.select(F.col("channel").alias("_b_channel"), "_day", "_n")
    weighted = spend.join(
        per_day, (spend["channel"] == per_day["_b_channel"]) & (spend["date"] == per_day["_day"]), "left"
    )
    totals = weighted.groupBy("channel").agg(
        money_sum(F.col("spend"), F.coalesce(F.col("_n"), F.lit(1)).cast("int")).alias("total_spend")
    )
    distinct_ids = _bookings_on_spend_days(spend, keyed)
    out = totals.join(distinct_ids, totals["channel"].eqNullSafe(distinct_ids["_d_channel"]), "left")
    n = F.coalesce(F.col("_ids"), F.lit(0)).cast("bigint")
    return out.select(
        "channel", F.col("total_spend").cast("double"), n.alias("bookings"),
        F.try_divide(F.col("total_spend"), F.nullif(n, F.lit(0))).cast("double").alias("cost_per_booking"),
    )


def _bookings_on_spend_days(spend: DataFrame, keyed_bookings: DataFrame) -> DataFrame:
    days = _spend_side(spend).select("_s_channel", "_s_date").distinct()
    matched = keyed_bookings.join(
        days, (keyed_bookings["channel"] == days["_s_channel"]) & (keyed_bookings["_day"] == days["_s_date"]), "left_semi"
    )
    return matched.groupBy(F.col("channel").alias("_d_channel")).agg(F.countDistinct("booking_id").alias("_ids"))


def cost_per_booking_true_spend(spend: DataFrame, bookings: DataFrame) -> DataFrame:
    """Channel cost with each spend row counted once; bookings as in the channel cost mart."""
    keyed = bookings.filter(F.col("channel").isNotNull()).withColumn("_day", utc_day(F.col("booked_at")))
    totals = spend.groupBy("channel").agg(money_sum(F.col("spend")).alias("total_spend"))
    distinct_ids = _bookings_on_spend_days(spend, keyed)
    out = totals.join(distinct_ids, totals["channel"].eqNullSafe(distinct_ids["_d_channel"]), "left")
    n = F.coalesce(F.col("_ids"), F.lit(0)).cast("bigint")
    return out.select(
        "channel", F.col("total_spend").cast("double"), n.alias("bookings"),
        F.try_divide(F.col("total_spend"), F.nullif(n, F.lit(0))).cast("double").alias("cost_per_booking"),
    )


def bookings_trend_over_time(daily: DataFrame) -> DataFrame:
    """The daily mart plus a running total per source, dates ascending and the null date last.

    Runs on the aggregated daily mart (one row per source and day), so the window's
    partitions stay small whatever the booking volume.
    """
    w = (
        Window.partitionBy("source")
        .orderBy(F.col("booking_date").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "booking_date", "source", "bookings", F.sum("bookings").over(w).cast("bigint").alias("cumulative_bookings")
    )


def channel_attribution(bookings: DataFrame, spend: DataFrame) -> DataFrame:
    """(source, campaign, bookings, total_spend, cost_per_booking); every booking carries its day's spend."""
    b = _with_day_and_source(bookings)
    s = _spend_side(spend)
    joined = b.join(s, (b["channel"] == s["_s_channel"]) & (b["booking_date"] == s["_s_date"]), "left")
    agg = joined.groupBy("source", F.col("campaign_raw").alias("campaign")).agg(
        F.count("booking_id").alias("bookings"),
        F.coalesce(money_sum(F.col("spend")), F.lit(0.0)).alias("total_spend"),
    )
    return agg.select(
        "source", "campaign", "bookings", F.col("total_spend").cast("double"),
        F.try_divide(F.col("total_spend"), F.nullif(F.col("bookings"), F.lit(0))).cast("double").alias("cost_per_booking"),
    )


def channel_attribution_split_spend(bookings: DataFrame, spend: DataFrame) -> DataFrame:
    """Campaign attribution with a day's channel spend split evenly across that day's booking rows."""
    b = _with_day_and_source(bookings)
    per_day = (
        b.filter(F.col("channel").isNotNull() & F.col("booking_date").isNotNull())
        .groupBy("channel", "booking_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    s = _spend_side(spend)
    shares = per_day.join(
        s, (per_day["channel"] == s["_s_channel"]) & (per_day["booking_date"] == s["_s_date"]), "inner"
    ).select(
        F.col("channel").alias("_c"), F.col("booking_date").alias("_d"),
        "spend", F.col("_rows").cast("int").alias("_rows"),
    )
    joined = b.join(shares, (b["channel"] == shares["_c"]) & (b["booking_date"] == shares["_d"]), "left")
    agg = joined.groupBy("source", F.col("campaign_raw").alias("campaign")).agg(
        F.count("booking_id").alias("bookings"),
        F.coalesce(money_sum(F.col("spend"), share_of=F.col("_rows")), F.lit(0.0)).alias("total_spend"),
    )
    return agg.select(
        "source", "campaign", "bookings", F.col("total_spend").cast("double"),
        F.try_divide(F.col("total_spend"), F.nullif(F.col("bookings"), F.lit(0))).cast("double").alias("cost_per_booking"),
    )


def booking_volume_by_timeslot(bookings: DataFrame) -> DataFrame:
    """(hour_of_day, day_of_week, bookings) by UTC hour and ISO weekday (Monday 1) of booking time."""
    t = F.col("booked_at")
    return bookings.groupBy(
        F.hour(t).cast("bigint").alias("hour_of_day"),
        (F.weekday(t) + 1).cast("bigint").alias("day_of_week"),
    ).agg(F.count("booking_id").alias("bookings"))


def meeting_load_per_employee(bookings: DataFrame, year_aware: bool = False) -> DataFrame:
    """(employee_email, employee_name, total_meetings, distinct_weeks, meetings_per_week) per first host.

    Weeks are ISO week numbers of the booking time with the year ignored, unless
    ``year_aware`` tells them apart by ISO week-numbering year.
    """
    t = F.col("booked_at")
    week_cols = [F.weekofyear(t)]
    if year_aware:
        week_cols = [F.expr("extract(YEAROFWEEK FROM booked_at)"), F.weekofyear(t)]
    agg = bookings.filter(F.col("employee_email").isNotNull()).groupBy("employee_email", "employee_name").agg(
        F.count("booking_id").alias("total_meetings"),
        F.countDistinct(*week_cols).alias("distinct_weeks"),
    )
    return agg.select(
        "employee_email", "employee_name", "total_meetings", "distinct_weeks",
        F.try_divide(F.col("total_meetings"), F.nullif(F.col("distinct_weeks"), F.lit(0))).cast("double").alias("meetings_per_week"),
    )


def leads_per_day(leads: DataFrame) -> DataFrame:
    """(lead_day, leads_created): stored lead rows per day of the first 10 characters of date_created."""
    day = parse_day(F.substring(F.col("date_created"), 1, 10))
    return (
        leads.filter(F.col("date_created").isNotNull())
        .select(day.alias("lead_day"))
        .filter(F.col("lead_day").isNotNull())
        .groupBy("lead_day")
        .agg(F.count(F.lit(1)).alias("leads_created"))
    )


def channel_performance_summary(daily: DataFrame, leads: DataFrame) -> DataFrame:
    """(channel, booking_date, bookings, leads_created): each source row beside that day's lead total.

    The per-day lead counts hold one row per day; adaptive execution broadcasts them
    when their measured size is small.
    """
    per_day = leads_per_day(leads)
    joined = daily.join(per_day, daily["booking_date"] == per_day["lead_day"], "left")
    return joined.select(
        F.col("source").alias("channel"), "booking_date", "bookings",
        F.coalesce(F.col("leads_created"), F.lit(0)).cast("bigint").alias("leads_created"),
    )


def booking_outcomes_by_source(bookings: DataFrame) -> DataFrame:
    """(source, bookings, canceled, rescheduled, standing, canceled_share), each booking given once in its latest state.

    A rescheduled booking may be canceled too. A null status or flag counts as neither.
    """
    counts = bookings.groupBy(source_of(F.col("channel")).alias("source")).agg(
        F.count("*").alias("bookings"), F.count_if(F.col("status") == "canceled").alias("canceled"),
        F.count_if("rescheduled").alias("rescheduled"))
    return counts.withColumn("standing", F.col("bookings") - F.col("canceled")) \
        .withColumn("canceled_share", F.col("canceled") / F.col("bookings"))


def daily_funnel_summary(spend: DataFrame, leads: DataFrame, bookings: DataFrame) -> DataFrame:
    """(day, spend, leads, bookings, cost_per_lead, cost_per_booking) of each day on which anything happened.

    Rows without a valid day share the row of day null, so the totals are those of the three
    tables. Each table is reduced to a row a day before they meet.
    """
    lead_day = parse_day(F.substring("date_created", 1, 10))
    parts = [
        spend.groupBy(F.col("date").alias("day")).agg(money_sum(F.col("spend")).alias("spend")),
        leads.groupBy(lead_day.alias("day")).agg(F.count("*").alias("leads")),
        bookings.groupBy(utc_day(F.col("booked_at")).alias("day")).agg(F.count("booking_id").alias("bookings")),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    days = rows.groupBy("day").agg(F.max("spend").alias("spend"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("leads", "bookings")])
    return days.withColumn("cost_per_lead", F.try_divide("spend", "leads")).withColumn("cost_per_booking", F.try_divide("spend", "bookings"))


def spend_booking_lag(spend: DataFrame, daily: DataFrame, first_day: str, last_day: str, max_lag: int = 14) -> DataFrame:
    """(channel, lag_days, days, correlation) of a channel's daily spend with its bookings some days later.

    ``daily`` holds bookings by booking_date and source. A day of spend is left out for a lag that leads beyond
    ``last_day``; a day without bookings counts as 0. The correlation is Pearson's, null where either side never varies.
    """
    period = F.col("date").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    amounts = spend.filter(period & F.col("channel").isNotNull() & F.col("spend").isNotNull()).select("channel", "date", "spend", lags.alias("lag_days"))
    amounts = amounts.withColumn("booking_date", F.date_add("date", F.col("lag_days")))
    booked = daily.select(F.col("source").alias("channel"), "booking_date", "bookings")
    inside = F.col("booking_date") <= F.to_date(F.lit(last_day))
    x, y = F.when(inside, F.col("spend").cast("double")), F.when(inside, F.coalesce("bookings", F.lit(0)).cast("double"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Spark's own corr stops with an error where a side never varies. Rows without x have no y either.
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return amounts.join(booked, ["channel", "booking_date"], "left").select("channel", "lag_days", x.alias("x"), y.alias("y")) \
        .groupBy("channel", "lag_days").agg(
            F.count("x").alias("days"),
            F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))).alias("correlation"))
