"""What the reported figures say over time: epidemic waves, missing reports, late figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carehouse.functions.joins import broadcast_if_small, join_lookup
from carehouse.functions.ratios import safe_percentage
from carehouse.schemas import ALL_AGES_CODE, FEED_KEY_COLUMNS


def find_epidemic_waves(visits: DataFrame, departement: DataFrame, days: int = 7, threshold: float = 5.0) -> DataFrame:
    """Each region's spells of days on which suspected visits make up a high share of all visits.

    A day's share, in percent, is that of the ``days`` days up to it, so that weekends don't cut a
    wave. Every day between a region's first and last has one, even without visits of its own; a
    wave is a longest run of days with ``threshold`` or more, and a day without a share ends it.
    Output: nom_region, starts_on, ends_on, peak_on (the first day with the highest share), peak_share.
    """
    rows = join_lookup(visits.where("date_de_passage is not null"), departement.select("num_departement", "nom_region"), "num_departement")
    sums = rows.groupBy("nom_region", F.col("date_de_passage").alias("day")).agg(
        F.sum("nombre_passage_corona").cast("bigint").alias("suspected"), F.sum("nombre_passage_total").cast("bigint").alias("total")
    )
    # From here on a row a region and day, whatever the number of visits.
    calendar = sums.groupBy("nom_region").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    region = F.col("c.nom_region").eqNullSafe(F.col("s.nom_region"))
    daily = calendar.alias("c").join(sums.alias("s"), region & (F.col("c.day") == F.col("s.day")), "left")
    recent = Window.partitionBy("nom_region").orderBy("day").rowsBetween(1 - days, 0)
    daily = daily.select("c.nom_region", "c.day", "suspected", "total")
    daily = daily.select("nom_region", "day", *[F.sum(c).over(recent).alias(c) for c in ("suspected", "total")])
    high = daily.select("nom_region", "day", safe_percentage("suspected", "total").alias("share")).where(F.col("share") >= threshold)
    # Consecutive days keep the same distance from their number.
    number = F.row_number().over(Window.partitionBy("nom_region").orderBy("day"))
    waves = high.withColumn("wave", F.date_sub("day", number)).groupBy("nom_region", "wave").agg(
        F.min("day").alias("starts_on"), F.max("day").alias("ends_on"), F.min(F.struct(-F.col("share"), "day")).alias("peak")
    )
    return waves.select("nom_region", "starts_on", "ends_on", F.col("peak.day").alias("peak_on"), (-F.col("peak.col1")).alias("peak_share"))


def find_reporting_gaps(lines: DataFrame, departement: DataFrame) -> DataFrame:
    """The longest runs of days for which a department never reported, within the span of all lines.

    Output: num_departement, missing_from, missing_to, days. A department without any line is
    missing for the whole span. Without lines there are no rows.
    """
    reported = lines.where("date_de_passage is not null").select(F.col("dep").alias("num_departement"), F.col("date_de_passage").alias("day")).distinct()
    # The days around the span count as reported, so a gap always lies between two reported days.
    known = departement.select("num_departement").distinct()
    before = reported.agg(F.date_sub(F.min("day"), 1)).scalar()
    after = reported.agg(F.date_add(F.max("day"), 1)).scalar()
    edges = known.withColumns({"before": before, "after": after}).where("before is not null")
    edges = edges.select("num_departement", F.explode(F.array("before", "after")).alias("day"))
    days = reported.join(broadcast_if_small(known), "num_departement", "left_semi").unionByName(edges)
    last = F.lag("day").over(Window.partitionBy("num_departement").orderBy("day"))
    gaps = days.withColumn("last", last).where(F.datediff("day", "last") > 1)
    return gaps.select(
        "num_departement",
        F.date_add("last", 1).alias("missing_from"),
        F.date_sub("day", 1).alias("missing_to"),
        (F.datediff("day", "last") - 1).alias("days"),
    )


def nowcast_recent_visits(observations: DataFrame, deliveries: DataFrame, departement: DataFrame, days: int = 14) -> DataFrame:
    """Estimate the visits that each region's newest days will show once late lines are in.

    ``observations`` holds what each delivery said of each key (``merge_observations``);
    ``deliveries`` the accepted ones with published_at. The newest ``days`` days end on the date of
    the last publication. For each delay in days, completeness is the share of the earlier days'
    visits that was known after that delay. Output: date_de_passage, nom_region, delay_days, known,
    completeness, estimate (known / completeness; null if that is null or 0).
    """
    today = deliveries.agg(F.to_date(F.max("published_at"))).scalar()
    rows = observations.where(F.col("sursaud_cl_age_corona") == ALL_AGES_CODE).withColumn("today", today)
    order = F.struct("published_at", "delivery_id")
    in_time = [F.to_date("published_at") <= F.date_add("date_de_passage", d) for d in range(days)]
    known = [F.max_by("nbre_pass_tot", F.when(c, order)).alias(f"after_{d}") for d, c in enumerate(in_time)]
    keys = rows.groupBy(*FEED_KEY_COLUMNS, "today").agg(F.max_by("nbre_pass_tot", order).alias("current"), *known)
    delay = F.datediff("today", "date_de_passage")

    earlier = keys.where(delay >= days)
    sums = earlier.agg(F.sum("current").alias("whole"), *[F.sum(f"after_{d}").alias(f"after_{d}") for d in range(days)])
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("delay_days"), F.coalesce(f"after_{d}", F.lit(0)).alias("part")) for d in range(days)]))
    share = sums.select("whole", each.alias("at")).select(
        "at.delay_days", F.when(F.col("whole") != 0, F.col("at.part").cast("double") / F.col("whole")).alias("completeness")
    )
    newest = join_lookup(
        keys.where((delay >= 0) & (delay < days)).withColumn("delay_days", delay).withColumnRenamed("dep", "num_departement"),
        departement.select("num_departement", "nom_region"),
        "num_departement",
    )
    newest = newest.groupBy("date_de_passage", "nom_region", "delay_days").agg(F.sum("current").cast("bigint").alias("known"))
    estimate = F.when(F.col("completeness") != 0, F.col("known") / F.col("completeness")).alias("estimate")
    return newest.join(F.broadcast(share), "delay_days").select("date_de_passage", "nom_region", "delay_days", "known", "completeness", estimate)
