"""How positions change between captures, and how near they are to liquidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import magnitude, snapshot_ms, utc_date
from tidemark.operators.staging import last_capture_files, last_capture_rows, latest_date, latest_per_key

POSITION = ["user", "market"]


def capture_days(snapshots: DataFrame) -> DataFrame:
    """The days with captures, each with the one ``before`` and the one ``after``; one row per day."""
    days = last_capture_files(snapshots).where("date IS NOT NULL").select("date")
    in_order = Window.orderBy("date")
    return days.select("date", F.lag("date").over(in_order).alias("before"), F.lead("date").over(in_order).alias("after"))


def captured_positions(snapshots: DataFrame) -> DataFrame:
    """Size and notional of the positions in each day's last capture, each once."""
    return latest_per_key(last_capture_rows(snapshots), ["date", *POSITION], [], ["size", "notional"]).where("size <> 0")


def position_changes(snapshots: DataFrame) -> DataFrame:
    """Positions opened, closed, flipped, increased or reduced since the capture day before.

    Each day counts with its last capture file.  Every position is placed on its own day and,
    as the earlier state, on the next one, so one aggregation compares all days at once.
    """
    held = captured_positions(snapshots).join(F.broadcast(capture_days(snapshots)), "date")
    value = F.struct("size", "notional")
    placed = held.select(*POSITION, F.inline(F.array(
        F.struct("date", F.col("before").alias("previous_date"), value.alias("now"), F.lit(None).alias("was")),
        F.struct(F.col("after").alias("date"), F.col("date").alias("previous_date"), F.lit(None).alias("now"),
                 value.alias("was")))))
    both = placed.where("date IS NOT NULL AND previous_date IS NOT NULL").groupBy(
        "date", *POSITION, "previous_date").agg(F.max("was").alias("was"), F.max("now").alias("now"))

    def stored(state: str, field: str):
        return F.coalesce(F.col(state)[field], F.lit(0.0))

    was, now = F.col("previous_size"), F.col("size")
    change = (F.when(was == 0, "opened").when(now == 0, "closed").when((was > 0) != (now > 0), "flipped")
              .when(F.abs(now) > F.abs(was), "increased").otherwise("reduced"))
    return both.select(
        "date", *POSITION, "previous_date", stored("was", "size").alias("previous_size"),
        stored("now", "size").alias("size"), stored("was", "notional").alias("previous_notional"),
        stored("now", "notional").alias("notional")).where(was != now).select(
        "date", *POSITION, "previous_date", change.alias("change"), "previous_size", "size",
        "previous_notional", "notional")


def liquidation_distance(snapshots: DataFrame, marks: DataFrame) -> DataFrame:
    """Open notional per day and market by how far the mark price is from liquidation.

    Positions count with their latest capture of the day, and the mark is the last one known
    at that time.  It is looked up once per market and capture, not per position.
    """
    captured = snapshots.withColumn("ms", snapshot_ms("file_name"))
    held = latest_per_key(captured.withColumn("captured_ms", F.col("ms")), ["date", *POSITION], ["ms", "file_name"],
                          ["size", "notional", "liquidation_price", "captured_ms"])

    known = marks.select("market", F.unix_micros("timestamp").alias("micros"), F.struct(
        F.col("mark_price").cast("double").alias("price")).alias("mark")).where("micros IS NOT NULL")
    asked = captured.where("ms IS NOT NULL").select("market", "ms").distinct().withColumn(
        "micros", F.col("ms") * 1000)
    # A market has at most one mark a minute, so its rows are bounded by the calendar.
    so_far = Window.partitionBy("market").orderBy("micros", F.col("ms").isNotNull(), "mark").rowsBetween(
        Window.unboundedPreceding, 0)
    priced = known.unionByName(asked, allowMissingColumns=True).withColumn(
        "mark", F.last("mark", ignorenulls=True).over(so_far)).where("ms IS NOT NULL").select(
        "market", F.col("ms").alias("captured_ms"), F.col("mark.price").alias("price"))

    distance = F.when(F.col("price") > 0, (F.col("price") - F.col("liquidation_price")) / F.col("price"))
    distance = F.when(F.col("size") < 0, -distance).otherwise(distance)
    bucket = (F.when(distance.isNull(), "unknown").when(distance < 0, "past").when(distance < 0.05, "0-5%")
              .when(distance < 0.1, "5-10%").when(distance < 0.25, "10-25%").when(distance < 0.5, "25-50%")
              .otherwise("50%+"))
    return held.join(priced, ["market", "captured_ms"], "left").groupBy(
        "date", "market", bucket.alias("distance_bucket")).agg(
        F.count(F.lit(1)).alias("positions"), F.sum(magnitude("notional")).alias("open_notional_usd"))


def value_at_risk(snapshots: DataFrame, marks: DataFrame, tail: float = 0.05) -> DataFrame:
    """What each account could lose in a day, by applying each past day's market moves to its positions.

    A market's moves are one array with a place per day, so this table is bounded by the number
    of markets and the calendar.  The positions are dealt out by account once; applying the
    moves, adding up and ranking the days then need no further shuffle.
    """
    day = utc_date("timestamp")
    first, last = marks.agg(F.min(day), F.max(day)).first()
    days = (last - first).days if first else 0
    closes = marks.where("mark_price IS NOT NULL").groupBy("market", day.alias("day")).agg(
        F.max(F.struct("timestamp", F.col("mark_price").cast("double").alias("close"))).alias("last"))
    before = F.lag("last.close").over(Window.partitionBy("market").orderBy("day"))
    moves = closes.select("market", F.datediff("day", F.lit(first).cast("date")).alias("place"), F.coalesce(
        F.when(before > 0, F.col("last.close") / before - 1), F.lit(0.0)).alias("move"))
    by_day = F.map_from_entries(F.collect_list(F.struct("place", "move")))
    no_moves = F.array_repeat(F.lit(0.0), days)
    places = F.sequence(F.lit(1), F.lit(days)) if days else F.array().cast("array<int>")
    moves = moves.groupBy("market").agg(by_day.alias("by_day")).select("market", F.transform(
        places, lambda place: F.coalesce(F.col("by_day")[place], F.lit(0.0))).alias("moves"))

    latest = last_capture_rows(snapshots.where(F.col("date") == F.lit(latest_date(snapshots))))
    held = latest_per_key(latest.repartition("user"), POSITION, [], ["size", "notional"]).where("size <> 0")
    applied = held.join(F.broadcast(moves), "market", "left").select(
        "user", "notional", F.posexplode_outer(F.coalesce("moves", no_moves)).alias("place", "move"))
    daily = applied.groupBy("user", "place").agg(
        F.count(F.lit(1)).alias("positions"), F.sum(magnitude("notional")).alias("gross"),
        F.sum(F.col("notional") * F.col("move")).alias("gain"))
    worst = int(tail * days) + 1
    ranked = daily.groupBy("user").agg(
        F.max("positions").alias("positions"), F.max("gross").alias("gross_notional_usd"),
        F.slice(F.sort_array(F.collect_list(F.when(F.col("gain").isNotNull(), F.struct("gain", "place")))), 1, worst)
        .alias("days"))

    def loss(place: int):
        return F.lit(0.0) - F.get("days", place)["gain"]

    total = F.aggregate("days", F.lit(0.0), lambda sum_, each: sum_ - each["gain"])
    return ranked.select(
        "user", "positions", "gross_notional_usd", F.lit(days).cast("long").alias("scenarios"),
        loss(worst - 1).alias("var_95_usd"), F.when(F.size("days") > 0, total / worst).alias("expected_shortfall_usd"),
        loss(0).alias("worst_loss_usd"),
        F.date_add(F.lit(first).cast("date"), F.get("days", 0)["place"] + 1).alias("worst_day"))
