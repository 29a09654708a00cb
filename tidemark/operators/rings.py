"""Finds traders who trade in a circle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import notional, utc_date

MARKET_DAY = ["trade_date", "dex", "coin"]


def sold_between(fills: DataFrame) -> DataFrame:
    """For each two traders ``x`` < ``y`` that met on a day in a market, ``x_to_y`` and ``y_to_x`` in dollars.

    Null where one never sold to the other.  Every taker row of a trade meets every maker row of
    another address; repeated rows count once.
    """
    once = fills.groupBy("trade_id", "address", "side", "price", "size", "crossed").agg(
        F.min(F.struct("timestamp", "dex", "coin")).alias("at"))
    takers = once.where("crossed").select(
        "trade_id", F.col("address").alias("taker"), "side", notional("price", "size").alias("usd"),
        utc_date("at.timestamp").alias("trade_date"), "at.dex", "at.coin")
    makers = once.where("NOT crossed").select("trade_id", F.col("address").alias("maker"))
    met = takers.join(makers, "trade_id").where("taker <> maker")
    seller = F.when(F.col("side") == "buy", F.col("maker")).otherwise(F.col("taker"))
    sides = met.select(*MARKET_DAY, "usd", seller.alias("seller"), F.least("taker", "maker").alias("x"),
                       F.greatest("taker", "maker").alias("y"))
    return sides.groupBy(*MARKET_DAY, "x", "y").agg(
        F.sum(F.when(F.col("seller") == F.col("x"), F.col("usd"))).alias("x_to_y"),
        F.sum(F.when(F.col("seller") == F.col("y"), F.col("usd"))).alias("y_to_x"))


def trade_rings(fills: DataFrame) -> DataFrame:
    """Each three traders that sold to one another in a circle in one market on one day.

    Every pair points from the trader with fewer partners to the one with more.  A triangle is
    found at the trader both of whose pairs point away, so a market maker, to whom nearly all
    pairs point, starts few searches.
    """
    pairs = sold_between(fills)
    partners = pairs.select(*MARKET_DAY, F.explode(F.array("x", "y")).alias("trader")).groupBy(
        *MARKET_DAY, "trader").agg(F.count("*").alias("partners"))
    for end in ("x", "y"):
        pairs = pairs.join(partners.withColumnsRenamed({"trader": end, "partners": f"{end}_partners"}), [*MARKET_DAY, end])
    rank = [F.struct(F.col(f"{end}_partners").alias("partners"), F.col(end).alias("trader")) for end in ("x", "y")]
    pair = F.struct("x", "y", "x_to_y", "y_to_x")
    outward = rank[0] < rank[1]
    directed = pairs.select(*MARKET_DAY, F.when(outward, F.col("x")).otherwise(F.col("y")).alias("low"),
                            F.when(outward, F.col("y")).otherwise(F.col("x")).alias("high"), pair.alias("pair"))
    other = directed.withColumnsRenamed({"high": "other", "pair": "other_pair"})
    open_triangles = directed.join(other, [*MARKET_DAY, "low"]).where("high < other").select(
        *MARKET_DAY, F.col("high").alias("x"), F.col("other").alias("y"), "pair", "other_pair")
    third = pairs.select(*MARKET_DAY, "x", "y", pair.alias("third"))
    # Of three traders a < b < c the pairs sort as (a, b), (a, c), (b, c).
    triangles = open_triangles.join(third, [*MARKET_DAY, "x", "y"]).select(
        *MARKET_DAY, F.array_sort(F.array("pair", "other_pair", "third")).alias("pairs"))
    ab, ac, bc = (F.col("pairs")[i] for i in range(3))

    def ring(second, third, *usd):
        return F.struct(ab["x"].alias("trader_a"), second.alias("trader_b"), third.alias("trader_c"),
                        *[value.alias(name) for value, name in zip(usd, ("a_to_b_usd", "b_to_c_usd", "c_to_a_usd"))])

    rings = triangles.select(*MARKET_DAY, F.inline(F.array(
        ring(ab["y"], bc["y"], ab["x_to_y"], bc["x_to_y"], ac["y_to_x"]),
        ring(bc["y"], ab["y"], ac["x_to_y"], bc["y_to_x"], ab["y_to_x"]))))
    return rings.dropna(subset=["a_to_b_usd", "b_to_c_usd", "c_to_a_usd"]).withColumn(
        "ring_usd", F.least("a_to_b_usd", "b_to_c_usd", "c_to_a_usd"))
