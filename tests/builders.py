"""Small hand-built inputs in the lake's schemas (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; columns not named are NULL."""
    schema = SCHEMAS[dataset]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def fill(trade_id, when, symbol, price, size, trader, side, pnl, fee, crossed,
         liquidated=False, dex="core", asset_class="perp", date=None, **extra) -> dict:
    stamp = ts(when)
    row = {
        "coin": symbol, "dex": dex, "asset_class": asset_class, "base_symbol": symbol,
        "quote_symbol": "USDX", "price": Decimal(str(price)), "size": Decimal(str(size)),
        "side": side, "timestamp": stamp, "direction": "Open Long" if side == "buy" else "Open Short",
        "realized_pnl": Decimal(str(pnl)), "tx_hash": f"0xtx{trade_id}", "order_id": Decimal(trade_id),
        "trade_id": Decimal(trade_id), "fee": Decimal(str(fee)), "fee_token": "USDX",
        "address": trader, "crossed": crossed, "start_position": Decimal(0),
        "is_liquidation": liquidated if asset_class == "perp" else None,
        "date": date or stamp.date(),
    }
    row.update(extra)
    return row


def trade(trade_id, when, symbol, price, size, taker, side, taker_pnl, maker, maker_pnl,
          liquidated=False, **extra) -> list[dict]:
    """Both sides of a trade: the taker pays a fee of 1, the maker takes the other side."""
    other = "sell" if side == "buy" else "buy"
    return [fill(trade_id, when, symbol, price, size, taker, side, taker_pnl, 1, True,
                 liquidated, **extra),
            fill(trade_id, when, symbol, price, size, maker, other, maker_pnl, 0, False, **extra)]


#: Five trades of four made-up traders over four weeks (2024-01-01 is a Monday).
G1_TRADES = (
    trade(1, "2024-01-01 10:00:00", "AAA", 100, 2, "a", "buy", 0, "b", 0)
    + trade(2, "2024-01-01 23:59:59.999", "AAA", 100, 4, "b", "buy", -50, "a", 100)
    + trade(3, "2024-01-07 23:59:59.999", "BBB", 50, 2, "a", "buy", 0, "b", -50)
    + trade(4, "2024-01-08 00:00:00", "AAA", 100, 1, "c", "sell", -1000, "a", 0, liquidated=True)
    + trade(5, "2024-01-22 12:00:00", "BBB", 50, 10, "d", "buy", 0, "c", 0)
)
