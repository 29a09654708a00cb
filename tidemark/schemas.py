"""Explicit source schemas of the exchange lake.

Declaring the schema skips inference over thousands of files, fixes the
types of unsigned integers (read as ``decimal(20,0)``) and makes a column
that older files lack read as NULL instead of failing or changing type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEC = DecimalType(20, 10)
U64 = DecimalType(20, 0)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FILL_COLUMNS = (
    ("coin", StringType()),
    ("dex", StringType()),
    ("asset_class", StringType()),
    ("base_symbol", StringType()),
    ("quote_symbol", StringType()),
    ("price", DEC),
    ("size", DEC),
    ("side", StringType()),
    ("timestamp", TimestampType()),
    ("direction", StringType()),
    ("realized_pnl", DEC),
    ("tx_hash", StringType()),
    ("order_id", U64),
    ("trade_id", U64),
    ("fee", DEC),
    ("fee_token", StringType()),
    ("address", StringType()),
    ("crossed", BooleanType()),
    ("start_position", DEC),
    ("client_order_id", StringType()),
    ("builder", StringType()),
    ("builder_fee", DEC),
    ("deployer_fee", DEC),
    ("priority_gas", DEC),
    ("twap_id", U64),
    ("is_liquidation", BooleanType()),
    ("liquidation_mark_px", DEC),
    ("liquidation_method", StringType()),
    ("date", DateType()),
)

CANDLE_COLUMNS = (
    ("coin", StringType()),
    ("dex", StringType()),
    ("asset_class", StringType()),
    ("base_symbol", StringType()),
    ("quote_symbol", StringType()),
    ("timestamp", TimestampType()),
    ("open", DEC),
    ("high", DEC),
    ("low", DEC),
    ("close", DEC),
    ("volume", DEC),
    ("volume_quote", DEC),
    ("trade_count", LongType()),
    ("date", DateType()),
)

PERP_POSITION_COLUMNS = (
    ("user", StringType()),
    ("market", StringType()),
    ("size", DoubleType()),
    ("notional", DoubleType()),
    ("entry_price", DoubleType()),
    ("liquidation_price", DoubleType()),
    ("leverage_type", StringType()),
    ("leverage", LongType()),
    ("funding_pnl", DoubleType()),
    ("account_value", DoubleType()),
    ("account_mode", StringType()),
    ("file_name", StringType()),
    ("date", DateType()),
)

SPOT_BALANCE_COLUMNS = (
    ("user", StringType()),
    ("token", StringType()),
    ("balance", DoubleType()),
    ("entry_value", DoubleType()),
    ("file_name", StringType()),
    ("date", DateType()),
)

ACCOUNT_VALUE_COLUMNS = (
    ("user", StringType()),
    ("dex", StringType()),
    ("collateral_token", StringType()),
    ("account_value", DoubleType()),
    ("total_long_notional", DoubleType()),
    ("total_short_notional", DoubleType()),
    ("account_mode", StringType()),
    ("file_name", StringType()),
    ("date", DateType()),
)

BOOK_LEVEL = _struct(("px", StringType()), ("sz", StringType()), ("n", LongType()))

ORDER_BOOK_COLUMNS = (
    ("block_time_ms", LongType()),
    ("block_number", U64),
    ("bids", ArrayType(BOOK_LEVEL, True)),
    ("asks", ArrayType(BOOK_LEVEL, True)),
    ("dex", StringType()),
    ("file_name", StringType()),
    ("date", DateType()),
)

MARK_PRICE_COLUMNS = (
    ("market", StringType()),
    ("dex", StringType()),
    ("timestamp", TimestampType()),
    ("mark_price", DEC),
    ("date", DateType()),
)

FUNDING_RATE_COLUMNS = (
    ("market", StringType()),
    ("dex", StringType()),
    ("timestamp", TimestampType()),
    ("funding_rate", DEC),
    ("date", DateType()),
)

SCHEMAS: dict[str, StructType] = {
    "fills": _struct(*FILL_COLUMNS),
    "candles": _struct(*CANDLE_COLUMNS),
    "perp_positions": _struct(*PERP_POSITION_COLUMNS),
    "spot_balances": _struct(*SPOT_BALANCE_COLUMNS),
    "account_values": _struct(*ACCOUNT_VALUE_COLUMNS),
    "order_books": _struct(*ORDER_BOOK_COLUMNS),
    "mark_prices": _struct(*MARK_PRICE_COLUMNS),
    "funding_rates": _struct(*FUNDING_RATE_COLUMNS),
}

#: Fill columns that the source documents as always present.
REQUIRED_FILL_COLUMNS = (
    "coin", "dex", "asset_class", "base_symbol", "quote_symbol", "price", "size",
    "side", "timestamp", "direction", "realized_pnl", "tx_hash", "order_id",
    "trade_id", "fee", "fee_token", "address", "crossed", "start_position", "date",
)

#: Optional and late-added fill columns, watched for schema evolution.
OPTIONAL_FILL_COLUMNS = (
    "client_order_id", "builder", "builder_fee", "deployer_fee", "priority_gas",
    "twap_id", "is_liquidation", "liquidation_mark_px", "liquidation_method",
)


def schema(dataset: str) -> StructType:
    """The declared schema of a lake dataset."""
    try:
        return SCHEMAS[dataset]
    except KeyError:
        raise ValueError(f"unknown dataset {dataset!r}; known: {sorted(SCHEMAS)}") from None
