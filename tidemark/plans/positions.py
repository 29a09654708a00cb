"""Position, balance and account snapshot jobs over a lake root.

Single-day jobs default to the middle day folder and, where they need one,
the market or token with the most rows that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import positions as ops
from tidemark.operators.staging import stage_positions as stage_positions_op
from tidemark.operators.staging import stage_positions_last_file as last_file_op
from tidemark.plans.common import busiest, middle_date, resolve_as_of, save
from tidemark.plans.fills import middle_date_sql
from tidemark.sources.lake import DateLike, as_date, read_lake


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return read_lake(spark, root, "perp_positions")


def _staged(spark: SparkSession, root: str, as_of: DateLike | None) -> DataFrame:
    raw = _positions(spark, root)
    return stage_positions_op(raw, resolve_as_of(raw, as_of))


def stage_positions(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Latest capture of each position per day over 30 days; rewrites staged_positions."""
    return save(spark, _staged(spark, root, as_of), "staged_positions")


def stage_positions_last_file(spark: SparkSession, root: str,
                              as_of: DateLike | None = None) -> DataFrame:
    """Staged positions from each day's last capture file only."""
    raw = _positions(spark, root)
    return last_file_op(raw, resolve_as_of(raw, as_of))


def open_interest(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Daily open interest and leverage per market; rewrites the open_interest table."""
    return save(spark, ops.open_interest(_staged(spark, root, as_of)), "open_interest")


def approx_median_leverage(spark: SparkSession, root: str,
                           as_of: DateLike | None = None) -> DataFrame:
    """Approximate median and p90 leverage per day and market over staged positions."""
    return ops.approx_leverage_quantiles(_staged(spark, root, as_of))


def long_short_notional(spark: SparkSession, root: str) -> DataFrame:
    """Long and short notional as stored and rows per day and market, every capture."""
    return ops.long_short_notional(_positions(spark, root))


def top_positions(spark: SparkSession, root: str, day: DateLike | None = None,
                  market: str | None = None, n: int = 20) -> DataFrame:
    """Largest positions of one market on one day by absolute size."""
    raw = _positions(spark, root)
    d = as_date(day) if day is not None else middle_date(raw)
    m = market if market is not None else busiest(raw.where(F.col("date") == F.lit(d)), "market")
    return ops.top_positions(raw, d, m, n)


def top_accounts(spark: SparkSession, root: str, day: DateLike | None = None,
                 n: int = 20) -> DataFrame:
    """Largest user and venue accounts by value on one day."""
    raw = read_lake(spark, root, "account_values")
    d = as_date(day) if day is not None else middle_date(raw)
    return ops.top_accounts(raw, d, n)


def top_balances(spark: SparkSession, root: str, day: DateLike | None = None,
                 token: str | None = None, n: int = 20) -> DataFrame:
    """Largest holders of one spot token on one day."""
    raw = read_lake(spark, root, "spot_balances")
    d = as_date(day) if day is not None else middle_date(raw)
    t = token if token is not None else busiest(raw.where(F.col("date") == F.lit(d)), "token")
    return ops.top_balances(raw, d, t, n)


def account_exposure_by_venue(spark: SparkSession, root: str) -> DataFrame:
    """Daily account totals per venue from the day's last capture."""
    return ops.account_exposure_by_venue(read_lake(spark, root, "account_values"))


def spot_holdings_by_token(spark: SparkSession, root: str) -> DataFrame:
    """Daily holders and balances per spot token from the day's last capture."""
    return ops.spot_holdings_by_token(read_lake(spark, root, "spot_balances"))


def snapshot_file_times(spark: SparkSession, root: str) -> DataFrame:
    """Each position capture file with its capture time, rows and whether it is last."""
    return ops.snapshot_file_times(_positions(spark, root))


CAPTURE_MS_SQL = "TRY_CAST(NULLIF(regexp_extract(file_name, '_([0-9]+)\\.parquet', 1), '') AS BIGINT)"

#: Staged positions: latest capture per (date, user, market) over the trailing 30 days.
STAGED_POSITIONS_CTE_SQL = f"""
pos_params AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS as_of FROM perp_positions),
pos_window AS (SELECT *, {CAPTURE_MS_SQL} AS ms FROM perp_positions, pos_params
               WHERE date >= CAST(pos_params.as_of - INTERVAL 30 DAY AS DATE)),
pos_ranked AS (SELECT *, row_number() OVER (PARTITION BY date, "user", market
                       ORDER BY ms DESC NULLS LAST, file_name DESC) AS rn FROM pos_window),
staged_positions AS (
  SELECT "user" AS trader, market, size, notional, entry_price, liquidation_price,
         leverage_type, leverage, funding_pnl, account_value, account_mode,
         date AS snapshot_date FROM pos_ranked WHERE rn = 1)"""

#: Latest capture per position per day.
STAGE_POSITIONS_SQL = f"WITH {STAGED_POSITIONS_CTE_SQL} SELECT * FROM staged_positions"

#: Positions of each day's last capture file.
STAGE_POSITIONS_LAST_FILE_SQL = f"""
WITH p AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS as_of FROM perp_positions),
w AS (SELECT *, {CAPTURE_MS_SQL} AS ms FROM perp_positions, p
      WHERE date >= CAST(p.as_of - INTERVAL 30 DAY AS DATE)),
lastf AS (SELECT date, arg_max(file_name, (ms IS NOT NULL, coalesce(ms, 0), file_name)) AS f
          FROM w GROUP BY date),
d AS (SELECT DISTINCT w.* EXCLUDE (ms, as_of) FROM w JOIN lastf ON w.date = lastf.date
      AND w.file_name = lastf.f)
SELECT "user" AS trader, market, size, notional, entry_price, liquidation_price, leverage_type,
       leverage, funding_pnl, account_value, account_mode, date AS snapshot_date FROM d"""

#: Daily open interest per market.
OPEN_INTEREST_SQL = f"""WITH {STAGED_POSITIONS_CTE_SQL}
SELECT snapshot_date, market, count(*) AS open_positions, count(DISTINCT trader) AS traders,
       sum(abs(notional)) AS gross_oi_usd,
       sum(abs(notional)) FILTER (WHERE size > 0) AS long_oi_usd,
       sum(abs(notional)) FILTER (WHERE size < 0) AS short_oi_usd,
       avg(leverage) AS avg_leverage, CAST(median(leverage) AS DOUBLE) AS median_leverage,
       max(leverage) AS max_leverage,
       count(*) FILTER (WHERE leverage_type = 'isolated') AS isolated_positions,
       count(*) FILTER (WHERE leverage_type = 'cross') AS cross_positions
FROM staged_positions GROUP BY snapshot_date, market"""

#: Long and short notional as stored per day and market, every capture.
LONG_SHORT_NOTIONAL_SQL = """
SELECT date, market, coalesce(sum(notional) FILTER (WHERE size > 0), 0.0) AS long_notional,
       coalesce(sum(notional) FILTER (WHERE size < 0), 0.0) AS short_notional,
       count(*) AS positions
FROM perp_positions GROUP BY date, market
ORDER BY date, long_notional + abs(short_notional) DESC"""

#: Largest positions of the busiest market in the middle folder.
TOP_POSITIONS_SQL = f"""WITH {middle_date_sql("perp_positions")},
pick AS (SELECT market FROM perp_positions, mid WHERE date = day AND market IS NOT NULL
         GROUP BY market ORDER BY count(*) DESC, market LIMIT 1)
SELECT "user", size, notional, entry_price, liquidation_price, leverage_type, leverage
FROM perp_positions, mid, pick WHERE date = day AND perp_positions.market = pick.market
ORDER BY abs(size) DESC NULLS LAST, "user", file_name LIMIT 20"""

#: Largest accounts in the middle folder.
TOP_ACCOUNTS_SQL = f"""WITH {middle_date_sql("account_values")}
SELECT "user", dex, account_value, total_long_notional, total_short_notional
FROM account_values, mid WHERE date = day
ORDER BY account_value DESC NULLS LAST, "user", dex, file_name LIMIT 20"""

#: Largest holders of the busiest token in the middle folder.
TOP_BALANCES_SQL = f"""WITH {middle_date_sql("spot_balances")},
pick AS (SELECT token FROM spot_balances, mid WHERE date = day AND token IS NOT NULL
         GROUP BY token ORDER BY count(*) DESC, token LIMIT 1)
SELECT "user", balance FROM spot_balances, mid, pick
WHERE date = day AND spot_balances.token = pick.token
ORDER BY balance DESC NULLS LAST, "user", file_name LIMIT 20"""


def _last_capture_sql(table: str) -> str:
    return f"""lastf AS (SELECT date, arg_max(file_name, ({CAPTURE_MS_SQL} IS NOT NULL,
                      coalesce({CAPTURE_MS_SQL}, 0), file_name)) AS f FROM {table} GROUP BY date),
rows AS (SELECT DISTINCT t.* FROM {table} t JOIN lastf ON t.date = lastf.date
         AND t.file_name = lastf.f)"""


#: Account totals per day and venue from the last capture.
ACCOUNT_EXPOSURE_BY_VENUE_SQL = f"""WITH {_last_capture_sql("account_values")}
SELECT date, dex, count(DISTINCT "user") AS accounts, sum(account_value) AS total_account_value,
       count(*) FILTER (WHERE account_value < 0) AS underwater_accounts,
       sum(total_long_notional) AS long_notional, sum(total_short_notional) AS short_notional,
       sum(total_long_notional) - sum(total_short_notional) AS net_notional
FROM rows GROUP BY date, dex"""

#: Holders and balances per day and token from the last capture.
SPOT_HOLDINGS_BY_TOKEN_SQL = f"""WITH {_last_capture_sql("spot_balances")}
SELECT date, token, count(DISTINCT "user") AS holders, sum(balance) AS total_balance,
       sum(entry_value) AS total_entry_value, max(balance) AS max_balance
FROM rows GROUP BY date, token"""

#: Capture files with their parsed time and whether each is the day's last.
SNAPSHOT_FILE_TIMES_SQL = f"""
WITH f AS (SELECT date, file_name, {CAPTURE_MS_SQL} AS snapshot_ms, count(*) AS rows,
                  count(DISTINCT ("user", market)) AS positions
           FROM perp_positions GROUP BY date, file_name),
lastf AS (SELECT date, arg_max(file_name, (snapshot_ms IS NOT NULL, coalesce(snapshot_ms, 0),
                 file_name)) AS lf FROM f GROUP BY date)
SELECT f.date, file_name, snapshot_ms, make_timestamp(snapshot_ms * 1000) AS snapshot_at, rows,
       positions, file_name = lf AS is_last
FROM f JOIN lastf ON f.date = lastf.date"""


def funding_by_market(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Funding carried by open long and short positions per day and market."""
    return ops.funding_by_market(_staged(spark, root, as_of))


def oi_concentration(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Herfindahl concentration of open interest per day and market."""
    return ops.oi_concentration(_staged(spark, root, as_of))


#: Herfindahl index of open interest per day and market.
OI_CONCENTRATION_SQL = f"""WITH {STAGED_POSITIONS_CTE_SQL},
g AS (SELECT snapshot_date, market, count(*) AS positions, sum(abs(notional)) AS gross_oi_usd,
             sum(abs(notional) * abs(notional)) AS squares
      FROM staged_positions GROUP BY snapshot_date, market)
SELECT snapshot_date, market, positions, gross_oi_usd,
       CASE WHEN gross_oi_usd = 0 THEN NULL ELSE squares / (gross_oi_usd * gross_oi_usd) END AS hhi,
       CASE WHEN gross_oi_usd = 0 OR squares = 0 THEN NULL
            ELSE (gross_oi_usd * gross_oi_usd) / squares END AS effective_positions
FROM g"""


#: Cumulative funding of open positions per day and market.
FUNDING_BY_MARKET_SQL = f"""WITH {STAGED_POSITIONS_CTE_SQL}
SELECT snapshot_date, market, count(*) AS positions,
       count(*) FILTER (WHERE size > 0) AS long_positions,
       count(*) FILTER (WHERE size < 0) AS short_positions,
       coalesce(sum(funding_pnl) FILTER (WHERE size > 0), 0.0) AS long_funding_pnl,
       coalesce(sum(funding_pnl) FILTER (WHERE size < 0), 0.0) AS short_funding_pnl,
       sum(funding_pnl) AS net_funding_pnl
FROM staged_positions GROUP BY snapshot_date, market"""
