"""DuckDB statements that state what the company and exchange jobs return, for tests."""

from barflow.plans.warehouse_sql import EDGE_WHITE_SPACE, FEED_CTES, norm

_TRIM_UPPER_EXCHANGE = f"upper(regexp_replace(exchange, {EDGE_WHITE_SPACE}, '', 'g'))"

CURRENT_STOCK_ROWS = f"""
SELECT symbol, name, sector, industry, exchange FROM (
  SELECT {norm('symbol')} AS symbol, name, sector, industry, {_TRIM_UPPER_EXCHANGE} AS exchange,
         row_number() OVER (PARTITION BY {norm('symbol')} ORDER BY updated_at DESC, profile_id DESC) AS rn
  FROM company_profiles)
WHERE rn = 1"""

CURRENT_EXCHANGE_ROWS = f"""
SELECT exchange, country, currency FROM (
  SELECT {_TRIM_UPPER_EXCHANGE} AS exchange, country, currency,
         row_number() OVER (PARTITION BY {_TRIM_UPPER_EXCHANGE} ORDER BY updated_at DESC, venue_id DESC) AS rn
  FROM exchange_venues)
WHERE rn = 1"""

PROFILE_VALIDITY = f"""
WITH p AS (
  SELECT profile_id, {norm('symbol')} AS symbol, name, sector, industry, {_TRIM_UPPER_EXCHANGE} AS exchange,
         updated_at FROM company_profiles),
k AS (
  SELECT *, row_number() OVER w = 1
              OR (name, sector, industry, exchange) IS DISTINCT FROM
                 (lag(name) OVER w, lag(sector) OVER w, lag(industry) OVER w, lag(exchange) OVER w) AS keep
  FROM p WINDOW w AS (PARTITION BY symbol ORDER BY updated_at, profile_id))
SELECT profile_id, symbol, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, name, sector, industry, exchange,
       lead(updated_at) OVER w IS NULL AS is_current
FROM k WHERE keep WINDOW w AS (PARTITION BY symbol ORDER BY updated_at, profile_id)"""


def _quarterly(table: str, key: str, source: str) -> str:
    return f"""
SELECT '{table}' AS table_name, quarter_start, versions, keys - added AS rows_replaced, added AS rows_added,
       sum(added) OVER (ORDER BY quarter_start) AS total_rows
FROM (SELECT CAST(date_trunc('quarter', updated_at) AS DATE) AS quarter_start, count(*) AS versions,
             count(DISTINCT key) AS keys, count(DISTINCT key) FILTER (WHERE quarter = first) AS added
      FROM (SELECT *, date_trunc('quarter', updated_at) AS quarter,
                   min(date_trunc('quarter', updated_at)) OVER (PARTITION BY key) AS first
            FROM (SELECT {key} AS key, updated_at FROM {source}))
      GROUP BY ALL)"""


QUARTERLY_REFRESHES = (_quarterly("stock_info_dim", norm("symbol"), "company_profiles") + " UNION ALL "
                       + _quarterly("exchange_info_dim", _TRIM_UPPER_EXCHANGE, "exchange_venues"))

SECTOR_INDEX = f"""WITH {FEED_CTES},
latest AS (
  SELECT {norm('symbol')} AS symbol, date, close FROM valid
  QUALIFY row_number() OVER (PARTITION BY date, {norm('symbol')}
                             ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1),
closes AS (
  SELECT symbol, CAST(date AS DATE) AS day, arg_max(close, date) AS close FROM latest WHERE close > 0 GROUP BY ALL),
returns AS (
  SELECT symbol, day, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret FROM closes),
means AS (
  SELECT sector, day, count(ret) AS symbols, coalesce(avg(ret), 0) AS ret
  FROM returns JOIN ({CURRENT_STOCK_ROWS}) USING (symbol) WHERE sector IS NOT NULL GROUP BY ALL)
SELECT *, product(1 + ret) OVER (PARTITION BY sector ORDER BY day) AS level FROM means"""
