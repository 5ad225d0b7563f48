"""DuckDB statements that state what the producer-side jobs return, for tests.

``FRAME_CTES`` unpivots the vendor frames generically: every ``<field>_<code>``
column becomes a (field, code, value) row, NaN is dropped like null, and the
fields are folded back per frame row and code.
"""

from barflow.plans.warehouse_sql import COMPANY_CTES, FEED_CTES, STAR_CTE, norm

FRAME_CTES = """
cells AS (
  UNPIVOT vendor_frames ON COLUMNS(* EXCLUDE (frame_id, fetched_at, bar_start)) INTO NAME col VALUE val),
named AS (
  SELECT frame_id, fetched_at, bar_start,
         regexp_extract(col, '^(close|high|low|open|volume|dividends|stock_splits)_(.+)$', 1) AS field,
         regexp_extract(col, '^(close|high|low|open|volume|dividends|stock_splits)_(.+)$', 2) AS code, val
  FROM cells WHERE NOT isnan(val)),
unpivoted AS (
  SELECT frame_id, fetched_at, bar_start AS date, upper(code) || '.WA' AS symbol,
         max(val) FILTER (WHERE field = 'close') AS close, max(val) FILTER (WHERE field = 'high') AS high,
         max(val) FILTER (WHERE field = 'low') AS low, max(val) FILTER (WHERE field = 'open') AS open,
         max(val) FILTER (WHERE field = 'volume') AS volume,
         max(val) FILTER (WHERE field = 'dividends') AS dividends,
         max(val) FILTER (WHERE field = 'stock_splits') AS stock_splits
  FROM named GROUP BY frame_id, fetched_at, bar_start, code)"""


def _quotes(list_name: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT date, symbol, close, high, low, open, volume, fetched_at FROM (
    SELECT timezone('Europe/Warsaw', date) AS date, symbol, close, high, low, open, volume, fetched_at,
           row_number() OVER (PARTITION BY timezone('Europe/Warsaw', date), symbol
                              ORDER BY fetched_at DESC, frame_id DESC) AS rn
    FROM unpivoted
    WHERE symbol IN (SELECT {norm('symbol')} FROM symbol_lists
                     WHERE list_name = '{list_name}' AND removed_at IS NULL))
  WHERE rn = 1)"""


GATE_CTES = """
runs AS (
  SELECT DISTINCT run_id, dag_id, timezone('Europe/Warsaw', started_at) AS tick FROM schedule_ticks
  WHERE started_at IS NOT NULL),
gated AS (
  SELECT run_id, dag_id, tick, (hour(tick) * 60 + minute(tick)) BETWEEN 555 AND 1035 AS passes,
         CASE WHEN (hour(tick) * 60 + minute(tick)) BETWEEN 555 AND 1035
              THEN date_trunc('minute', tick - INTERVAL 16 MINUTE) END AS target
  FROM runs)"""

UNPIVOTED_FRAMES = f"""WITH {FRAME_CTES}
SELECT frame_id, fetched_at, date, symbol, close, high, low, open, volume FROM unpivoted"""

BAR_WALL_CLOCK = """
SELECT DISTINCT bar_start AS date, timezone('Europe/Warsaw', bar_start) AS wall FROM vendor_frames"""

WATCHLIST_QUOTES = f"""WITH {FRAME_CTES}, {_quotes('watchlist', 'quotes')}
SELECT * FROM quotes"""

HOURLY_WATCHLIST_BARS = f"""WITH {FRAME_CTES}, {_quotes('watchlist', 'quotes')}
SELECT symbol, date_trunc('hour', date) AS bucket_start,
       arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume, count(*) AS bars
FROM quotes GROUP BY ALL"""

REVISED_FRAME_BARS = f"""WITH {FRAME_CTES}
SELECT date, symbol, count(DISTINCT (close, high, low, open, volume)) AS versions,
       count(DISTINCT frame_id) AS frames, list(close ORDER BY fetched_at, frame_id)[1] AS first_close,
       list(close ORDER BY fetched_at DESC, frame_id DESC)[1] AS last_close
FROM unpivoted GROUP BY ALL HAVING count(DISTINCT (close, high, low, open, volume)) >= 2"""

CORPORATE_ACTIONS = f"""WITH {FRAME_CTES},
events AS (
  SELECT frame_id, fetched_at, date, symbol, 'dividend' AS kind, dividends AS value FROM unpivoted
  WHERE dividends > 0
  UNION ALL
  SELECT frame_id, fetched_at, date, symbol, 'split', stock_splits FROM unpivoted WHERE stock_splits > 0)
SELECT symbol, timezone('Europe/Warsaw', date) AS date, kind, arg_max(value, (fetched_at, frame_id)) AS value,
       min(fetched_at) AS first_seen
FROM events GROUP BY ALL"""

SESSION_GATE = f"""WITH {GATE_CTES}
SELECT * FROM gated"""

LATEST_WATCHLIST_MINUTE = f"""WITH {FRAME_CTES}, {_quotes('watchlist', 'quotes')}
SELECT * FROM quotes WHERE date = (SELECT max(date) FROM quotes)"""

DELAYED_FEED = f"""WITH {FRAME_CTES}, {_quotes('universe', 'quotes')}, {GATE_CTES}
SELECT g.run_id, g.tick, q.date, q.symbol, q.close, q.high, q.low, q.open, q.volume
FROM gated g JOIN quotes q ON q.date = g.target WHERE g.passes"""

PUBLISHED_STAR = f"""WITH {FRAME_CTES}, {_quotes('universe', 'quotes')}, {GATE_CTES},
facts AS (SELECT * EXCLUDE fetched_at FROM quotes WHERE date IN (SELECT target FROM gated WHERE passes)),
{COMPANY_CTES}, {STAR_CTE}
SELECT * FROM star"""

RECONCILED_MINUTES = f"""WITH {FEED_CTES}, {FRAME_CTES}, {_quotes('watchlist', 'quotes')},
feed AS (
  SELECT * FROM (SELECT * REPLACE ({norm('symbol')} AS symbol) FROM valid)
  QUALIFY row_number() OVER (PARTITION BY date, symbol
                             ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1),
shared AS (SELECT symbol, CAST(date AS DATE) AS day FROM feed INTERSECT SELECT symbol, CAST(date AS DATE) FROM quotes)
SELECT coalesce(f.date, q.date) AS date, coalesce(f.symbol, q.symbol) AS symbol,
       CASE WHEN f.date IS NULL THEN 'vendor_only' WHEN q.date IS NULL THEN 'feed_only'
            WHEN (f.close, f.high, f.low, f.open, f.volume) IS NOT DISTINCT FROM
                 (q.close, q.high, q.low, q.open, q.volume) THEN 'match' ELSE 'mismatch' END AS status,
       f.close AS feed_close, q.close AS vendor_close
FROM feed f FULL JOIN quotes q ON f.date = q.date AND f.symbol = q.symbol
WHERE (coalesce(f.symbol, q.symbol), CAST(coalesce(f.date, q.date) AS DATE)) IN (SELECT (symbol, day) FROM shared)"""

EMPTY_TICK_SLICES = f"""WITH {FRAME_CTES}, {_quotes('universe', 'quotes')}, {GATE_CTES}
SELECT run_id, tick, target FROM gated WHERE passes AND target NOT IN (SELECT date FROM quotes)"""

RETRIED_TICKS = f"""WITH {GATE_CTES},
logical AS (SELECT DISTINCT run_id, logical_ts FROM schedule_ticks)
SELECT g.dag_id, l.logical_ts, count(DISTINCT g.run_id) AS runs,
       count(DISTINCT g.run_id) FILTER (WHERE g.passes) AS passing, count(DISTINCT g.target) AS targets
FROM gated g JOIN logical l USING (run_id) GROUP BY ALL HAVING count(DISTINCT g.run_id) >= 2"""

TICK_GAPS = """
WITH m AS (SELECT DISTINCT dag_id, logical_ts FROM schedule_ticks WHERE run_type = 'scheduled'),
p AS (SELECT dag_id, logical_ts, lag(logical_ts) OVER (PARTITION BY dag_id ORDER BY logical_ts) AS prev FROM m)
SELECT dag_id, prev + INTERVAL 1 MINUTE AS gap_start, logical_ts - INTERVAL 1 MINUTE AS gap_end,
       (epoch(logical_ts - prev) / 60 - 1)::INT AS minutes
FROM p WHERE prev IS NOT NULL AND epoch(logical_ts - prev) > 60
  AND CAST(timezone('UTC', prev) AS DATE) = CAST(timezone('UTC', logical_ts) AS DATE)"""

AS_OF_BARS = f"""WITH {FRAME_CTES}, {_quotes('watchlist', 'quotes')}, {GATE_CTES},
syms AS (SELECT DISTINCT symbol FROM quotes)
SELECT g.run_id, s.symbol, g.target, q.date AS bar_date, q.close,
       (epoch(g.target - q.date) // 60)::INT AS age_minutes
FROM gated g CROSS JOIN syms s
ASOF JOIN quotes q ON q.symbol = s.symbol AND q.date <= g.target
WHERE g.passes AND CAST(q.date AS DATE) = CAST(g.target AS DATE)"""

REPLAYED_FEED = f"""WITH {FRAME_CTES}, {_quotes('universe', 'quotes')}
SELECT date + INTERVAL 16 MINUTE AS tick, date, symbol, close, high, low, open, volume FROM quotes
WHERE second(date) = 0 AND (hour(date) * 60 + minute(date)) BETWEEN 539 AND 1019"""

RETURN_CORRELATION = f"""WITH {FRAME_CTES}, {_quotes('watchlist', 'quotes')},
spans AS (
  SELECT symbol, date, lag(date) OVER w AS since, close / lag(close) OVER w - 1 AS ret
  FROM quotes WHERE close > 0 WINDOW w AS (PARTITION BY symbol, CAST(date AS DATE) ORDER BY date))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM spans a JOIN spans b ON a.date = b.date AND a.since = b.since AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2"""

TOTAL_RETURN_INDEX = f"""WITH {FRAME_CTES}, {_quotes('watchlist', 'quotes')},
closes AS (
  SELECT symbol, CAST(date AS DATE) AS day, arg_max(close, date) AS close FROM quotes WHERE close > 0 GROUP BY ALL),
spans AS (SELECT *, lag(day) OVER w AS since, lag(close) OVER w AS before FROM closes
          WINDOW w AS (PARTITION BY symbol ORDER BY day)),
reported AS (
  SELECT symbol, CAST(timezone('Europe/Warsaw', date) AS DATE) AS day, date, dividends, NULL AS stock_splits,
         fetched_at, frame_id FROM unpivoted WHERE dividends > 0
  UNION ALL
  SELECT symbol, CAST(timezone('Europe/Warsaw', date) AS DATE), date, NULL, stock_splits, fetched_at, frame_id
  FROM unpivoted WHERE stock_splits > 0),
events AS (
  SELECT * FROM reported
  QUALIFY row_number() OVER (PARTITION BY symbol, date, dividends IS NULL ORDER BY fetched_at DESC, frame_id DESC) = 1),
ratios AS (
  SELECT s.symbol, s.day, s.close, coalesce(product(e.stock_splits), 1) AS split, coalesce(sum(e.dividends), 0) AS dividend,
         coalesce(product(e.stock_splits), 1) * (s.close + coalesce(sum(e.dividends), 0)) / s.before AS ratio
  FROM spans s LEFT JOIN events e ON e.symbol = s.symbol AND e.day > s.since AND e.day <= s.day
  GROUP BY s.symbol, s.day, s.close, s.before)
SELECT *, product(coalesce(ratio, 1)) OVER (PARTITION BY symbol ORDER BY day) AS total_return FROM ratios"""


DELIVERED_RUNS = f"""WITH {FEED_CTES}, {GATE_CTES},
opened AS (SELECT DISTINCT g.run_id, g.target, date_trunc('minute', t.started_at) AS opens
           FROM gated g JOIN schedule_ticks t USING (run_id) WHERE g.passes)
SELECT o.run_id, o.target, count(v.kafka_ts) FILTER (WHERE v.kafka_ts < o.opens + INTERVAL 5 MINUTE) AS on_time,
       count(v.kafka_ts) FILTER (WHERE v.kafka_ts >= o.opens + INTERVAL 5 MINUTE) AS late, min(v.kafka_ts) AS first_arrival
FROM opened o LEFT JOIN valid v ON v.date = o.target AND v.kafka_ts >= o.opens AND v.kafka_ts < o.opens + INTERVAL 24 HOUR
GROUP BY ALL"""
