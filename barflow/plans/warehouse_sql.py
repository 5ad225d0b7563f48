"""DuckDB statements that state what the feed and warehouse jobs return, for tests.

They run over views named like the landed tables.  ``FEED_CTES`` decodes and
classifies the topic the way the Spark decoder does and defines ``classified``,
``valid`` and ``facts`` (the keyed fact table).
"""

_MEASURE_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"

FEED_CTES = f"""
rec AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS t
  FROM feed_records),
obj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_obj
  FROM rec),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(t, '$.Date') END AS d_t,
    CASE WHEN is_obj THEN json_type(t, '$.Symbol') END AS s_t,
    CASE WHEN is_obj THEN json_type(t, '$.Close') END AS c_t,
    CASE WHEN is_obj THEN json_type(t, '$.High') END AS h_t,
    CASE WHEN is_obj THEN json_type(t, '$.Low') END AS l_t,
    CASE WHEN is_obj THEN json_type(t, '$.Open') END AS o_t,
    CASE WHEN is_obj THEN json_type(t, '$.Volume') END AS v_t
  FROM obj),
fields AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
    CASE WHEN d_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(t, '$.Date') AS BIGINT)
         WHEN d_t = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.Date'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(t, '$.Date') AS BIGINT) END AS ms,
    CASE WHEN s_t = 'VARCHAR' THEN json_extract_string(t, '$.Symbol') END AS symbol,
    CASE WHEN c_t IN {_MEASURE_TYPES} THEN json_extract(t, '$.Close')::DOUBLE END AS close,
    CASE WHEN h_t IN {_MEASURE_TYPES} THEN json_extract(t, '$.High')::DOUBLE END AS high,
    CASE WHEN l_t IN {_MEASURE_TYPES} THEN json_extract(t, '$.Low')::DOUBLE END AS low,
    CASE WHEN o_t IN {_MEASURE_TYPES} THEN json_extract(t, '$.Open')::DOUBLE END AS open,
    CASE WHEN v_t IN {_MEASURE_TYPES} THEN json_extract(t, '$.Volume')::DOUBLE END AS volume,
    t IS NOT NULL AND (NOT is_obj
      OR coalesce(c_t NOT IN {_MEASURE_TYPES} AND c_t <> 'NULL', false)
      OR coalesce(h_t NOT IN {_MEASURE_TYPES} AND h_t <> 'NULL', false)
      OR coalesce(l_t NOT IN {_MEASURE_TYPES} AND l_t <> 'NULL', false)
      OR coalesce(o_t NOT IN {_MEASURE_TYPES} AND o_t <> 'NULL', false)
      OR coalesce(v_t NOT IN {_MEASURE_TYPES} AND v_t <> 'NULL', false)
      OR coalesce(s_t NOT IN ('VARCHAR', 'NULL'), false)) AS corrupt
  FROM typed),
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
    CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(((ms - (((ms % 1000) + 1000) % 1000)) // 1000) * 1000000) END AS date,
    symbol, close, high, low, open, volume, corrupt
  FROM fields),
classified AS (
  SELECT *, CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                 WHEN corrupt THEN 'corrupt'
                 WHEN date IS NULL THEN 'no_date'
                 WHEN symbol IS NULL THEN 'no_symbol' END AS reason
  FROM decoded),
valid AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, date, symbol, close, high, low, open, volume
  FROM classified WHERE reason IS NULL),
facts AS (
  SELECT date, symbol, close, high, low, open, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY date, symbol
                                 ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
    FROM valid) WHERE rn = 1)"""

# Unicode white space at either end, for trimming symbols.
EDGE_WHITE_SPACE = r"'^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$'"


def norm(expr: str) -> str:
    return f"upper(regexp_replace({expr}, {EDGE_WHITE_SPACE}, '', 'g'))"


DECODED_MESSAGES = f"""WITH {FEED_CTES}
SELECT kafka_partition, kafka_offset, kafka_ts, date, symbol, close, high, low, open, volume, corrupt FROM decoded"""

REJECTED_MESSAGES = f"""WITH {FEED_CTES}
SELECT kafka_partition, kafka_offset, kafka_ts, reason, decode(value) AS raw FROM classified WHERE reason IS NOT NULL"""

APPENDED_FACTS = f"""WITH {FEED_CTES}
SELECT date, symbol, close, high, low, open, volume FROM valid"""

UPSERTED_FACTS = f"""WITH {FEED_CTES}
SELECT * FROM facts"""

CALENDAR_OF_BAR_TIMES = f"""WITH {FEED_CTES}
SELECT date AS datetime, CAST(date AS DATE) AS date, year(date)::INT AS year, month(date)::INT AS month,
       day(date)::INT AS day, quarter(date)::INT AS quarter, weekofyear(date)::INT AS week,
       (dayofweek(date) + 1)::INT AS weekday, hour(date)::INT AS hour, minute(date)::INT AS minute,
       second(date)::INT AS second
FROM (SELECT DISTINCT date FROM valid)"""

_DAILY = """
daily AS (
  SELECT symbol, CAST(date AS DATE) AS day,
         arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume,
         count(*) AS bars, min(date) AS first_bar, max(date) AS last_bar
  FROM facts GROUP BY ALL)"""

DAILY_BARS = f"""WITH {FEED_CTES}, {_DAILY}
SELECT * FROM daily"""

DAILY_VWAP = f"""WITH {FEED_CTES}
SELECT symbol, CAST(date AS DATE) AS day,
       CASE WHEN sum(volume) <> 0 THEN sum(close * volume) / sum(volume) END AS vwap,
       sum(volume) AS volume, count(*) AS bars
FROM facts WHERE close IS NOT NULL AND volume IS NOT NULL GROUP BY ALL"""

_RETURNS = """
rets AS (
  SELECT symbol, date, lag(date) OVER w AS prev_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret
  FROM facts WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY symbol, CAST(date AS DATE) ORDER BY date))"""

MINUTE_RETURNS = f"""WITH {FEED_CTES}, {_RETURNS}
SELECT * FROM rets"""

ROLLING_VOLATILITY = f"""WITH {FEED_CTES}, {_RETURNS}
SELECT symbol, date, CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS vol20
FROM rets WINDOW w AS (PARTITION BY symbol, CAST(date AS DATE) ORDER BY date
                       ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

MOVING_AVERAGE_CLOSE = f"""WITH {FEED_CTES}
SELECT symbol, date, close, CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS sma20
FROM facts WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

OVERNIGHT_GAPS = f"""WITH {FEED_CTES}, {_DAILY}
SELECT * FROM (
  SELECT symbol, day, lag(day) OVER w AS prev_day, lag(close) OVER w AS prev_close, open,
         CASE WHEN lag(close) OVER w <> 0 THEN open / lag(close) OVER w - 1 END AS gap
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY day))
WHERE prev_day IS NOT NULL"""

TOP_VOLUME_DAILY = f"""WITH {FEED_CTES}, {_DAILY}
SELECT day, rank::INT AS rank, symbol, volume FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY volume DESC, symbol ASC) AS rank,
         symbol, volume
  FROM daily WHERE volume IS NOT NULL)
WHERE rank <= 5"""

PRICE_SPIKES = f"""WITH {FEED_CTES},
med AS (
  SELECT symbol, date, close, count(*) OVER w AS n, median(close) OVER w AS median
  FROM facts WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT symbol, date, close, median, close / median - 1 AS deviation
FROM med WHERE n = 10 AND median > 0 AND abs(close / median - 1) > 0.05"""

_SESSION = "(hour(date) * 60 + minute(date)) BETWEEN 539 AND 1019"

INTRADAY_VOLUME_PROFILE = f"""WITH {FEED_CTES},
s AS (SELECT symbol, CAST(date AS DATE) AS day, (hour(date) * 60 + minute(date) - 539) AS slot, volume
      FROM facts WHERE {_SESSION}),
dv AS (SELECT symbol, day, sum(volume) AS dvol FROM s GROUP BY ALL HAVING sum(volume) > 0),
days AS (SELECT symbol, count(*) AS days FROM dv GROUP BY ALL),
shares AS (SELECT s.symbol, s.slot, sum(coalesce(s.volume, 0) / dv.dvol) AS total
           FROM s JOIN dv USING (symbol, day) GROUP BY ALL),
grid AS (SELECT symbol, days, unnest(range(0, 481)) AS slot FROM days)
SELECT grid.symbol, grid.slot::INT AS slot, coalesce(shares.total, 0) / grid.days AS share, grid.days
FROM grid LEFT JOIN shares USING (symbol, slot)"""

FORWARD_FILLED_MINUTES = f"""WITH {FEED_CTES},
s AS (SELECT symbol, date, close, CAST(date AS DATE) AS day FROM facts
      WHERE close IS NOT NULL AND {_SESSION}),
firsts AS (SELECT symbol, day, min(date) AS first FROM s GROUP BY ALL),
grid AS (SELECT symbol, day, unnest(generate_series(first, day + INTERVAL 1019 MINUTE, INTERVAL 1 MINUTE))
           AS minute FROM firsts)
SELECT g.symbol, g.minute,
       (SELECT s.close FROM s WHERE s.symbol = g.symbol AND s.day = g.day AND s.date <= g.minute
        ORDER BY s.date DESC LIMIT 1) AS close,
       NOT EXISTS (SELECT 1 FROM s WHERE s.symbol = g.symbol AND s.date = g.minute) AS filled
FROM grid g"""

BAR_GAPS = f"""WITH {FEED_CTES},
s AS (SELECT DISTINCT symbol, CAST(date AS DATE) AS day, date_trunc('minute', date) AS m FROM facts
      WHERE {_SESSION}),
days AS (SELECT DISTINCT symbol, day FROM s),
grid AS (SELECT symbol, day, unnest(generate_series(day + INTERVAL 539 MINUTE, day + INTERVAL 1019 MINUTE,
                                                     INTERVAL 1 MINUTE)) AS m FROM days),
missing AS (SELECT g.symbol, g.day, g.m FROM grid g ANTI JOIN s USING (symbol, day, m)),
runs AS (SELECT *, m - to_minutes(row_number() OVER (PARTITION BY symbol, day ORDER BY m)) AS grp FROM missing)
SELECT symbol, day, min(m) AS gap_start, max(m) AS gap_end, count(*)::INT AS minutes
FROM runs GROUP BY symbol, day, grp"""

VOLUME_BY_WEEKDAY_HOUR = f"""WITH {FEED_CTES}
SELECT (dayofweek(date) + 1)::INT AS weekday, hour(date)::INT AS hour, sum(volume) AS volume, count(*) AS bars,
       count(DISTINCT CAST(date AS DATE)) AS days
FROM facts GROUP BY ALL"""

_LATENCY = """
lat AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, date, symbol,
         timezone('Europe/Warsaw', date) AS bar_utc,
         (epoch_us(kafka_ts) - epoch_us(timezone('Europe/Warsaw', date))) / 1e6 AS latency_s
  FROM valid)"""

FEED_LATENCY = f"""WITH {FEED_CTES}, {_LATENCY}
SELECT kafka_partition, kafka_offset, date, symbol, bar_utc, latency_s FROM lat"""

LATE_RECORDS = f"""WITH {FEED_CTES}, {_LATENCY}
SELECT kafka_partition, kafka_offset, date, symbol, latency_s,
       row_number() OVER (PARTITION BY date, symbol ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
         AS first_seen
FROM lat QUALIFY latency_s > 1260"""

RESENT_PAYLOADS = """
SELECT decode(value) AS raw, count(*) AS copies, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts,
       count(DISTINCT kafka_partition) AS partitions
FROM feed_records WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2"""

CORRECTED_BARS = f"""WITH {FEED_CTES}
SELECT date, symbol, count(DISTINCT (close, high, low, open, volume)) AS versions, count(*) AS records,
       list(close ORDER BY kafka_ts, kafka_partition, kafka_offset)[1] AS first_close,
       list(close ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC)[1] AS final_close
FROM valid GROUP BY ALL HAVING count(DISTINCT (close, high, low, open, volume)) >= 2"""

_UNIVERSE = f"""
universe AS (SELECT DISTINCT {norm('symbol')} AS symbol FROM symbol_lists
             WHERE list_name = 'universe' AND removed_at IS NULL)"""

UNIVERSE_FACTS = f"""WITH {FEED_CTES}, {_UNIVERSE}
SELECT * FROM facts WHERE symbol IN (SELECT symbol FROM universe)"""

SYMBOL_COVERAGE_DAILY = f"""WITH {FEED_CTES}, {_UNIVERSE},
d AS (SELECT DISTINCT CAST(date AS DATE) AS day, {norm('symbol')} AS symbol FROM facts)
SELECT day, count(*) FILTER (WHERE symbol IN (SELECT symbol FROM universe)) AS symbols,
       (SELECT count(*) FROM universe) AS universe,
       count(*) FILTER (WHERE symbol IN (SELECT symbol FROM universe)) / (SELECT count(*) FROM universe)
         AS coverage,
       count(*) FILTER (WHERE symbol NOT IN (SELECT symbol FROM universe)) AS other_symbols
FROM d GROUP BY day"""

_TRIMMED_EXCHANGE = f"upper(regexp_replace(exchange, {EDGE_WHITE_SPACE}, '', 'g'))"

COMPANY_CTES = f"""
stock AS (
  SELECT symbol, name, sector, industry, exchange FROM (
    SELECT {norm('symbol')} AS symbol, name, sector, industry, {_TRIMMED_EXCHANGE} AS exchange,
           row_number() OVER (PARTITION BY {norm('symbol')} ORDER BY updated_at DESC, profile_id DESC) AS rn
    FROM company_profiles) WHERE rn = 1),
venue AS (
  SELECT exchange, country, currency FROM (
    SELECT {_TRIMMED_EXCHANGE} AS exchange, country, currency,
           row_number() OVER (PARTITION BY {_TRIMMED_EXCHANGE} ORDER BY updated_at DESC, venue_id DESC) AS rn
    FROM exchange_venues) WHERE rn = 1)"""

UNKNOWN_SYMBOLS = f"""WITH {FEED_CTES}, {COMPANY_CTES}
SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
FROM facts WHERE {norm('symbol')} NOT IN (SELECT symbol FROM stock) GROUP BY symbol"""

_STAR = """
star AS (
  SELECT f.date, f.symbol, f.close, f.high, f.low, f.open, f.volume, CAST(f.date AS DATE) AS trade_date,
         year(f.date)::INT AS year, month(f.date)::INT AS month, quarter(f.date)::INT AS quarter,
         weekofyear(f.date)::INT AS week, (dayofweek(f.date) + 1)::INT AS weekday, hour(f.date)::INT AS hour,
         minute(f.date)::INT AS minute, s.name, s.sector, s.industry, s.exchange, v.country, v.currency
  FROM facts f LEFT JOIN stock s ON s.symbol = NORM_FACT LEFT JOIN venue v ON v.exchange = s.exchange)"""

STAR_CTE = _STAR.replace("NORM_FACT", norm("f.symbol"))

STAR_JOIN = f"""WITH {FEED_CTES}, {COMPANY_CTES}, {STAR_CTE}
SELECT * FROM star"""

SECTOR_DAILY_TURNOVER = f"""WITH {FEED_CTES}, {COMPANY_CTES}, {STAR_CTE}
SELECT trade_date, sector, coalesce(sum(close * volume), 0) AS turnover, sum(volume) AS volume,
       count(*) AS bars, count(DISTINCT symbol) AS symbols
FROM star GROUP BY ALL"""

EXCHANGE_DAILY_TURNOVER = f"""WITH {FEED_CTES}, {COMPANY_CTES}, {STAR_CTE}
SELECT trade_date, exchange, currency, coalesce(sum(close * volume), 0) AS turnover, count(*) AS bars
FROM star GROUP BY ALL"""

DISTINCT_SYMBOLS_DAILY = f"""WITH {FEED_CTES}
SELECT CAST(date AS DATE) AS day, count(*) AS records, count(DISTINCT symbol) AS est_symbols
FROM valid GROUP BY ALL"""

FACT_VERSIONS = f"""WITH {FEED_CTES},
marked AS (
  SELECT *, row_number() OVER w = 1 OR (close, high, low, open, volume) IS DISTINCT FROM
            (lag(close) OVER w, lag(high) OVER w, lag(low) OVER w, lag(open) OVER w, lag(volume) OVER w) AS started
  FROM valid WINDOW w AS (PARTITION BY date, symbol ORDER BY kafka_ts, kafka_partition, kafka_offset))
SELECT date, symbol, close, high, low, open, volume, row_number() OVER w AS version, kafka_ts AS known_from,
       lead(kafka_ts) OVER w AS known_to
FROM marked WHERE started
WINDOW w AS (PARTITION BY date, symbol ORDER BY kafka_ts, kafka_partition, kafka_offset)"""

STORED_FACTS = f"""WITH {FEED_CTES}
SELECT date, symbol, close, high, low, open, volume, CAST(date AS DATE) AS trade_date, year(date)::INT AS year,
       month(date)::INT AS month, day(date)::INT AS day, quarter(date)::INT AS quarter, weekofyear(date)::INT AS week,
       (dayofweek(date) + 1)::INT AS weekday, hour(date)::INT AS hour, minute(date)::INT AS minute,
       floor(second(date))::INT AS second
FROM valid"""

LANDED_BY_DAY = f"""WITH {FEED_CTES}, {COMPANY_CTES},
judged AS (
  SELECT c.kafka_ts, c.reason, c.symbol, c.reason IS NULL AND row_number() OVER (
           PARTITION BY c.reason IS NULL, c.date, c.symbol
           ORDER BY c.kafka_ts DESC, c.kafka_partition DESC, c.kafka_offset DESC) = 1 AS current
  FROM classified c)
SELECT CAST(kafka_ts AS DATE) AS day, count(*) AS landed, count(reason) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND NOT current) AS superseded,
       count(*) FILTER (WHERE current) AS current,
       count(*) FILTER (WHERE current AND s.symbol IS NULL) AS no_company,
       count(*) FILTER (WHERE current AND s.symbol IS NOT NULL AND v.exchange IS NULL) AS no_exchange
FROM judged j LEFT JOIN stock s ON s.symbol = """ + norm("j.symbol") + """ LEFT JOIN venue v ON v.exchange = s.exchange
GROUP BY ALL"""

# The number of files is the store's own affair and is left out.
WEEKLY_COMPACTIONS = f"""WITH {FEED_CTES},
weeks AS (SELECT DISTINCT date, symbol, date_trunc('week', kafka_ts) AS week FROM valid),
firsts AS (SELECT *, week = min(week) OVER (PARTITION BY date, symbol) AS added FROM weeks)
SELECT CAST(week AS DATE) AS week_start, count(*) AS keys, count(*) FILTER (WHERE NOT added) AS rows_replaced,
       count(*) FILTER (WHERE added) AS rows_added,
       sum(count(*) FILTER (WHERE added)) OVER (ORDER BY week) AS snapshot_rows
FROM firsts GROUP BY week"""

TURNOVER_CUBE = f"""WITH {FEED_CTES}, {COMPANY_CTES}, {STAR_CTE},
monthly AS (SELECT * EXCLUDE (month), CAST(date_trunc('month', trade_date) AS DATE) AS month FROM star)
SELECT grouping_id(month, exchange, sector)::INT AS level, currency, month, exchange, sector,
       coalesce(sum(close * volume), 0) AS turnover, count(*) AS bars, count(DISTINCT symbol) AS symbols
FROM monthly GROUP BY currency, CUBE (month, exchange, sector)"""

CHANGED_FACTS = f"""WITH {FEED_CTES},
earlier AS (
  SELECT * FROM valid WHERE kafka_ts < (SELECT max(kafka_ts) - INTERVAL 7 DAY FROM feed_records)
  QUALIFY row_number() OVER (PARTITION BY date, symbol
                             ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1),
compared AS (
  SELECT n.date, n.symbol, o.date IS NULL AS added, o.close AS old_close, n.close AS new_close,
         list_filter([CASE WHEN o.close IS DISTINCT FROM n.close THEN 'close' END,
                      CASE WHEN o.high IS DISTINCT FROM n.high THEN 'high' END,
                      CASE WHEN o.low IS DISTINCT FROM n.low THEN 'low' END,
                      CASE WHEN o.open IS DISTINCT FROM n.open THEN 'open' END,
                      CASE WHEN o.volume IS DISTINCT FROM n.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS fields
  FROM facts n LEFT JOIN earlier o ON o.date = n.date AND o.symbol = n.symbol)
SELECT date, symbol, CASE WHEN added THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN NOT added THEN fields END AS fields, old_close, new_close
FROM compared WHERE added OR len(fields) > 0"""

SILENT_SYMBOLS = f"""WITH {FEED_CTES}, {_LATENCY},
alive AS (SELECT DISTINCT {norm('symbol')} AS symbol, kafka_ts AS last_seen FROM lat WHERE latency_s <= 1260),
spans AS (SELECT *, last_seen + INTERVAL 30 MINUTE AS alert_at,
                 lead(last_seen) OVER (PARTITION BY symbol ORDER BY last_seen) AS following FROM alive)
SELECT symbol, last_seen, alert_at FROM spans
WHERE (following IS NULL OR following > alert_at) AND alert_at < (SELECT max(kafka_ts) FROM feed_records)
  AND hour(timezone('Europe/Warsaw', alert_at)) * 60 + minute(timezone('Europe/Warsaw', alert_at)) BETWEEN 555 AND 1035"""
