"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the input tables registered as views under their
own names (``vendor_bars``, ``price_store``, ``watchlist``, ``macro_catalog``,
``macro_payloads``). They are written independently of the Spark operators, as a second
statement of the same rules, and the tests compare each job with its query.
"""

# NaN as null, as every price rule reads it. The test goes through the text form so that
# it cannot be folded away from Parquet column statistics, which leave NaN out.
_NN = "CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"


def _nn(c: str) -> str:
    return _NN.format(c=c)


# The raw price table: stored rows first, then landed rows by (batch_id, row_no); the
# last arriving row of a key gives OHLCV and extracted_at, the first gives dividends and
# splits (0 for a landed null).
RAW_PRICES_CTE = f"""
price_events AS (
    SELECT date, ticker, 0 AS src, CAST(0 AS BIGINT) AS batch, CAST(0 AS BIGINT) AS pos,
           {_nn("open")} AS open, {_nn("high")} AS high, {_nn("low")} AS low, {_nn("close")} AS close,
           volume, {_nn("dividends")} AS dividends, {_nn("stock_splits")} AS stock_splits, extracted_at
    FROM price_store
    UNION ALL
    SELECT TRY_CAST(substr(bar_time, 1, 10) AS DATE), ticker, 1, batch_id, CAST(row_no AS BIGINT),
           {_nn("open")}, {_nn("high")}, {_nn("low")}, {_nn("close")}, volume,
           coalesce({_nn("dividends")}, 0), coalesce({_nn("stock_splits")}, 0), extracted_at
    FROM vendor_bars
),
ranked_price_events AS (
    SELECT *,
           row_number() OVER (PARTITION BY date, ticker ORDER BY src DESC, batch DESC, pos DESC) AS from_last,
           row_number() OVER (PARTITION BY date, ticker ORDER BY src, batch, pos) AS from_first
    FROM price_events
    WHERE date IS NOT NULL AND ticker IS NOT NULL
),
raw_prices AS (
    SELECT l.date, l.ticker, l.open, l.high, l.low, l.close, l.volume,
           f.dividends, f.stock_splits, l.extracted_at
    FROM ranked_price_events l
    JOIN ranked_price_events f ON f.date = l.date AND f.ticker = l.ticker AND f.from_first = 1
    WHERE l.from_last = 1
)"""

STAGED_PRICES_CTE = (
    RAW_PRICES_CTE
    + """,
stg_prices AS (
    SELECT date,
           upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker,
           CAST(open AS DECIMAL(18,6)) AS open, CAST(high AS DECIMAL(18,6)) AS high,
           CAST(low AS DECIMAL(18,6)) AS low, CAST(close AS DECIMAL(18,6)) AS close,
           volume,
           CAST(coalesce(dividends, 0) AS DECIMAL(18,6)) AS dividends,
           CAST(coalesce(stock_splits, 0) AS DECIMAL(18,6)) AS stock_splits,
           extracted_at
    FROM raw_prices
    WHERE date IS NOT NULL AND ticker IS NOT NULL AND close > 0 AND high >= low
)"""
)

# Returns rounded half up from the exact ratio, in integer arithmetic on prices scaled
# by 10^6: units of 10^-8 for the fraction and 10^-4 for the percentage.
RETURNS_CTE = (
    STAGED_PRICES_CTE
    + """,
with_prev AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date, close, extracted_at) AS prev_close
    FROM stg_prices
),
scaled AS (
    SELECT *, CAST(close * 1000000 AS HUGEINT) AS c, CAST(prev_close * 1000000 AS HUGEINT) AS p
    FROM with_prev WHERE prev_close IS NOT NULL
),
fct_daily_returns AS (
    SELECT date, ticker, close, prev_close,
           CASE WHEN p = 0 THEN NULL ELSE CAST(
               CAST(sign(c - p) * ((2 * abs(c - p) * 100000000 + p) // (2 * p)) AS DECIMAL(38,0))
               * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(28,8)) END AS daily_return,
           CASE WHEN p = 0 THEN NULL ELSE CAST(
               CAST(sign(c - p) * ((2 * abs(c - p) * 1000000 + p) // (2 * p)) AS DECIMAL(38,0))
               * CAST(0.0001 AS DECIMAL(18,4)) AS DECIMAL(28,4)) END AS daily_return_pct,
           volume, extracted_at
    FROM scaled
)"""
)

LOAD_RAW_PRICES = "WITH " + RAW_PRICES_CTE + "\nSELECT * FROM raw_prices"

STAGE_PRICES = "WITH " + STAGED_PRICES_CTE + "\nSELECT * FROM stg_prices"

DAILY_RETURNS = "WITH " + RETURNS_CTE + "\nSELECT * FROM fct_daily_returns"

VOLATILITY_CTE = (
    RETURNS_CTE
    + """,
rolled AS (
    SELECT date, ticker,
           stddev_samp(CAST(daily_return AS DOUBLE)) OVER w AS s,
           count(*) OVER w AS obs_count
    FROM fct_daily_returns
    WINDOW w AS (PARTITION BY ticker ORDER BY date, close, extracted_at
                 ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
fct_volatility AS (
    SELECT date, ticker,
           round(s * sqrt(252) * 100, 4) AS volatility_30d_annualized_pct,
           round(s * 100, 6) AS volatility_30d_daily_pct,
           CAST(obs_count AS BIGINT) AS obs_count
    FROM rolled WHERE obs_count = 30
)"""
)

ROLLING_VOLATILITY = "WITH " + VOLATILITY_CTE + "\nSELECT * FROM fct_volatility"

_PAIR_STATS = """
    SELECT {keys}, date,
           covar_samp(x, y) OVER w AS cxy, stddev_samp(x) OVER w AS sx, stddev_samp(y) OVER w AS sy,
           count(*) OVER w AS obs_count
    FROM nulled
    WINDOW w AS (PARTITION BY {keys} ORDER BY date, first NULLS FIRST, second NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

CORRELATION_CTE = (
    """
pair_legs AS (SELECT date, ticker, CAST(daily_return AS DOUBLE) AS r FROM fct_daily_returns),
pairs AS (
    SELECT a.date, a.ticker AS ticker_a, b.ticker AS ticker_b, a.r AS x, b.r AS y
    FROM pair_legs a JOIN pair_legs b ON a.date = b.date AND a.ticker < b.ticker
),
pair_nulled AS (
    SELECT date, ticker_a, ticker_b, x AS first, y AS second,
           CASE WHEN y IS NULL THEN NULL ELSE x END AS x, CASE WHEN x IS NULL THEN NULL ELSE y END AS y
    FROM pairs
),
pair_stats AS ("""
    + _PAIR_STATS.format(keys="ticker_a, ticker_b").replace("FROM nulled", "FROM pair_nulled")
    + """),
fct_correlations AS (
    SELECT date, ticker_a, ticker_b,
           round(CASE WHEN sx * sy = 0 THEN NULL ELSE cxy / (sx * sy) END, 4) AS correlation_30d,
           CAST(obs_count AS BIGINT) AS obs_count
    FROM pair_stats WHERE obs_count = 30
)"""
)

ROLLING_CORRELATION = "WITH " + RETURNS_CTE + "," + CORRELATION_CTE + "\nSELECT * FROM fct_correlations"

CORRELATION_VS_BENCHMARK = (
    "WITH "
    + RETURNS_CTE
    + """,
legs AS (SELECT date, ticker, CAST(daily_return AS DOUBLE) AS r FROM fct_daily_returns),
aligned AS (
    SELECT o.date, o.ticker, o.r AS x, b.r AS y
    FROM legs o JOIN legs b ON o.date = b.date AND b.ticker = 'ZNC-USD' AND o.ticker <> 'ZNC-USD'
),
nulled AS (
    SELECT date, ticker, x AS first, y AS second,
           CASE WHEN y IS NULL THEN NULL ELSE x END AS x, CASE WHEN x IS NULL THEN NULL ELSE y END AS y
    FROM aligned
),
stats AS ("""
    + _PAIR_STATS.format(keys="ticker")
    + """)
SELECT date, ticker, 'ZNC-USD' AS benchmark,
       round(CASE WHEN sx * sy = 0 THEN NULL ELSE cxy / (sx * sy) END, 4) AS correlation_30d,
       CAST(obs_count AS BIGINT) AS obs_count
FROM stats WHERE obs_count = 30"""
)

PRICE_ANOMALIES_HISTORY = (
    "WITH "
    + RAW_PRICES_CTE
    + """,
with_prev AS (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
    FROM raw_prices
)
SELECT ticker, date, close, prev_close,
       CAST(round((close - prev_close) / prev_close * 100, 2) AS DECIMAL(38,2)) AS return_pct
FROM with_prev
WHERE prev_close IS NOT NULL AND prev_close <> 0 AND abs((close - prev_close) / prev_close) > 0.10"""
)

DIVIDEND_HISTORY = (
    "WITH "
    + RAW_PRICES_CTE
    + """
SELECT date, dividends AS dividend, ticker, extracted_at
FROM raw_prices WHERE dividends IS NOT NULL AND dividends <> 0"""
)

TICKER_KEY_COLLISIONS = (
    "WITH "
    + RAW_PRICES_CTE
    + """
SELECT date, upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker,
       list_sort(list_distinct(list(ticker))) AS raw_tickers, CAST(count(*) AS BIGINT) AS row_count
FROM raw_prices
GROUP BY ALL
HAVING count(*) >= 2"""
)

CHECK_UNIQUE = (
    "WITH "
    + STAGED_PRICES_CTE
    + """
SELECT date, ticker, CAST(count(*) AS BIGINT) AS occurrences
FROM stg_prices GROUP BY date, ticker HAVING count(*) > 1"""
)

CHECK_UNEXPECTED_ROWS = "WITH " + RAW_PRICES_CTE + "\nSELECT * FROM raw_prices WHERE high < low"

CHECK_ROW_COUNT = (
    "WITH "
    + RETURNS_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS n, count(*) > 0 AS success
FROM fct_daily_returns"""
)

LANDING_INVENTORY = """
SELECT batch_id, min(ticker) AS ticker, min(ingest_date) AS ingest_date, min(period) AS period,
       CAST(count(DISTINCT row_no) AS BIGINT) AS row_count,
       min(TRY_CAST(substr(bar_time, 1, 10) AS DATE)) AS first_date,
       max(TRY_CAST(substr(bar_time, 1, 10) AS DATE)) AS last_date
FROM vendor_bars GROUP BY batch_id"""

OHLCV_GATE = f"""
WITH flags AS (
    SELECT batch_id, min(ticker) AS ticker,
           coalesce(bool_or({_nn("high")} < {_nn("low")}), false) AS hbl,
           coalesce(bool_or({_nn("close")} <= 0), false) AS npc
    FROM vendor_bars GROUP BY batch_id
)
SELECT batch_id, ticker, NOT (hbl OR npc) AS accepted,
       CASE WHEN hbl THEN 'high_below_low' WHEN npc THEN 'non_positive_close' END AS reason
FROM flags"""

LOAD_COMPLETENESS = """
WITH run_dates AS (SELECT DISTINCT ingest_date FROM vendor_bars),
landed AS (SELECT DISTINCT ingest_date, ticker FROM vendor_bars)
SELECT r.ingest_date, w.ticker
FROM run_dates r JOIN watchlist w
  ON w.active AND w.listed_on <= r.ingest_date AND (w.delisted_on IS NULL OR w.delisted_on >= r.ingest_date)
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.ingest_date = r.ingest_date AND l.ticker = w.ticker)"""

# Accepted macro observations: a fetch is rejected whole for an unknown series, missing
# or empty observations, or any value other than "." that is not a decimal number.
MACRO_OBSERVATIONS_CTE = """
fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, series_id, run_date, fetched_at,
           CASE WHEN json_valid(payload) THEN
               from_json(json_extract(payload, '$.observations'), '[{"date":"VARCHAR","value":"VARCHAR"}]')
           END AS obs
    FROM macro_payloads
),
gated AS (
    SELECT f.*, c.metric_name,
           c.series_id IS NOT NULL AND f.obs IS NOT NULL AND len(f.obs) > 0
           AND NOT list_bool_or([o.value IS NULL OR (o.value <> '.' AND NOT regexp_full_match(o.value,
               '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')) FOR o IN f.obs])
           AS accepted
    FROM fetches f LEFT JOIN macro_catalog c ON c.series_id = f.series_id
),
observations AS (
    SELECT fetch_id, series_id, metric_name, fetched_at, unnest(obs) AS o, unnest(range(len(obs))) AS pos
    FROM gated WHERE accepted
),
accepted_observations AS (
    SELECT fetch_id, pos, TRY_CAST(o.date AS DATE) AS date, series_id, metric_name,
           CAST(regexp_replace(o.value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS value,
           fetched_at AS extracted_at
    FROM observations WHERE o.value <> '.'
),
raw_macro AS (
    SELECT date, series_id, metric_name, value, extracted_at FROM (
        SELECT *, row_number() OVER (PARTITION BY date, series_id ORDER BY fetch_id DESC, pos DESC) AS k
        FROM accepted_observations WHERE date IS NOT NULL AND series_id IS NOT NULL
    ) WHERE k = 1
)"""

LAND_MACRO_PAYLOADS = (
    "WITH "
    + MACRO_OBSERVATIONS_CTE
    + "\nSELECT fetch_id, date, series_id, metric_name, value, extracted_at FROM accepted_observations"
)

LOAD_RAW_MACRO = "WITH " + MACRO_OBSERVATIONS_CTE + "\nSELECT * FROM raw_macro"

STAGE_MACRO = (
    "WITH "
    + MACRO_OBSERVATIONS_CTE
    + """
SELECT date, series_id, metric_name, CAST(value AS DECIMAL(18,6)) AS value, extracted_at
FROM raw_macro WHERE date IS NOT NULL AND series_id IS NOT NULL AND value IS NOT NULL"""
)

_OVERLAY_COLUMNS = ["fed_funds_rate", "cpi", "yield_curve_spread", "unemployment_rate", "gdp", "treasury_10y_yield"]

OVERLAY_CTE = (
    """
stg_macro AS (
    SELECT date, series_id, metric_name, CAST(value AS DECIMAL(18,6)) AS value, extracted_at FROM raw_macro
    WHERE date IS NOT NULL AND series_id IS NOT NULL AND value IS NOT NULL
),
overlay_obs AS (
    SELECT c.overlay_column, m.date, m.value
    FROM stg_macro m JOIN macro_catalog c ON c.series_id = m.series_id
    WHERE c.overlay_column IS NOT NULL
),
fct_macro_overlay AS (
    SELECT r.date, r.ticker, r.close, r.daily_return, r.daily_return_pct, r.volume, """
    + ", ".join(
        f"(SELECT o.value FROM overlay_obs o WHERE o.overlay_column = '{c}' AND o.date <= r.date "
        f"ORDER BY o.date DESC LIMIT 1) AS {c}"
        for c in _OVERLAY_COLUMNS
    )
    + """
    FROM fct_daily_returns r
)"""
)

MACRO_OVERLAY = (
    "WITH " + RETURNS_CTE + ",\n" + MACRO_OBSERVATIONS_CTE + "," + OVERLAY_CTE + "\nSELECT * FROM fct_macro_overlay"
)


AS_OF_CTE = """
as_of AS (SELECT max(ingest_date) AS d FROM vendor_bars)"""


def _report(suite: str, table: str, checks: list[tuple[str, str | None, str]]) -> str:
    """Suite report rows: one count per (check, column, violating-row predicate)."""
    counts = ",\n        ".join(f"count_if({pred}) AS u{i}" for i, (_, _, pred) in enumerate(checks))
    rows = "\n    UNION ALL ".join(
        f"SELECT {i} AS k, '{check}' AS \"check\", {'NULL' if col is None else repr(col)} AS \"column\", u{i} AS u "
        f"FROM {suite}_counts"
        for i, (check, col, _) in enumerate(checks)
    )
    return f"""
{suite}_counts AS (
    SELECT count(*) AS n,
        {counts}
    FROM {table}
),
{suite}_report AS (
    SELECT '{suite}' AS suite, r."check", CAST(r."column" AS VARCHAR) AS "column",
           CAST(c.n AS BIGINT) AS row_count, CAST(r.u AS BIGINT) AS unexpected_count, r.u = 0 AS success
    FROM ({rows}) r, {suite}_counts c
)"""


_RAW_CHECKS = [
    *[("not_null", c, f"{c} IS NULL") for c in ["date", "ticker", "open", "high", "low", "close", "volume"]],
    ("in_set", "ticker", "ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM watchlist)"),
    ("greater_than_0", "close", "close <= 0"),
    ("greater_than_0", "open", "open <= 0"),
    ("at_least_0", "volume", "volume < 0"),
    ("high_below_low", None, "high < low"),
    ("future_date", "date", "date > (SELECT d FROM as_of)"),
]
_RETURN_CHECKS = [
    *[
        ("not_null", c, f"{c} IS NULL")
        for c in ["date", "ticker", "close", "prev_close", "daily_return", "daily_return_pct", "volume"]
    ],
    ("in_set", "ticker", "ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM watchlist)"),
    ("greater_than_0", "close", "close <= 0"),
    ("between", "daily_return", "daily_return < -1 OR daily_return > 1"),
    ("row_count_above_0", None, "false"),
]
_VOLATILITY_CHECKS = [
    *[("not_null", c, f"{c} IS NULL") for c in ["date", "ticker", "volatility_30d_annualized_pct", "obs_count"]],
    ("greater_than_0", "volatility_30d_annualized_pct", "volatility_30d_annualized_pct <= 0"),
    ("obs_count_not_30", "obs_count", "obs_count <> 30"),
]

SUITES_CTE = (
    VOLATILITY_CTE
    + ","
    + AS_OF_CTE
    + ","
    + _report("raw_prices", "raw_prices", _RAW_CHECKS)
    + ","
    + _report("daily_returns", "fct_daily_returns", _RETURN_CHECKS).replace(
        "r.u = 0 AS success", "r.u = 0 AS success_raw"
    )
    + ","
    + _report("volatility", "fct_volatility", _VOLATILITY_CHECKS)
    + """,
daily_returns_fixed AS (
    SELECT suite, "check", "column", row_count,
           CASE WHEN "check" = 'row_count_above_0' THEN CAST(row_count = 0 AS BIGINT) ELSE unexpected_count END
               AS unexpected_count
    FROM daily_returns_report
),
all_reports AS (
    SELECT * FROM raw_prices_report
    UNION ALL SELECT *, unexpected_count = 0 FROM daily_returns_fixed
    UNION ALL SELECT * FROM volatility_report
)"""
)

VALIDATE_RAW_PRICES = "WITH " + SUITES_CTE + "\nSELECT * FROM all_reports WHERE suite = 'raw_prices'"
VALIDATE_RETURNS = "WITH " + SUITES_CTE + "\nSELECT * FROM all_reports WHERE suite = 'daily_returns'"
VALIDATE_VOLATILITY = "WITH " + SUITES_CTE + "\nSELECT * FROM all_reports WHERE suite = 'volatility'"
DAILY_REFRESH = "WITH " + SUITES_CTE + "\nSELECT * FROM all_reports"
VALIDATION_SUMMARY = (
    "WITH "
    + SUITES_CTE
    + """
SELECT suite, bool_and(success) AS success, CAST(count_if(NOT success) AS BIGINT) AS failed_count,
       list_sort(coalesce(list(CASE WHEN "column" IS NULL THEN "check" ELSE "check" || ':' || "column" END)
                          FILTER (WHERE NOT success), [])) AS failed_checks
FROM all_reports GROUP BY suite"""
)

CHECK_NOT_NULL = (
    "WITH "
    + RAW_PRICES_CTE
    + ",\n"
    + "counts AS (SELECT count(*) AS n, "
    + ", ".join(
        f"count_if({c} IS NULL) AS {c}"
        for c in ["date", "ticker", "open", "high", "low", "close", "volume", "dividends", "stock_splits", "extracted_at"]
    )
    + " FROM raw_prices)\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(n AS BIGINT) AS row_count, CAST({c} AS BIGINT) AS unexpected_count, "
        f"{c} = 0 AS success FROM counts"
        for c in ["date", "ticker", "open", "high", "low", "close", "volume", "dividends", "stock_splits", "extracted_at"]
    )
)

CHECK_IN_SET = (
    "WITH "
    + RAW_PRICES_CTE
    + """
SELECT 'ticker' AS "column", CAST(count(*) AS BIGINT) AS row_count,
       CAST(count_if(ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM watchlist)) AS BIGINT) AS unexpected_count,
       count_if(ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM watchlist)) = 0 AS success
FROM raw_prices"""
)

CHECK_BETWEEN = (
    "WITH "
    + RAW_PRICES_CTE
    + """,
counts AS (SELECT count(*) AS n, count_if(close <= 0) AS c, count_if(open <= 0) AS o, count_if(volume < 0) AS v
           FROM raw_prices)
SELECT 'close' AS "column", CAST(n AS BIGINT) AS row_count, CAST(c AS BIGINT) AS unexpected_count, c = 0 AS success FROM counts
UNION ALL SELECT 'open', CAST(n AS BIGINT), CAST(o AS BIGINT), o = 0 FROM counts
UNION ALL SELECT 'volume', CAST(n AS BIGINT), CAST(v AS BIGINT), v = 0 FROM counts"""
)

PRICE_ANOMALIES_CTE = (
    RAW_PRICES_CTE
    + ","
    + AS_OF_CTE
    + """,
recent_prev AS (
    SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
    FROM raw_prices WHERE date >= (SELECT d FROM as_of) - 3
),
anomalies AS (
    SELECT ticker, date, close, prev_close,
           CAST(round((close - prev_close) / prev_close * 100, 2) AS DECIMAL(38,2)) AS return_pct
    FROM recent_prev
    WHERE prev_close IS NOT NULL AND prev_close <> 0 AND abs((close - prev_close) / prev_close) > 0.10
)"""
)

PRICE_ANOMALIES = "WITH " + PRICE_ANOMALIES_CTE + "\nSELECT * FROM anomalies"

ANOMALY_DIGEST = (
    "WITH "
    + PRICE_ANOMALIES_CTE
    + """
SELECT (SELECT d FROM as_of) AS as_of, CAST(count(*) AS BIGINT) AS event_count,
       'Price anomaly detected (' || count(*) || ' event(s)):' || chr(10) ||
       string_agg('  ' || ticker || ' on ' || strftime(date, '%Y-%m-%d') || ': ' || CAST(return_pct AS VARCHAR)
                  || '% (close=' || CAST(CAST(round(close, 2) AS DECIMAL(38,2)) AS VARCHAR)
                  || ', prev=' || CAST(CAST(round(prev_close, 2) AS DECIMAL(38,2)) AS VARCHAR) || ')',
                  chr(10) ORDER BY date DESC, ticker) AS message
FROM anomalies
HAVING count(*) > 0"""
)

_PERIOD_CTE = (
    RAW_PRICES_CTE
    + ","
    + AS_OF_CTE
    + """,
in_period AS (
    SELECT * FROM raw_prices
    WHERE date <= (SELECT d FROM as_of) AND date > (SELECT d FROM as_of) - INTERVAL 1 MONTH
)"""
)

PRICE_HISTORY = (
    "WITH "
    + _PERIOD_CTE
    + """
SELECT * FROM in_period WHERE ticker = (SELECT min(ticker) FROM watchlist WHERE active)"""
)

_BULK_CTE = (
    _PERIOD_CTE
    + """,
selected AS (SELECT * FROM in_period WHERE ticker IN (SELECT ticker FROM watchlist)),
verdicts AS (
    SELECT w.ticker,
           CASE WHEN count(s.ticker) = 0 THEN 'empty'
                WHEN coalesce(bool_or(s.high < s.low), false) THEN 'high_below_low'
                WHEN coalesce(bool_or(s.close <= 0), false) THEN 'non_positive_close' END AS reason
    FROM (SELECT DISTINCT ticker FROM watchlist) w LEFT JOIN selected s ON s.ticker = w.ticker
    GROUP BY w.ticker
)"""
)

PRICE_HISTORY_BULK = (
    "WITH "
    + _BULK_CTE
    + """
SELECT s.* FROM selected s JOIN verdicts v ON v.ticker = s.ticker WHERE v.reason IS NULL"""
)

PRICE_HISTORY_BULK_REJECTS = "WITH " + _BULK_CTE + "\nSELECT ticker, reason FROM verdicts WHERE reason IS NOT NULL"

MACRO_FETCH_VERDICTS = (
    "WITH "
    + MACRO_OBSERVATIONS_CTE
    + r"""
SELECT j.fetch_id, j.series_id, j.run_date, j.accepted,
       CASE WHEN j.metric_name IS NULL THEN 'unknown_series'
            WHEN j.obs IS NULL THEN 'no_observations'
            WHEN len(j.obs) = 0 THEN 'empty_observations'
            WHEN NOT j.accepted THEN 'invalid_value' END AS reason
FROM gated j"""
)

MACRO_SERIES = (
    "WITH "
    + MACRO_OBSERVATIONS_CTE
    + """,
wanted AS (SELECT min(series_id) AS s FROM macro_catalog),
latest AS (SELECT max(fetch_id) AS f FROM gated WHERE accepted AND series_id = (SELECT s FROM wanted))
SELECT date, value, series_id, extracted_at FROM accepted_observations
WHERE fetch_id = (SELECT f FROM latest) AND date >= DATE '2020-01-01'"""
)

ASOF_JOIN = (
    "WITH "
    + RETURNS_CTE
    + ",\n"
    + MACRO_OBSERVATIONS_CTE
    + """,
series_obs AS (
    SELECT date, CAST(value AS DECIMAL(18,6)) AS value FROM raw_macro
    WHERE series_id = (SELECT min(series_id) FROM macro_catalog) AND date IS NOT NULL AND value IS NOT NULL
)
SELECT r.date, r.ticker, (SELECT o.value FROM series_obs o WHERE o.date <= r.date ORDER BY o.date DESC LIMIT 1) AS value
FROM fct_daily_returns r"""
)

LAND_PRICE_FILES = f"""
WITH gate AS (
    SELECT batch_id FROM vendor_bars GROUP BY batch_id
    HAVING NOT coalesce(bool_or({_nn("high")} < {_nn("low")}), false)
       AND NOT coalesce(bool_or({_nn("close")} <= 0), false)
)
SELECT DISTINCT ON (batch_id, row_no) batch_id, row_no, ingest_date,
       TRY_CAST(substr(bar_time, 1, 10) AS DATE) AS date, ticker,
       {_nn("open")} AS open, {_nn("high")} AS high, {_nn("low")} AS low, {_nn("close")} AS close,
       volume, {_nn("dividends")} AS dividends, {_nn("stock_splits")} AS stock_splits, extracted_at
FROM vendor_bars WHERE batch_id IN (SELECT batch_id FROM gate)"""

MODELS_CTE = (
    VOLATILITY_CTE + "," + CORRELATION_CTE + ",\n" + MACRO_OBSERVATIONS_CTE + "," + OVERLAY_CTE
)


def _model_tests(model: str, key: list[str], not_null: list[str], accepted: dict[str, str]) -> str:
    parts = [
        f"SELECT '{model}' AS model, 'unique' AS test, '{','.join(key)}' AS \"column\", "
        f"(SELECT count(*) FROM (SELECT 1 FROM {model} GROUP BY {', '.join(key)} HAVING count(*) > 1)) AS failures"
    ]
    parts += [
        f"SELECT '{model}', 'not_null', '{c}', (SELECT count_if({c} IS NULL) FROM {model})" for c in not_null
    ]
    parts += [
        f"SELECT '{model}', 'accepted_values', '{c}', (SELECT count(DISTINCT {c}) FROM {model} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
        for c, values in accepted.items()
    ]
    return "\nUNION ALL ".join(parts)


_TICKERS = "SELECT ticker FROM watchlist"
VALIDATE_MODEL_CONTRACTS = (
    "WITH "
    + MODELS_CTE
    + ",\ntests AS (\n"
    + "\nUNION ALL ".join(
        [
            _model_tests("stg_prices", ["date", "ticker"], ["date", "ticker", "open", "high", "low", "close", "volume"], {"ticker": _TICKERS}),
            _model_tests("stg_macro", ["date", "series_id"], ["date", "series_id", "metric_name", "value"], {"series_id": "SELECT series_id FROM macro_catalog"}),
            _model_tests("fct_daily_returns", ["date", "ticker"], ["date", "ticker", "close", "prev_close", "daily_return", "daily_return_pct", "volume"], {"ticker": _TICKERS}),
            _model_tests("fct_volatility", ["date", "ticker"], ["date", "ticker", "volatility_30d_annualized_pct", "volatility_30d_daily_pct", "obs_count"], {"ticker": _TICKERS}),
            _model_tests("fct_correlations", ["date", "ticker_a", "ticker_b"], ["date", "ticker_a", "ticker_b", "correlation_30d", "obs_count"], {}),
            _model_tests("fct_macro_overlay", ["date", "ticker"], ["date", "ticker", "close", "daily_return", "daily_return_pct"], {}),
        ]
    )
    + "\n)\nSELECT model, test, \"column\", CAST(failures AS BIGINT) AS failures, failures = 0 AS success FROM tests"
)

BUILD_MARTS = (
    "WITH "
    + MODELS_CTE
    + """
SELECT 'stg_prices' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stg_prices
UNION ALL SELECT 'stg_macro', CAST(count(*) AS BIGINT) FROM stg_macro
UNION ALL SELECT 'fct_daily_returns', CAST(count(*) AS BIGINT) FROM fct_daily_returns
UNION ALL SELECT 'fct_volatility', CAST(count(*) AS BIGINT) FROM fct_volatility
UNION ALL SELECT 'fct_correlations', CAST(count(*) AS BIGINT) FROM fct_correlations
UNION ALL SELECT 'fct_macro_overlay', CAST(count(*) AS BIGINT) FROM fct_macro_overlay"""
)


RUN_REPORT = (
    "WITH files AS ("
    + OHLCV_GATE
    + "),\n"
    + MACRO_OBSERVATIONS_CTE
    + """,
landed AS (SELECT DISTINCT ingest_date AS run_date, batch_id, ticker FROM vendor_bars),
runs AS (SELECT run_date FROM landed UNION SELECT run_date FROM macro_payloads),
counted AS (
    SELECT run_date,
        (SELECT count(DISTINCT batch_id) FROM landed l WHERE l.run_date = r.run_date) AS price_files,
        (SELECT count(DISTINCT batch_id) FROM landed l JOIN files f USING (batch_id)
         WHERE l.run_date = r.run_date AND NOT f.accepted) AS rejected_price_files,
        (SELECT count(*) FROM watchlist w WHERE w.active AND w.listed_on <= r.run_date
         AND (w.delisted_on IS NULL OR w.delisted_on >= r.run_date)
         AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.run_date = r.run_date AND l.ticker = w.ticker)) AS missing_tickers,
        (SELECT count(*) FROM gated g WHERE g.run_date = r.run_date) AS macro_fetches,
        (SELECT count(*) FROM gated g WHERE g.run_date = r.run_date AND g.accepted IS NOT TRUE) AS rejected_macro_fetches
    FROM runs r
)
SELECT *, rejected_price_files = 0 AND missing_tickers = 0 AS prices_ok,
       macro_fetches > rejected_macro_fetches AS macro_ok
FROM counted"""
)

PRICE_REVISIONS = (
    "WITH "
    + RAW_PRICES_CTE
    + """,
sources AS (
    SELECT e.*, (SELECT min(ingest_date) FROM vendor_bars b WHERE e.src = 1 AND b.batch_id = e.batch) AS ingest_date
    FROM price_events e WHERE date IS NOT NULL AND ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, ticker, src, batch ORDER BY pos DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER w AS k, lag(close) OVER w AS before
    FROM sources WINDOW w AS (PARTITION BY date, ticker ORDER BY src, batch)
)
SELECT date, ticker, count(*) AS sources,
       count(*) FILTER (k > 1 AND close IS DISTINCT FROM before) AS revisions,
       first(close ORDER BY k) AS first_close, last(close ORDER BY k) AS last_close,
       last(ingest_date ORDER BY k) FILTER (k > 1 AND close IS DISTINCT FROM before) AS last_revised_on
FROM compared GROUP BY date, ticker HAVING revisions > 0"""
)

MACRO_VINTAGES = (
    "WITH "
    + MACRO_OBSERVATIONS_CTE
    + """,
per_fetch AS (
    SELECT * FROM accepted_observations WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, date, fetch_id ORDER BY pos DESC) = 1
),
compared AS (
    SELECT *, lag(value) OVER (PARTITION BY series_id, date ORDER BY fetch_id) AS before FROM per_fetch
)
SELECT series_id, date, CAST(row_number() OVER w AS INTEGER) AS version, value, extracted_at AS known_from,
       lead(extracted_at) OVER w AS known_until
FROM compared WHERE value IS DISTINCT FROM before
WINDOW w AS (PARTITION BY series_id, date ORDER BY fetch_id)"""
)


def _percent_change(close: str, since: str) -> str:
    """Percentage rounded half up to 4 places in integer arithmetic on prices scaled by 10^6."""
    c, p = f"CAST({close} * 1000000 AS HUGEINT)", f"CAST({since} * 1000000 AS HUGEINT)"
    units = f"sign({c} - {p}) * ((2 * abs({c} - {p}) * 1000000 + {p}) // (2 * {p}))"
    return f"CASE WHEN {since} <> 0 THEN CAST(CAST({units} AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(18,4)) AS DECIMAL(28,4)) END"


MONTHLY_PERFORMANCE = (
    "WITH "
    + STAGED_PRICES_CTE
    + f""",
months AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, ticker, count(DISTINCT date) AS trading_days,
           last(close ORDER BY date, close, extracted_at) AS close, max(close) AS high
    FROM stg_prices GROUP BY ALL
),
framed AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY month) AS prev_close,
           max(high) OVER (PARTITION BY ticker ORDER BY month) AS peak
    FROM months
)
SELECT month, ticker, trading_days, close, prev_close,
       {_percent_change("close", "prev_close")} AS return_pct,
       {_percent_change("close", "peak")} AS drawdown_pct
FROM framed"""
)

PRICE_ALERTS = (
    "WITH files AS ("
    + OHLCV_GATE
    + f"""),
days AS (
    SELECT batch_id, ticker, ingest_date, TRY_CAST(substr(bar_time, 1, 10) AS DATE) AS date, {_nn("close")} AS close
    FROM vendor_bars WHERE batch_id IN (SELECT batch_id FROM files WHERE accepted)
    QUALIFY row_number() OVER (PARTITION BY batch_id, substr(bar_time, 1, 10) ORDER BY row_no DESC) = 1
),
moves AS (
    SELECT *, lag(close) OVER (PARTITION BY batch_id ORDER BY date) AS prev_close FROM days WHERE date IS NOT NULL
)
SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker, date, batch_id, close, prev_close,
       CAST(round((close - prev_close) / prev_close * 100, 2) AS DECIMAL(38,2)) AS return_pct
FROM moves
WHERE date >= ingest_date - 3 AND abs((close - prev_close) / prev_close) > 0.10
QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), date ORDER BY batch_id) = 1"""
)

_KNOWN_DAYS = [
    f"(SELECT o.value FROM known o WHERE o.overlay_column = '{c}' AND o.date <= d.date AND o.made <= d.date "
    f"ORDER BY o.date DESC, o.fetch_id DESC, o.pos DESC LIMIT 1) AS {c}"
    for c in _OVERLAY_COLUMNS
]
MACRO_OVERLAY_AS_KNOWN = (
    "WITH "
    + RETURNS_CTE
    + ",\n"
    + MACRO_OBSERVATIONS_CTE
    + """,
fillers AS (SELECT overlay_column, min(series_id) AS series_id FROM macro_catalog GROUP BY overlay_column),
known AS (
    SELECT f.overlay_column, a.date, a.fetch_id, a.pos, CAST(a.extracted_at AS DATE) AS made, CAST(a.value AS DECIMAL(18,6)) AS value
    FROM accepted_observations a JOIN fillers f ON f.series_id = a.series_id
),
by_day AS (SELECT d.date, """
    + ", ".join(_KNOWN_DAYS)
    + """ FROM (SELECT DISTINCT date FROM fct_daily_returns) d)
SELECT r.date, r.ticker, r.close, r.daily_return, r.daily_return_pct, r.volume, k.* EXCLUDE (date)
FROM fct_daily_returns r JOIN by_day k ON k.date = r.date"""
)

ADJUSTED_PRICES = f"""
WITH delivered AS (
    SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker, date, -1 AS batch_id, close AS place,
           DATE '0001-01-01' AS made, {_nn("close")} AS close, coalesce({_nn("dividends")}, 0) AS dividend, coalesce({_nn("stock_splits")}, 0) AS split
    FROM price_store
    UNION ALL
    SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), TRY_CAST(substr(bar_time, 1, 10) AS DATE), batch_id, row_no,
           ingest_date, {_nn("close")}, coalesce({_nn("dividends")}, 0), coalesce({_nn("stock_splits")}, 0)
    FROM vendor_bars
),
events AS (SELECT DISTINCT ticker, date FROM delivered WHERE dividend <> 0 OR split <> 0),
closes AS (
    SELECT * FROM delivered WHERE close > 0 AND NOT isinf(close) AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date, batch_id ORDER BY place DESC) = 1
),
latest AS (SELECT * FROM closes QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch_id DESC) = 1),
steps AS (
    SELECT *, lead(date) OVER w AS next, lead(close) OVER w AS next_close, lead(made) OVER w AS next_made
    FROM latest WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
within AS (
    SELECT a.ticker, a.date, b.date AS next, arg_max(a.close / b.close, a.batch_id) AS ratio
    FROM closes a JOIN closes b ON a.ticker = b.ticker AND a.batch_id = b.batch_id AND a.date < b.date AND b.date < a.date + 40
    GROUP BY ALL
),
corrections AS (
    SELECT s.ticker, s.date, s.close,
           CASE WHEN w.ratio IS NOT NULL AND EXISTS (
               SELECT 1 FROM events e WHERE e.ticker = s.ticker AND e.date >= least(s.made, s.next_made) AND e.date < greatest(s.made, s.next_made)
           ) THEN w.ratio * s.next_close / s.close ELSE 1 END AS correction
    FROM steps s LEFT JOIN within w ON w.ticker = s.ticker AND w.date = s.date AND w.next = s.next
)
SELECT date, ticker, close,
       close * product(correction) OVER (PARTITION BY ticker ORDER BY date DESC ROWS UNBOUNDED PRECEDING) AS adjusted_close
FROM corrections"""

PRICE_GAPS = (
    "WITH "
    + STAGED_PRICES_CTE
    + """,
watched AS (
    SELECT ticker, upper(trim(ticker)) AS key, asset_class, listed_on,
           least(coalesce(delisted_on, DATE '9999-12-31'), (SELECT max(ingest_date) FROM vendor_bars)) AS last_day
    FROM watchlist
),
bars AS (SELECT DISTINCT date, ticker FROM stg_prices),
dates AS (SELECT DISTINCT date FROM bars),
expected AS (
    SELECT w.asset_class, w.ticker, d.date, b.ticker IS NOT NULL AS present
    FROM watched w JOIN dates d ON d.date BETWEEN w.listed_on AND w.last_day
    LEFT JOIN bars b ON b.date = d.date AND b.ticker = w.key
),
sessions AS (
    SELECT asset_class, date, row_number() OVER (PARTITION BY asset_class ORDER BY date) AS k
    FROM expected GROUP BY asset_class, date HAVING 2 * count_if(present) >= count(*)
),
missing AS (
    SELECT e.ticker, e.asset_class, e.date, s.k - row_number() OVER (PARTITION BY e.ticker ORDER BY e.date) AS run
    FROM expected e JOIN sessions s ON s.asset_class = e.asset_class AND s.date = e.date WHERE NOT e.present
)
SELECT ticker, asset_class, min(date) AS first_missing, max(date) AS last_missing, CAST(count(*) AS BIGINT) AS missing_sessions
FROM missing GROUP BY ticker, asset_class, run"""
)

UNUSUAL_MOVES = (
    "WITH "
    + RETURNS_CTE
    + """,
known AS (SELECT ticker, date, daily_return, date_trunc('month', date) AS month FROM fct_daily_returns WHERE daily_return IS NOT NULL),
placed AS (
    SELECT m.ticker, m.month, b.daily_return,
           row_number() OVER (PARTITION BY m.ticker, m.month ORDER BY b.daily_return) AS place,
           count(*) OVER (PARTITION BY m.ticker, m.month) AS n
    FROM (SELECT DISTINCT ticker, month FROM known) m
    JOIN known b ON b.ticker = m.ticker AND b.date < m.month AND b.date >= m.month - INTERVAL 12 MONTH
),
bounds AS (
    SELECT ticker, month, n, min(daily_return) FILTER (100 * place >= n) AS low, min(daily_return) FILTER (100 * place >= 99 * n) AS high
    FROM placed GROUP BY ticker, month, n HAVING n >= 30
)
SELECT k.date, k.ticker, k.daily_return, b.low, b.high, CAST(b.n AS BIGINT) AS base_count
FROM known k JOIN bounds b ON b.ticker = k.ticker AND b.month = k.month
WHERE k.daily_return < b.low OR k.daily_return > b.high"""
)

CLOSEST_PEERS = (
    "WITH "
    + RETURNS_CTE
    + """,
span AS (SELECT max(ingest_date) AS d FROM vendor_bars),
single AS (
    SELECT ticker, date, CAST(max(daily_return) AS DOUBLE) AS r FROM fct_daily_returns, span
    WHERE daily_return IS NOT NULL AND date > d - INTERVAL 12 MONTH AND date <= d
    GROUP BY ticker, date HAVING count(*) = 1
),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS n, covar_samp(a.r, b.r) AS c, stddev_samp(a.r) * stddev_samp(b.r) AS s
    FROM single a JOIN single b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY ALL HAVING count(*) >= 30
)
SELECT ticker, peer, round(c / s, 4) AS correlation, CAST(n AS BIGINT) AS shared_dates
FROM pairs WHERE s > 0 QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY c / s DESC, peer) <= 5"""
)

# Consecutive run dates on which a ticker was expected and missing, without the latest run date, which is still open.
MISSING_TICKERS = (
    LOAD_COMPLETENESS.replace("WITH run_dates", "WITH missing AS (WITH run_dates", 1)
    + """
),
runs AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS run FROM (SELECT DISTINCT ingest_date FROM vendor_bars)),
placed AS (
    SELECT m.*, r.run - row_number() OVER (PARTITION BY ticker ORDER BY r.run) AS streak, r.run
    FROM missing m JOIN runs r ON r.ingest_date = m.ingest_date
    WHERE r.run < (SELECT max(run) FROM runs)
)
SELECT ingest_date, ticker, row_number() OVER (PARTITION BY ticker, streak ORDER BY run) AS missed_runs FROM placed"""
)

MACRO_SENSITIVITY = (
    MONTHLY_PERFORMANCE.replace("WITH", "WITH performance AS (WITH", 1)
    + "\n),\n"
    + MACRO_OBSERVATIONS_CTE
    + """,
levels AS (
    SELECT m.month, c.series_id,
           (SELECT CAST(value AS DECIMAL(18,6)) FROM raw_macro r WHERE r.series_id = c.series_id AND r.date <= last_day(m.month) ORDER BY date DESC LIMIT 1)
           - (SELECT CAST(value AS DECIMAL(18,6)) FROM raw_macro r WHERE r.series_id = c.series_id AND r.date < m.month ORDER BY date DESC LIMIT 1) AS change
    FROM (SELECT DISTINCT month FROM performance) m, macro_catalog c WHERE c.overlay_column IS NOT NULL
),
met AS (
    SELECT p.ticker, l.series_id, CAST(l.change AS DOUBLE) AS x, CAST(p.return_pct AS DOUBLE) AS y
    FROM performance p JOIN performance b ON b.ticker = p.ticker AND b.month = p.month - INTERVAL 1 MONTH
    JOIN levels l ON l.month = p.month
    WHERE p.return_pct IS NOT NULL AND l.change IS NOT NULL
)
SELECT ticker, series_id, CAST(count(*) AS BIGINT) AS months,
       CASE WHEN min(x) < max(x) THEN covar_samp(x, y) / var_samp(x) END AS slope,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)), 4) END AS correlation
FROM met GROUP BY ticker, series_id HAVING count(*) >= 12"""
)


def _limit(table: str, check: str, column: str, wrong: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS \"check\", '{column}' AS \"column\", CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count_if({wrong}) AS BIGINT) AS unexpected_count, count_if({wrong}) = 0 AS success FROM {table}"
    )


VALIDATE_COLUMN_LIMITS = (
    "WITH "
    + RAW_PRICES_CTE
    + ",\n"
    + MACRO_OBSERVATIONS_CTE
    + "\n"
    + "\nUNION ALL ".join(
        [
            _limit("raw_prices", "too_long", "ticker", "length(ticker) > 20"),
            *[_limit("raw_prices", "out_of_range", c, f"abs({c}) >= 1e12") for c in ["open", "high", "low", "close", "dividends", "stock_splits"]],
            _limit("raw_macro", "too_long", "series_id", "length(series_id) > 20"),
            _limit("raw_macro", "too_long", "metric_name", "length(metric_name) > 100"),
            _limit("raw_macro", "out_of_range", "value", "abs(value) >= 1e12"),
        ]
    )
)


def reference_sql() -> dict[str, str]:
    """Job name to the query stating its result."""
    return {
        "load_raw_prices": LOAD_RAW_PRICES,
        "stage_prices": STAGE_PRICES,
        "daily_returns": DAILY_RETURNS,
        "rolling_volatility": ROLLING_VOLATILITY,
        "rolling_correlation": ROLLING_CORRELATION,
        "correlation_vs_benchmark": CORRELATION_VS_BENCHMARK,
        "price_anomalies_history": PRICE_ANOMALIES_HISTORY,
        "dividend_history": DIVIDEND_HISTORY,
        "ticker_key_collisions": TICKER_KEY_COLLISIONS,
        "check_unique": CHECK_UNIQUE,
        "check_unexpected_rows": CHECK_UNEXPECTED_ROWS,
        "check_row_count": CHECK_ROW_COUNT,
        "landing_inventory": LANDING_INVENTORY,
        "ohlcv_gate": OHLCV_GATE,
        "load_completeness": LOAD_COMPLETENESS,
        "land_macro_payloads": LAND_MACRO_PAYLOADS,
        "load_raw_macro": LOAD_RAW_MACRO,
        "stage_macro": STAGE_MACRO,
        "macro_overlay": MACRO_OVERLAY,
        "validate_raw_prices": VALIDATE_RAW_PRICES,
        "validate_returns": VALIDATE_RETURNS,
        "validate_volatility": VALIDATE_VOLATILITY,
        "validation_summary": VALIDATION_SUMMARY,
        "daily_refresh": DAILY_REFRESH,
        "check_not_null": CHECK_NOT_NULL,
        "check_in_set": CHECK_IN_SET,
        "check_between": CHECK_BETWEEN,
        "price_anomalies": PRICE_ANOMALIES,
        "anomaly_digest": ANOMALY_DIGEST,
        "price_history": PRICE_HISTORY,
        "price_history_bulk": PRICE_HISTORY_BULK,
        "price_history_bulk_rejects": PRICE_HISTORY_BULK_REJECTS,
        "macro_fetch_verdicts": MACRO_FETCH_VERDICTS,
        "macro_series": MACRO_SERIES,
        "asof_join": ASOF_JOIN,
        "land_price_files": LAND_PRICE_FILES,
        "validate_model_contracts": VALIDATE_MODEL_CONTRACTS,
        "build_marts": BUILD_MARTS,
        "run_report": RUN_REPORT,
        "price_revisions": PRICE_REVISIONS,
        "macro_vintages": MACRO_VINTAGES,
        "monthly_performance": MONTHLY_PERFORMANCE,
        "validate_column_limits": VALIDATE_COLUMN_LIMITS,
        "macro_sensitivity": MACRO_SENSITIVITY,
        "closest_peers": CLOSEST_PEERS,
        "stream_missing_tickers": MISSING_TICKERS,
        "upsert_latest_run": LOAD_RAW_PRICES,
        "macro_overlay_as_known": MACRO_OVERLAY_AS_KNOWN,
        "adjusted_prices": ADJUSTED_PRICES,
        "price_gaps": PRICE_GAPS,
        "unusual_moves": UNUSUAL_MOVES,
        "stream_price_alerts": PRICE_ALERTS,
        "stream_raw_prices": LOAD_RAW_PRICES,
        "stream_raw_macro": LOAD_RAW_MACRO,
    }
