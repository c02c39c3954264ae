"""Plain SQL statements of what several jobs return, for checking them.

Each constant is a self-contained query for an engine with tables named
``order_lines``, ``order_store``, ``lane_scores`` and ``detections``, written in
a portable dialect (DuckDB's). They state the results the Spark jobs must give;
the tests run both and compare.
"""

from lanewatch.schemas import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing_text(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _missing_number(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


def _parse(c: str) -> str:
    return (f"COALESCE(CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y %H:%M') END, "
            f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)")


_LABELS = ["delivery_status", "order_status", "shipping_mode", "product_name", "category_name",
           "market", "order_region", "customer_segment"]
_MEDIANS = ["quantity", "discount_rate", "profit_ratio"]

KEPT_LINES_CTE = f"""kept AS (
  SELECT * FROM order_lines
  WHERE order_id IS NOT NULL
    AND NOT {_missing_text('order_date')} AND NOT {_missing_text('ship_date')}
    AND NOT {_missing_number('ship_days_real')} AND NOT {_missing_number('ship_days_sched')}
)"""

CLEAN_LINES_CTE = KEPT_LINES_CTE + """,
medians AS (
  SELECT """ + ", ".join(
    f"median({c}) FILTER (WHERE NOT {_missing_number(c)}) AS m_{c}" for c in _MEDIANS) + """
  FROM kept
),
filled AS (
  SELECT kept.* REPLACE (
    """ + ",\n    ".join(
    [f"CASE WHEN {_missing_number(c)} THEN m_{c} ELSE {c} END AS {c}" for c in _MEDIANS]
    + [f"CASE WHEN {_missing_text(c)} THEN 'Unknown' ELSE {c} END AS {c}" for c in _LABELS]) + f"""
  )
  FROM kept, medians
),
parsed AS (
  SELECT *, {_parse('order_date')} AS order_ts, {_parse('ship_date')} AS ship_ts FROM filled
),
clean AS (
  SELECT *, ship_days_real - ship_days_sched AS delay_days,
         CASE WHEN ship_days_real - ship_days_sched > 0 THEN 1 ELSE 0 END AS is_delayed,
         year(order_ts) AS order_year, month(order_ts) AS order_month
  FROM parsed WHERE order_ts IS NOT NULL AND ship_ts IS NOT NULL
)"""

LANES_CTE = CLEAN_LINES_CTE + """,
lane_metrics AS (
  SELECT market, order_region, shipping_mode, count(order_id) AS total_orders,
         round_even(avg(delay_days) * 100, 0) / 100 AS avg_delay_days,
         round_even((avg(is_delayed) * 100) * 100, 0) / 100 AS late_rate,
         round_even(avg(quantity) * 100, 0) / 100 AS avg_quantity
  FROM clean GROUP BY market, order_region, shipping_mode
),
lanes AS (
  SELECT CAST(row_number() OVER (ORDER BY market, order_region, shipping_mode) AS BIGINT) AS supplier_id, *
  FROM lane_metrics
)"""

ORDERS_CTE = LANES_CTE + """,
firsts AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_row, line_id) = 1
),
orders AS (
  SELECT f.order_id, l.supplier_id, strftime(f.order_ts, '%Y-%m-%d') AS order_date_str,
         strftime(f.ship_ts, '%Y-%m-%d') AS ship_date_str, f.ship_days_real, f.ship_days_sched,
         f.delay_days, f.is_delayed, f.late_delivery_risk, f.delivery_status, f.order_status,
         f.quantity, f.discount_rate, f.profit_ratio, f.product_name, f.category_name,
         f.market, f.order_region, f.shipping_mode, f.order_year, f.order_month
  FROM firsts f JOIN lanes l USING (market, order_region, shipping_mode)
)"""

DROP_INCOMPLETE_LINES_SQL = "WITH " + KEPT_LINES_CTE + """
SELECT line_id, file_row, order_id, order_date, ship_date, ship_days_real, ship_days_sched FROM kept"""

FILL_MEDIANS_SQL = "WITH " + KEPT_LINES_CTE + """
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, median({c}) FILTER (WHERE NOT {_missing_number(c)}) AS median, "
    f"count(*) FILTER (WHERE {_missing_number(c)}) AS lines_filled FROM kept" for c in _MEDIANS)

FILL_UNKNOWN_LABELS_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT line_id, file_row, """ + ", ".join(_LABELS) + " FROM filled"

PARSED_DATES_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT line_id, file_row, order_ts, ship_ts FROM parsed WHERE order_ts IS NOT NULL AND ship_ts IS NOT NULL"""

CLEAN_LINES_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT line_id, file_row, order_id, delay_days, is_delayed, order_year, order_month, quantity FROM clean"""

LANE_SCORECARD_SQL = "WITH " + LANES_CTE + """
SELECT supplier_id, market, order_region, shipping_mode, total_orders, avg_delay_days, late_rate, avg_quantity
FROM lanes"""

FIRST_LINE_PER_ORDER_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT order_id, line_id, file_row FROM clean
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_row, line_id) = 1"""

LINE_LANE_IDS_SQL = "WITH " + LANES_CTE + """
SELECT c.line_id, c.file_row, l.supplier_id FROM clean c JOIN lanes l USING (market, order_region, shipping_mode)"""

REJECTED_LINES_SQL = f"""
SELECT line_id, file_row, order_id,
       CASE WHEN order_id IS NULL OR {_missing_text('order_date')} OR {_missing_text('ship_date')}
                 OR {_missing_number('ship_days_real')} OR {_missing_number('ship_days_sched')}
            THEN 'missing_field' ELSE 'bad_date' END AS reason
FROM order_lines
WHERE order_id IS NULL OR {_missing_text('order_date')} OR {_missing_text('ship_date')}
   OR {_missing_number('ship_days_real')} OR {_missing_number('ship_days_sched')}
   OR {_parse('order_date')} IS NULL OR {_parse('ship_date')} IS NULL"""

CLEAN_ORDERS_SQL = "WITH " + ORDERS_CTE + "\nSELECT * FROM orders"

PREPROCESS_SUMMARY_SQL = "WITH " + ORDERS_CTE + """
SELECT (SELECT count(*) FROM orders) AS orders, (SELECT count(*) FROM lanes) AS lanes,
       round((SELECT avg(is_delayed) * 100 FROM orders), 1) AS late_pct,
       round((SELECT avg(delay_days) FROM orders), 2) AS mean_delay_days"""

MONTHLY_DELAY_TREND_SQL = "WITH " + ORDERS_CTE + """
SELECT order_year, order_month, count(*) AS orders, sum(is_delayed) AS late_orders,
       sum(is_delayed) * 100.0 / count(*) AS late_pct, avg(delay_days) AS avg_delay_days
FROM orders GROUP BY order_year, order_month"""

LATE_FLAG_AGREEMENT_SQL = "WITH " + ORDERS_CTE + """
SELECT late_delivery_risk, is_delayed, count(*) AS orders FROM orders GROUP BY late_delivery_risk, is_delayed"""

LANE_LATE_RATE_ROLLUP_SQL = "WITH " + ORDERS_CTE + """
SELECT 3 AS level, market, order_region, shipping_mode, count(*) AS orders, avg(is_delayed) * 100 AS late_pct
FROM orders GROUP BY market, order_region, shipping_mode
UNION ALL SELECT 2, market, order_region, NULL, count(*), avg(is_delayed) * 100 FROM orders GROUP BY market, order_region
UNION ALL SELECT 1, market, NULL, NULL, count(*), avg(is_delayed) * 100 FROM orders GROUP BY market
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), avg(is_delayed) * 100 FROM orders"""

LANE_MONTH_SCORECARD_SQL = "WITH " + LANES_CTE + """
SELECT l.supplier_id, c.order_year, c.order_month, count(*) AS lines, avg(c.delay_days) AS avg_delay_days,
       avg(c.is_delayed) * 100 AS late_rate, avg(c.quantity) AS avg_quantity
FROM clean c JOIN lanes l USING (market, order_region, shipping_mode)
GROUP BY l.supplier_id, c.order_year, c.order_month"""

SHIP_DATE_CONSISTENCY_SQL = "WITH " + CLEAN_LINES_CTE + """,
firsts AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_row, line_id) = 1
)
SELECT order_id, ship_days_real,
       CAST(floor(epoch_us(ship_ts - order_ts) / 86400000000.0) AS BIGINT) AS elapsed_days
FROM firsts
WHERE floor(epoch_us(ship_ts - order_ts) / 86400000000.0) <> ship_days_real"""

EXACT_COPIES_SQL = """
SELECT line_id, file_row, count(*) AS copies FROM order_lines
GROUP BY ALL HAVING count(*) > 1"""

_TIER_OF_ORDERS = """tiered AS (
  SELECT o.*, coalesce(d.risk_level, 'NORMAL') AS tier, d.anomaly_score AS tier_score
  FROM order_store o
  LEFT JOIN (SELECT order_id, arg_min(risk_level, result_id) AS risk_level,
                    arg_min(anomaly_score, result_id) AS anomaly_score
             FROM detections GROUP BY order_id) d USING (order_id)
),
tiers AS (SELECT * FROM (VALUES ('HIGH', 0), ('MEDIUM', 1), ('LOW', 2), ('NORMAL', 3)) t(risk_level, i))"""

ANOMALY_RATE_SQL = """
SELECT (SELECT count(DISTINCT d.order_id) FROM detections d
        WHERE d.is_anomaly = 1 AND d.order_id IN (SELECT order_id FROM order_store)) AS flagged,
       (SELECT count(*) FROM order_store) AS orders,
       CASE WHEN (SELECT count(*) FROM order_store) > 0
            THEN 100.0 * (SELECT count(DISTINCT d.order_id) FROM detections d
                          WHERE d.is_anomaly = 1 AND d.order_id IN (SELECT order_id FROM order_store))
                 / (SELECT count(*) FROM order_store) END AS flagged_pct"""

RISK_TIER_COUNTS_SQL = "WITH " + _TIER_OF_ORDERS + """
SELECT t.risk_level, count(x.order_id) AS orders
FROM tiers t LEFT JOIN tiered x ON x.tier = t.risk_level GROUP BY t.risk_level"""

RISK_SUMMARY_SQL = "WITH " + _TIER_OF_ORDERS + """
SELECT t.risk_level, count(x.order_id) AS orders,
       100.0 * count(x.order_id) / (SELECT count(*) FROM order_store) AS share_pct,
       avg(CASE WHEN t.risk_level <> 'NORMAL' THEN CAST(x.tier_score AS DOUBLE) END) AS avg_score
FROM tiers t LEFT JOIN tiered x ON x.tier = t.risk_level GROUP BY t.risk_level"""

FEATURE_PROFILE_SQL = "WITH " + _TIER_OF_ORDERS + """
SELECT tier AS risk_level, count(*) AS orders,
       avg(coalesce(CAST(delay_days AS DOUBLE), 0)) AS avg_delay_days,
       avg(coalesce(CAST(quantity AS DOUBLE), 0)) AS avg_quantity,
       avg(coalesce(CAST(discount_rate AS DOUBLE), 0)) AS avg_discount_rate,
       avg(coalesce(CAST(profit_ratio AS DOUBLE), 0)) AS avg_profit_ratio
FROM tiered GROUP BY tier"""

NORMALIZED_SCORES_SQL = """
SELECT result_id, order_id, anomaly_score,
       CASE WHEN max(anomaly_score) OVER () = min(anomaly_score) OVER () THEN 0.0
            ELSE CAST(max(anomaly_score) OVER () - anomaly_score AS DOUBLE)
                 / CAST(max(anomaly_score) OVER () - min(anomaly_score) OVER () AS DOUBLE) END AS normalized
FROM detections"""

STORE_ROW_COUNTS_SQL = """
SELECT 'lane_scores' AS table_name, count(*) AS row_count FROM lane_scores
UNION ALL SELECT 'order_store', count(*) FROM order_store
UNION ALL SELECT 'detections', count(*) FROM detections"""

STORE_VIOLATIONS_SQL = """
SELECT 'lane_scores' AS table_name, 'null_key' AS kind, CAST(NULL AS BIGINT) AS key_value, count(*) AS rows
FROM lane_scores WHERE supplier_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'lane_scores', 'repeated_key', supplier_id, count(*) FROM lane_scores
  WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL SELECT 'order_store', 'null_key', NULL, count(*) FROM order_store WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'order_store', 'repeated_key', order_id, count(*) FROM order_store
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_store', 'orphan', supplier_id, count(*) FROM order_store
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM lane_scores WHERE supplier_id IS NOT NULL)
  GROUP BY supplier_id
UNION ALL SELECT 'detections', 'null_key', NULL, count(*) FROM detections WHERE result_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'detections', 'repeated_key', result_id, count(*) FROM detections
  WHERE result_id IS NOT NULL GROUP BY result_id HAVING count(*) > 1
UNION ALL SELECT 'detections', 'orphan', order_id, count(*) FROM detections
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_store WHERE order_id IS NOT NULL)
  GROUP BY order_id"""

ORDER_FEATURES_SQL = """
SELECT order_id, CAST(delay_days AS DOUBLE) AS delay_days, CAST(quantity AS DOUBLE) AS quantity,
       CAST(discount_rate AS DOUBLE) AS discount_rate, CAST(profit_ratio AS DOUBLE) AS profit_ratio
FROM order_store"""

FILLED_FEATURES_SQL = """
SELECT order_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in ["delay_days", "quantity", "discount_rate", "profit_ratio"]) + "\nFROM order_store"

LANE_LATE_RATE_PANEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY late_rate DESC, supplier_id) AS INT) AS rank, supplier_id, market,
       order_region, shipping_mode, total_orders, late_rate FROM lane_scores"""

ANOMALY_DETAIL_PANEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d.anomaly_score, d.order_id, d.result_id) AS INT) AS rank,
       d.result_id, d.order_id, d.anomaly_score, d.risk_level, o.product_name, o.category_name,
       o.market, o.order_region, o.shipping_mode, o.supplier_id
FROM detections d JOIN order_store o USING (order_id)"""

LANE_RISK_PANEL_SQL = """
WITH worst AS (SELECT order_id, min(anomaly_score) AS w FROM detections GROUP BY order_id),
per AS (SELECT o.supplier_id, count(*) AS orders, count(w.w) AS flagged, min(w.w) AS worst
        FROM order_store o LEFT JOIN worst w USING (order_id) GROUP BY o.supplier_id)
SELECT l.supplier_id, l.market, l.order_region, l.shipping_mode, coalesce(p.orders, 0) AS orders,
       coalesce(p.flagged, 0) AS flagged, CASE WHEN p.orders > 0 THEN p.flagged * 100.0 / p.orders END AS flagged_pct,
       p.worst AS worst_score
FROM lane_scores l LEFT JOIN per p USING (supplier_id)"""

DELIVERY_HISTORY_SQL = "WITH " + CLEAN_LINES_CTE + """,
states AS (
  SELECT order_id, created_at AS known_at, delay_days, is_delayed, late_delivery_risk, delivery_status FROM order_store
  UNION ALL
  SELECT order_id, extracted_at, CAST(delay_days AS DECIMAL(10, 2)), is_delayed, coalesce(late_delivery_risk, 0), left(delivery_status, 50)
  FROM clean LEFT JOIN (SELECT order_id, created_at FROM order_store) AS s USING (order_id)
  WHERE s.created_at IS NULL OR extracted_at > s.created_at
  QUALIFY row_number() OVER (PARTITION BY order_id, extracted_at ORDER BY file_row, line_id) = 1
),
compared AS (
  SELECT *, lag(known_at) OVER w AS before,
         (delay_days, is_delayed, late_delivery_risk, delivery_status) IS NOT DISTINCT FROM
         (lag(delay_days) OVER w, lag(is_delayed) OVER w, lag(late_delivery_risk) OVER w, lag(delivery_status) OVER w) AS same
  FROM states WINDOW w AS (PARTITION BY order_id ORDER BY known_at)
)
SELECT order_id, row_number() OVER w AS version, known_at AS valid_from, lead(known_at) OVER w AS valid_to,
       delay_days, is_delayed, late_delivery_risk, delivery_status
FROM compared WHERE before IS NULL OR NOT same WINDOW w AS (PARTITION BY order_id ORDER BY known_at)
"""
