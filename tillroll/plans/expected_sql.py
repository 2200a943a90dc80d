r"""Expected-result SQL (DuckDB dialect) that states what each job returns.

The tests run every statement over the source tables, registered as views
under their own names (order_feed, order_files, products, stores,
categories), and compare the result with the Spark job row for row. The
statements are written from the job descriptions, not from the Spark code,
so they are an independent check of it.
"""

# Shared building blocks: order lines, parsed order times, the fact and the
# conformed catalogue tables (a key counts only when all its rows agree).
_LINES = r"""
lines AS (
    SELECT order_id, store_id, order_timestamp, batch_id, source_file,
           it.product_id AS product_id, it.quantity AS quantity, it.unit_price AS unit_price
    FROM (SELECT *, unnest(items) AS it FROM order_feed)
),
timed AS (
    SELECT *,
           CASE WHEN regexp_matches(order_timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_ts
    FROM lines
),
fact AS (
    SELECT order_id, store_id, product_id,
           CAST(year(order_ts) * 10000 + month(order_ts) * 100 + day(order_ts) AS INTEGER) AS date_id,
           batch_id, quantity, quantity * unit_price AS order_amount
    FROM timed
    WHERE quantity > 0 AND unit_price > 0
),
dated AS (SELECT * FROM fact WHERE date_id IS NOT NULL),
prod AS (
    SELECT product_id, any_value(product_name) AS product_name,
           any_value(category_id) AS category_id, any_value(unit_price) AS unit_price
    FROM (SELECT DISTINCT * FROM products) GROUP BY product_id HAVING count(*) = 1
),
store AS (
    SELECT store_id, any_value(city) AS city
    FROM (SELECT DISTINCT * FROM stores) GROUP BY store_id HAVING count(*) = 1
),
cat AS (
    SELECT category_id, any_value(category_name) AS category_name
    FROM (SELECT DISTINCT * FROM categories) GROUP BY category_id HAVING count(*) = 1
),
dsr AS (
    SELECT date_id, store_id, CAST(sum(order_amount) AS BIGINT) AS daily_store_revenue
    FROM dated GROUP BY date_id, store_id
),
dps AS (
    SELECT s.date_id, s.store_id, s.product_id, p.product_name, s.total_sales
    FROM (SELECT date_id, store_id, product_id, CAST(sum(order_amount) AS BIGINT) AS total_sales
          FROM dated GROUP BY ALL) s
    LEFT JOIN prod p USING (product_id)
),
dos AS (
    SELECT date_id, CAST(sum(order_amount) AS BIGINT) AS total_sales,
           CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM dated GROUP BY date_id
),
dcs AS (
    SELECT d.date_id, d.store_id, s.city, p.category_id,
           CAST(sum(d.order_amount) AS BIGINT) AS daily_category_sales
    FROM dated d LEFT JOIN prod p USING (product_id) LEFT JOIN store s USING (store_id)
    GROUP BY d.date_id, d.store_id, s.city, p.category_id
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY date_id, store_id ORDER BY total_sales DESC) AS INTEGER) AS rank
    FROM dps
),
weekly AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(strftime(d, '%U') AS INTEGER) AS week,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 'Yes' ELSE 'No' END AS is_weekend,
           CAST(sum(order_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM (SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM dated)
    GROUP BY ALL
)"""


def _with(body: str) -> str:
    return "WITH" + _LINES + "\n" + body


ORDER_LINES_SQL = _with(
    "SELECT order_id, store_id, order_timestamp, batch_id, source_file, product_id, quantity, unit_price FROM lines"
)

ORDER_DATES_SQL = r"""
SELECT order_id, batch_id, order_timestamp, order_ts, CAST(order_ts AS DATE) AS order_date,
       CAST(year(order_ts) * 10000 + month(order_ts) * 100 + day(order_ts) AS INTEGER) AS date_id
FROM (
    SELECT *, CASE WHEN regexp_matches(order_timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                   THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_ts
    FROM order_feed
)"""

VALID_QUANTITY_SQL = _with("SELECT * EXCLUDE () FROM lines WHERE quantity > 0".replace(" EXCLUDE ()", ""))

VALID_PRICE_SQL = _with("SELECT * FROM lines WHERE unit_price > 0")

LINE_QUARANTINE_SQL = _with(
    """SELECT *, CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' ELSE 'bad_price' END AS reason
    FROM lines WHERE quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price <= 0"""
)

FACT_ORDERS_SQL = _with("SELECT * FROM fact")

DAILY_STORE_REVENUE_SQL = _with("SELECT * FROM dsr")

DAILY_PRODUCT_SALES_SQL = _with("SELECT * FROM dps")

PRODUCT_RANK_SQL = _with("SELECT * FROM ranked")

DAILY_TOP_PRODUCTS_SQL = _with("SELECT * FROM ranked WHERE rank <= 5")

DAILY_CATEGORY_SALES_SQL = _with("SELECT * FROM dcs")

DAILY_OVERALL_SALES_SQL = _with("SELECT * FROM dos")

WEEKLY_SALES_SQL = _with("SELECT * FROM weekly")

DAILY_SUMMARY_SQL = _with(
    """SELECT o.date_id, o.total_sales, o.total_quantity,
           CAST(coalesce(b.trading_stores, 0) AS BIGINT) AS trading_stores,
           b.best_store, b.best_store_revenue
    FROM dos o LEFT JOIN (
        SELECT date_id, count(*) AS trading_stores,
               arg_min(store_id, (-daily_store_revenue, store_id)) AS best_store,
               max(daily_store_revenue) AS best_store_revenue
        FROM dsr WHERE store_id IS NOT NULL GROUP BY date_id
    ) b USING (date_id)"""
)

JOIN_PRODUCT_SQL = _with(
    "SELECT f.*, p.product_name, p.category_id FROM fact f LEFT JOIN prod p USING (product_id)"
)

JOIN_PRODUCT_STORE_SQL = _with(
    """SELECT f.*, p.product_name, p.category_id, s.city
    FROM fact f LEFT JOIN prod p USING (product_id) LEFT JOIN store s USING (store_id)"""
)

JOIN_CALENDAR_SQL = _with(
    """SELECT f.*, c.year, c.month, c.quarter, c.week, c.is_weekend
    FROM fact f LEFT JOIN (
        SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(year(d) AS INTEGER) AS year,
               CAST(month(d) AS INTEGER) AS month, 'Q' || quarter(d) AS quarter,
               CAST(strftime(d, '%U') AS INTEGER) AS week,
               CASE WHEN dayofweek(d) IN (0, 6) THEN 'Yes' ELSE 'No' END AS is_weekend
        FROM (SELECT unnest(range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY))::DATE AS d)
    ) c USING (date_id)"""
)

INTEGRITY_CONFORMING_SQL = _with(
    """SELECT * FROM fact
    WHERE date_id IS NOT NULL
      AND product_id IN (SELECT product_id FROM products)
      AND store_id IN (SELECT store_id FROM stores)"""
)

INTEGRITY_ORPHANS_SQL = _with(
    """SELECT 'product' AS dimension, product_id AS key, count(*) AS row_count FROM fact
       WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
    UNION ALL
    SELECT 'store', store_id, count(*) FROM fact
       WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores) GROUP BY store_id
    UNION ALL
    SELECT 'date', NULL, count(*) FROM fact WHERE date_id IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'category', category_id, count(*) FROM products
       WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM categories) GROUP BY category_id"""
)

FACT_DEDUP_SQL = _with(
    """SELECT order_id, store_id, product_id, date_id, batch_id, quantity, order_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id, store_id, date_id
                                     ORDER BY batch_id DESC, quantity DESC, order_amount DESC) AS rn
        FROM fact) WHERE rn = 1"""
)

DIMENSION_LOAD_SQL = """
SELECT 'product' AS dimension, product_id AS key, count(*) AS rows,
       CASE WHEN count(DISTINCT (product_name, category_id, unit_price)) = 1 THEN 'ok' ELSE 'conflict' END AS status
FROM products GROUP BY product_id
UNION ALL
SELECT 'store', store_id, count(*), CASE WHEN count(DISTINCT (city,)) = 1 THEN 'ok' ELSE 'conflict' END
FROM stores GROUP BY store_id
UNION ALL
SELECT 'category', category_id, count(*), CASE WHEN count(DISTINCT (category_name,)) = 1 THEN 'ok' ELSE 'conflict' END
FROM categories GROUP BY category_id"""

BATCH_QUALITY_REPORT_SQL = r"""
WITH r AS (
    SELECT f.*,
           coalesce(len(items), 0) AS n_lines,
           coalesce(len(list_filter(items, lambda x: x.quantity IS NULL OR x.quantity <= 0)), 0) AS n_bad_q,
           coalesce(len(list_filter(items, lambda x: x.quantity > 0 AND (x.unit_price IS NULL OR x.unit_price <= 0))), 0) AS n_bad_p,
           CASE WHEN regexp_matches(order_timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                THEN try_cast(replace(order_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_ts
    FROM order_feed f
),
d AS (
    SELECT batch_id, sum(c - 1) AS repeated_rows FROM (
        SELECT order_id, store_id, order_timestamp, items, batch_id, source_file, count(*) AS c
        FROM order_feed GROUP BY ALL) GROUP BY batch_id
)
SELECT r.batch_id, count(*) AS orders, CAST(any_value(d.repeated_rows) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE items IS NULL OR len(items) = 0) AS empty_orders,
       count(*) FILTER (WHERE order_ts IS NULL) AS bad_timestamp,
       CAST(sum(n_lines) AS BIGINT) AS lines, CAST(sum(n_bad_q) AS BIGINT) AS bad_quantity,
       CAST(sum(n_bad_p) AS BIGINT) AS bad_price,
       CAST(sum(n_lines - n_bad_q - n_bad_p) AS BIGINT) AS valid_lines,
       count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores)) AS unknown_store
FROM r JOIN d USING (batch_id) GROUP BY r.batch_id"""

REPEATED_ORDER_REPORT_SQL = """
SELECT order_id, count(*) AS rows, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT (store_id, order_timestamp, items)) AS variants
FROM order_feed GROUP BY order_id HAVING count(*) >= 2"""

CATALOGUE_PRICE_DEVIATION_SQL = _with(
    """SELECT l.product_id, p.unit_price AS catalogue_price, count(*) AS deviating_lines,
           min(l.unit_price) AS min_line_price, max(l.unit_price) AS max_line_price,
           CAST(sum(l.quantity * (p.unit_price - l.unit_price)) AS BIGINT) AS revenue_gap
    FROM lines l JOIN prod p USING (product_id)
    WHERE l.quantity > 0 AND l.unit_price > 0 AND p.unit_price IS NOT NULL AND l.unit_price <> p.unit_price
    GROUP BY l.product_id, p.unit_price"""
)

MONTHLY_STORE_REVENUE_SQL = _with(
    """SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST(date_id // 100 % 100 AS INTEGER) AS month, store_id,
           CAST(sum(order_amount) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
           count(DISTINCT order_id) AS orders
    FROM dated GROUP BY ALL"""
)

STORE_REVENUE_MOVING_AVG_SQL = _with(
    """SELECT a.store_id, a.date_id, a.daily_store_revenue AS revenue,
           sum(b.daily_store_revenue) / 7.0 AS avg_7d, CAST(count(*) AS INTEGER) AS days_with_sales
    FROM (SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM dsr WHERE store_id IS NOT NULL) a
    JOIN (SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM dsr WHERE store_id IS NOT NULL) b
      ON a.store_id = b.store_id AND b.d BETWEEN a.d - 6 AND a.d
    GROUP BY a.store_id, a.date_id, a.daily_store_revenue"""
)

STORE_WEEK_OVER_WEEK_SQL = _with(
    """, w AS (
        SELECT store_id, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start,
               CAST(sum(daily_store_revenue) AS BIGINT) AS revenue
        FROM (SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM dsr WHERE store_id IS NOT NULL)
        GROUP BY ALL)
    SELECT a.store_id, a.week_start, a.revenue, coalesce(b.revenue, 0) AS prev_revenue,
           CASE WHEN coalesce(b.revenue, 0) <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
    FROM w a LEFT JOIN w b ON a.store_id = b.store_id AND b.week_start = a.week_start - 7"""
).replace(")\n, w AS", "), w AS")

STORE_DAILY_RANK_SQL = _with(
    """SELECT date_id, store_id, daily_store_revenue AS revenue,
           CAST(rank() OVER (PARTITION BY date_id ORDER BY daily_store_revenue DESC) AS INTEGER) AS rank,
           daily_store_revenue / sum(daily_store_revenue) OVER (PARTITION BY date_id) AS share
    FROM dsr WHERE store_id IS NOT NULL"""
)

CITY_DAILY_SALES_SQL = _with(
    """SELECT d.date_id, s.city, CAST(sum(d.order_amount) AS BIGINT) AS revenue, count(DISTINCT d.store_id) AS stores
    FROM dated d LEFT JOIN store s USING (store_id) GROUP BY d.date_id, s.city"""
)

BASKET_METRICS_SQL = _with(
    """SELECT date_id, store_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(order_amount) AS BIGINT) AS revenue,
           sum(order_amount) / count(DISTINCT order_id) AS avg_order_value,
           count(*) / count(DISTINCT order_id) AS lines_per_order
    FROM dated GROUP BY date_id, store_id"""
)

HOURLY_SALES_PROFILE_SQL = _with(
    """SELECT store_id, CAST(hour(order_ts) AS INTEGER) AS hour, count(*) AS lines,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * unit_price) AS BIGINT) AS revenue
    FROM timed WHERE quantity > 0 AND unit_price > 0 AND order_ts IS NOT NULL GROUP BY ALL"""
)

WEEKDAY_WEEKEND_TREND_SQL = _with(
    """, k AS (
        SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM dsr WHERE store_id IS NOT NULL),
    cal AS (
        SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
               CASE WHEN dayofweek(d) IN (0, 6) THEN 'Yes' ELSE 'No' END AS is_weekend,
               CAST(count(*) AS INTEGER) AS calendar_days
        FROM (SELECT unnest(range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 DAY))::DATE AS d)
        GROUP BY ALL)
    SELECT store_id, year, month, is_weekend, revenue, trading_days, calendar_days,
           revenue / calendar_days AS avg_daily_revenue
    FROM (SELECT store_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
                 CASE WHEN dayofweek(d) IN (0, 6) THEN 'Yes' ELSE 'No' END AS is_weekend,
                 CAST(sum(daily_store_revenue) AS BIGINT) AS revenue, count(*) AS trading_days
          FROM k GROUP BY ALL) JOIN cal USING (year, month, is_weekend)"""
).replace(")\n, k AS", "), k AS")

PRODUCT_PARETO_SQL = _with(
    """, p AS (
        SELECT store_id, product_id, CAST(sum(order_amount) AS BIGINT) AS revenue
        FROM dated WHERE store_id IS NOT NULL GROUP BY ALL),
    o AS (
        SELECT *, row_number() OVER w AS position, sum(revenue) OVER w AS running,
               sum(revenue) OVER (PARTITION BY store_id) AS total
        FROM p WINDOW w AS (PARTITION BY store_id ORDER BY revenue DESC, product_id ASC NULLS LAST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    SELECT store_id, product_id, revenue, CAST(position AS INTEGER) AS position,
           running / total AS cumulative_share, (running - revenue) / total < 0.8 AS core
    FROM o"""
).replace(")\n, p AS", "), p AS")

PRODUCT_SALES_SPAN_SQL = _with(
    """SELECT product_id, min(date_id) AS first_day, max(date_id) AS last_day,
           count(DISTINCT date_id) AS selling_days, count(DISTINCT store_id) AS stores,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(order_amount) AS BIGINT) AS revenue
    FROM dated GROUP BY product_id"""
)

DORMANT_PRODUCTS_SQL = _with(
    """, last_sale AS (SELECT product_id, max(date_id) AS last_sold_day FROM dated GROUP BY product_id),
    horizon AS (SELECT strptime(CAST(max(date_id) AS VARCHAR), '%Y%m%d')::DATE - 89 AS start FROM dated)
    SELECT c.product_id, l.last_sold_day
    FROM (SELECT DISTINCT product_id FROM products) c LEFT JOIN last_sale l USING (product_id), horizon
    WHERE l.last_sold_day IS NULL OR strptime(CAST(l.last_sold_day AS VARCHAR), '%Y%m%d')::DATE < horizon.start"""
).replace(")\n, last_sale AS", "), last_sale AS")

STORE_CATEGORY_SHARE_SQL = _with(
    """SELECT store_id, category_id, revenue, revenue / sum(revenue) OVER (PARTITION BY store_id) AS share
    FROM (SELECT d.store_id, p.category_id, CAST(sum(d.order_amount) AS BIGINT) AS revenue
          FROM dated d LEFT JOIN prod p USING (product_id) WHERE d.store_id IS NOT NULL
          GROUP BY d.store_id, p.category_id)"""
)

CATEGORY_REVENUE_TREND_SQL = _with(
    """SELECT year, month, category_id, c.category_name, revenue, units
    FROM (SELECT CAST(d.date_id // 10000 AS INTEGER) AS year, CAST(d.date_id // 100 % 100 AS INTEGER) AS month,
                 p.category_id, CAST(sum(d.order_amount) AS BIGINT) AS revenue, CAST(sum(d.quantity) AS BIGINT) AS units
          FROM dated d LEFT JOIN prod p USING (product_id) GROUP BY ALL) x
    LEFT JOIN cat c USING (category_id)"""
)

SALES_ROLLUP_SQL = _with(
    """SELECT CAST(GROUPING(year) + GROUPING(month) + GROUPING(city) + GROUPING(category_id) AS INTEGER) AS level,
           year, month, city, category_id,
           CAST(sum(order_amount) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM (SELECT CAST(d.date_id // 10000 AS INTEGER) AS year, CAST(d.date_id // 100 % 100 AS INTEGER) AS month,
                 s.city, p.category_id, d.order_amount, d.quantity
          FROM dated d LEFT JOIN prod p USING (product_id) LEFT JOIN store s USING (store_id))
    GROUP BY ROLLUP (year, month, city, category_id)"""
)

TOP_PRODUCTS_RANGE_SQL = _with(
    """SELECT category_id, product_id, revenue, units, CAST(rk AS INTEGER) AS rank FROM (
        SELECT p.category_id, f.product_id, CAST(sum(f.order_amount) AS BIGINT) AS revenue,
               CAST(sum(f.quantity) AS BIGINT) AS units,
               rank() OVER (PARTITION BY p.category_id ORDER BY sum(f.order_amount) DESC) AS rk
        FROM fact f LEFT JOIN prod p USING (product_id)
        WHERE f.date_id BETWEEN 20261101 AND 20261231
        GROUP BY p.category_id, f.product_id) WHERE rk <= 10"""
)

ANOMALY_STORE_DAYS_SQL = _with(
    """, k AS (SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM dsr WHERE store_id IS NOT NULL),
    s AS (
        SELECT a.store_id, a.date_id, a.daily_store_revenue AS revenue,
               count(b.date_id) AS seen,
               coalesce(sum(b.daily_store_revenue), 0) / 28.0 AS baseline_mean,
               coalesce(sum(CAST(b.daily_store_revenue AS HUGEINT) * b.daily_store_revenue), 0) AS s2,
               coalesce(sum(b.daily_store_revenue), 0) AS s1
        FROM k a LEFT JOIN k b ON a.store_id = b.store_id AND b.d BETWEEN a.d - 28 AND a.d - 1
        GROUP BY a.store_id, a.date_id, a.daily_store_revenue),
    t AS (SELECT *, sqrt(greatest(CAST(s2 * 28 - s1 * s1 AS DOUBLE) / 784.0, 0)) AS baseline_std FROM s)
    SELECT store_id, date_id, revenue, baseline_mean, baseline_std, (revenue - baseline_mean) / baseline_std AS z
    FROM t WHERE seen >= 14 AND baseline_std > 0 AND abs(revenue - baseline_mean) > 3 * baseline_std"""
).replace(")\n, k AS", "), k AS")

RETURNS_REPORT_SQL = _with(
    """SELECT CAST(year(order_ts) * 10000 + month(order_ts) * 100 + day(order_ts) AS INTEGER) AS date_id, store_id,
           count(*) AS return_lines, CAST(-sum(quantity) AS BIGINT) AS returned_units,
           CAST(-coalesce(sum(quantity * unit_price) FILTER (WHERE unit_price > 0), 0) AS BIGINT) AS returned_value
    FROM timed WHERE quantity < 0 AND order_ts IS NOT NULL GROUP BY ALL"""
)

BASKET_SIZE_DISTRIBUTION_SQL = _with(
    """SELECT year, month, CAST(size AS INTEGER) AS size, count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue
    FROM (SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST(date_id // 100 % 100 AS INTEGER) AS month, order_id,
                 count(DISTINCT product_id) AS size, sum(order_amount) AS revenue
          FROM dated GROUP BY ALL)
    GROUP BY ALL"""
)

BATCH_DAY_COVERAGE_SQL = _with(
    """SELECT batch_id, date_id, count(*) AS fact_rows, CAST(sum(order_amount) AS BIGINT) AS sales
    FROM fact GROUP BY ALL"""
)

LATE_ARRIVAL_REPORT_SQL = _with(
    """SELECT CAST(date_diff('day', strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE,
                                    strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')::DATE) AS INTEGER) AS lag_days,
           count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(order_amount) AS BIGINT) AS sales
    FROM dated GROUP BY ALL"""
)

STORE_MISSING_DAYS_SQL = _with(
    """SELECT store_id, min(date_id) AS first_day, max(date_id) AS last_day, count(*) AS trading_days,
           CAST(date_diff('day', strptime(CAST(min(date_id) AS VARCHAR), '%Y%m%d')::DATE,
                                 strptime(CAST(max(date_id) AS VARCHAR), '%Y%m%d')::DATE) + 1 - count(*) AS BIGINT)
               AS missing_days
    FROM dsr WHERE store_id IS NOT NULL GROUP BY store_id"""
)

GOLD_REFRESH_SQL = _with(
    """SELECT 'daily_store_revenue' AS mart, date_id, count(*) AS rows, CAST(sum(daily_store_revenue) AS BIGINT) AS total
       FROM dsr GROUP BY date_id
    UNION ALL SELECT 'daily_top_products', date_id, count(*), CAST(sum(total_sales) AS BIGINT)
       FROM ranked WHERE rank <= 5 GROUP BY date_id
    UNION ALL SELECT 'daily_category_sales', date_id, count(*), CAST(sum(daily_category_sales) AS BIGINT)
       FROM dcs GROUP BY date_id
    UNION ALL SELECT 'daily_overall_sales', date_id, count(*), CAST(sum(total_sales) AS BIGINT)
       FROM dos GROUP BY date_id"""
)

CSV_SNAPSHOT_SQL = _with(
    """SELECT 'daily_store_revenue' AS mart, date_id, 'store_id,daily_store_revenue' AS header,
              count(*) AS data_rows, CAST(sum(daily_store_revenue) AS BIGINT) AS total
       FROM dsr GROUP BY date_id
    UNION ALL SELECT 'daily_overall_sales', date_id, 'total_sales,total_quantity', 1, total_sales FROM dos"""
)

DAILY_REFRESH_SQL = _with(
    """SELECT date_id, CAST(sum(order_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM dated WHERE batch_id <= 20260125
      AND date_id IN (SELECT date_id FROM dated WHERE batch_id = 20260125)
    GROUP BY date_id"""
)

BACKFILL_RANGE_SQL = _with(
    """SELECT date_id, CAST(sum(order_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM dated WHERE batch_id BETWEEN 20251220 AND 20260110 GROUP BY date_id"""
)

PARTITION_REPROCESS_SQL = DAILY_OVERALL_SALES_SQL

LATE_ORDER_REFRESH_SQL = _with(
    """SELECT date_id, CAST(sum(order_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(coalesce(sum(order_amount) FILTER (WHERE batch_id > date_id), 0) AS BIGINT) AS late_sales
    FROM dated GROUP BY date_id"""
)

PARTITION_SCAN_SQL = _with("SELECT * FROM fact WHERE date_id BETWEEN 20251215 AND 20260115")

FACT_UPSERT_SQL = FACT_DEDUP_SQL

MART_RECONCILIATION_SQL = _with(
    """SELECT 'fact' AS source, count(*) AS rows, CAST(sum(order_amount) AS BIGINT) AS total FROM dated
    UNION ALL SELECT 'daily_store_revenue', count(*), CAST(sum(daily_store_revenue) AS BIGINT) FROM dsr
    UNION ALL SELECT 'daily_product_sales', count(*), CAST(sum(total_sales) AS BIGINT) FROM dps
    UNION ALL SELECT 'daily_category_sales', count(*), CAST(sum(daily_category_sales) AS BIGINT) FROM dcs
    UNION ALL SELECT 'daily_overall_sales', count(*), CAST(sum(total_sales) AS BIGINT) FROM dos
    UNION ALL SELECT 'weekly_sales', count(*), CAST(sum(total_sales) AS BIGINT) FROM weekly"""
)

BRONZE_LANDING_SQL = """
SELECT batch_id, file_name, landed_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS rn FROM order_files
) WHERE rn = 1"""

# Every statement above, by the name of the job it describes.
EXPECTED_SQL = {
    "order_lines": ORDER_LINES_SQL,
    "order_dates": ORDER_DATES_SQL,
    "valid_quantity": VALID_QUANTITY_SQL,
    "valid_price": VALID_PRICE_SQL,
    "line_quarantine": LINE_QUARANTINE_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "daily_store_revenue": DAILY_STORE_REVENUE_SQL,
    "daily_product_sales": DAILY_PRODUCT_SALES_SQL,
    "product_rank": PRODUCT_RANK_SQL,
    "daily_top_products": DAILY_TOP_PRODUCTS_SQL,
    "daily_category_sales": DAILY_CATEGORY_SALES_SQL,
    "daily_overall_sales": DAILY_OVERALL_SALES_SQL,
    "weekly_sales": WEEKLY_SALES_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "join_product": JOIN_PRODUCT_SQL,
    "join_product_store": JOIN_PRODUCT_STORE_SQL,
    "join_calendar": JOIN_CALENDAR_SQL,
    "integrity_conforming": INTEGRITY_CONFORMING_SQL,
    "integrity_orphans": INTEGRITY_ORPHANS_SQL,
    "fact_dedup": FACT_DEDUP_SQL,
    "dimension_load": DIMENSION_LOAD_SQL,
    "batch_quality_report": BATCH_QUALITY_REPORT_SQL,
    "repeated_order_report": REPEATED_ORDER_REPORT_SQL,
    "catalogue_price_deviation": CATALOGUE_PRICE_DEVIATION_SQL,
    "monthly_store_revenue": MONTHLY_STORE_REVENUE_SQL,
    "store_revenue_moving_avg": STORE_REVENUE_MOVING_AVG_SQL,
    "store_week_over_week": STORE_WEEK_OVER_WEEK_SQL,
    "store_daily_rank": STORE_DAILY_RANK_SQL,
    "city_daily_sales": CITY_DAILY_SALES_SQL,
    "basket_metrics": BASKET_METRICS_SQL,
    "hourly_sales_profile": HOURLY_SALES_PROFILE_SQL,
    "weekday_weekend_trend": WEEKDAY_WEEKEND_TREND_SQL,
    "product_pareto": PRODUCT_PARETO_SQL,
    "product_sales_span": PRODUCT_SALES_SPAN_SQL,
    "dormant_products": DORMANT_PRODUCTS_SQL,
    "store_category_share": STORE_CATEGORY_SHARE_SQL,
    "category_revenue_trend": CATEGORY_REVENUE_TREND_SQL,
    "sales_rollup": SALES_ROLLUP_SQL,
    "top_products_range": TOP_PRODUCTS_RANGE_SQL,
    "anomaly_store_days": ANOMALY_STORE_DAYS_SQL,
    "returns_report": RETURNS_REPORT_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "batch_day_coverage": BATCH_DAY_COVERAGE_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "store_missing_days": STORE_MISSING_DAYS_SQL,
    "gold_refresh": GOLD_REFRESH_SQL,
    "csv_snapshot": CSV_SNAPSHOT_SQL,
    "daily_refresh": DAILY_REFRESH_SQL,
    "backfill_range": BACKFILL_RANGE_SQL,
    "partition_reprocess": PARTITION_REPROCESS_SQL,
    "late_order_refresh": LATE_ORDER_REFRESH_SQL,
    "partition_scan": PARTITION_SCAN_SQL,
    "fact_upsert": FACT_UPSERT_SQL,
    "mart_reconciliation": MART_RECONCILIATION_SQL,
    "bronze_landing": BRONZE_LANDING_SQL,
}

CALENDAR_DIMENSION_SQL = _with(
    """SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date, CAST(day(d) AS INTEGER) AS day,
           CAST(strftime(d, '%U') AS INTEGER) AS week, CAST(month(d) AS INTEGER) AS month,
           'Q' || quarter(d) AS quarter, CAST(year(d) AS INTEGER) AS year,
           CASE WHEN dayofweek(d) IN (0, 6) THEN 'Yes' ELSE 'No' END AS is_weekend
    FROM (SELECT unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d
          FROM (SELECT strptime(CAST(min(date_id) AS VARCHAR), '%Y%m%d')::DATE AS lo,
                       strptime(CAST(max(date_id) AS VARCHAR), '%Y%m%d')::DATE AS hi FROM dated))"""
)

EXPECTED_SQL["calendar_dimension"] = CALENDAR_DIMENSION_SQL

VERIFIED_REFRESH_SQL = _with(
    """SELECT date_id, CAST(sum(CASE WHEN known THEN amount ELSE 0 END) AS BIGINT) AS verified_sales,
           CAST(sum(CASE WHEN known THEN 0 ELSE amount END) AS BIGINT) AS orphan_sales,
           CAST(sum(delivered - amount) AS BIGINT) AS repeated_sales
    FROM (SELECT date_id, sum(order_amount) AS delivered,
                 max({'b': batch_id, 'q': quantity, 'a': order_amount}).a AS amount,
                 coalesce(product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL), false)
                 AND coalesce(store_id IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL), false) AS known
          FROM dated GROUP BY order_id, product_id, store_id, date_id)
    GROUP BY date_id"""
)

LIKE_FOR_LIKE_SALES_SQL = _with(
    """, months AS (
        SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST(date_id // 100 % 100 AS INTEGER) AS month, store_id,
               sum(order_amount) AS revenue
        FROM dated WHERE store_id IS NOT NULL GROUP BY ALL
    )
    SELECT m.year, m.month, count(p.revenue) AS comparable_stores,
           CAST(sum(m.revenue) FILTER (p.revenue IS NOT NULL) AS BIGINT) AS sales,
           CAST(sum(p.revenue) AS BIGINT) AS prior_sales,
           CAST(sum(m.revenue) FILTER (p.revenue IS NOT NULL) - sum(p.revenue) AS DOUBLE) / sum(p.revenue) AS growth,
           CAST(coalesce(sum(m.revenue) FILTER (p.revenue IS NULL), 0) AS BIGINT) AS other_sales
    FROM months m LEFT JOIN months p ON p.store_id = m.store_id AND p.month = m.month AND p.year = m.year - 1
    GROUP BY m.year, m.month HAVING count(p.revenue) > 0"""
)

# Every product is laid over every later trading day of its store; runs of days without a sale are the gaps.
SUSPECTED_STOCKOUTS_SQL = _with(
    """, sold AS (
        SELECT store_id, product_id, date_id, sum(quantity) AS units FROM dated
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
    ),
    trading AS (SELECT DISTINCT store_id, date_id FROM sold),
    laid AS (
        SELECT f.store_id, f.product_id, t.date_id, s.units,
               count(s.units) OVER (PARTITION BY f.store_id, f.product_id ORDER BY t.date_id) AS run
        FROM (SELECT store_id, product_id, min(date_id) AS first_sale FROM sold GROUP BY ALL) f
        JOIN trading t ON t.store_id = f.store_id AND t.date_id >= f.first_sale
        LEFT JOIN sold s ON s.store_id = f.store_id AND s.product_id = f.product_id AND s.date_id = t.date_id
    ),
    rate AS (
        SELECT store_id, product_id, count(*) AS n, count(units) AS s, sum(units) AS units, max(date_id) AS last_open
        FROM laid GROUP BY ALL
    ),
    gaps AS (
        SELECT store_id, product_id, min(date_id) AS first_day, max(date_id) AS last_day, count(*) AS days
        FROM laid WHERE units IS NULL GROUP BY store_id, product_id, run
    )
    SELECT store_id, product_id, first_day, last_day, days, CAST(days * units AS DOUBLE) / n AS lost_units,
           last_day = last_open AS open
    FROM gaps JOIN rate USING (store_id, product_id) WHERE pow(1 - s / n, days) < 0.001"""
)

PRICE_ELASTICITY_SQL = _with(
    """, weeks AS (
        SELECT product_id, sum(quantity) AS units, sum(order_amount) / sum(quantity) AS price
        FROM (SELECT *, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM dated WHERE product_id IS NOT NULL)
        GROUP BY product_id, d - CAST(dayofweek(d) AS INTEGER)
    ),
    fitted AS (
        SELECT product_id, count(*) AS weeks, regr_sxx(ln(units), ln(price)) AS sxx, regr_sxy(ln(units), ln(price)) AS sxy,
               regr_syy(ln(units), ln(price)) AS syy, min(units) = max(units) AS flat
        FROM weeks GROUP BY product_id HAVING count(*) >= 10 AND min(price) < max(price)
    )
    SELECT product_id, weeks, CASE WHEN flat THEN 0 ELSE sxy / sxx END AS elasticity,
           CASE WHEN flat THEN 0 ELSE sqrt(greatest(syy - sxy * sxy / sxx, 0) / (weeks - 2) / sxx) END AS std_error
    FROM fitted"""
)

_PLAIN_KEY = "translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ORPHAN_KEY_REPAIR_SQL = _with(
    f""", known AS (
        SELECT DISTINCT 'product' AS dimension, product_id AS id FROM products
        UNION SELECT 'store', store_id FROM stores
    ),
    used AS (
        SELECT 'product' AS dimension, product_id AS key, count(*) AS row_count FROM fact GROUP BY product_id
        UNION ALL SELECT 'store', store_id, count(*) FROM fact GROUP BY store_id
    ),
    orphan AS (SELECT * FROM used WHERE key IS NOT NULL AND (dimension, key) NOT IN (SELECT (dimension, id) FROM known)),
    pairs AS (
        SELECT o.dimension, o.key, k.id, levenshtein({_PLAIN_KEY.format('o.key')}, {_PLAIN_KEY.format('k.id')}) AS distance
        FROM orphan o JOIN known k ON o.dimension = k.dimension
    ),
    nearest AS (SELECT dimension, key, min(distance) AS distance FROM pairs GROUP BY ALL HAVING min(distance) <= 1)
    SELECT o.dimension, o.key, any_value(row_count) AS row_count, count(id) AS candidates,
           CASE WHEN count(id) = 1 THEN min(id) END AS proposed_key
    FROM orphan o LEFT JOIN (SELECT * FROM pairs SEMI JOIN nearest USING (dimension, key, distance)) p
        ON p.dimension = o.dimension AND p.key = o.key
    GROUP BY o.dimension, o.key"""
)

# The state after every batch, spelled out for each store on each day that the batch touched.
RESTATED_DAYS_SQL = _with(
    """, touched AS (SELECT DISTINCT date_id, batch_id FROM dated),
    states AS (
        SELECT t.batch_id, t.date_id, d.store_id,
               sum(order_amount) FILTER (d.batch_id < t.batch_id) AS old_revenue, sum(order_amount) AS new_revenue
        FROM touched t JOIN dated d ON d.date_id = t.date_id AND d.batch_id <= t.batch_id GROUP BY ALL
    )
    SELECT batch_id, date_id, store_id, CAST(old_revenue AS BIGINT) AS old_revenue, CAST(new_revenue AS BIGINT) AS new_revenue
    FROM states WHERE old_revenue IS DISTINCT FROM new_revenue
        AND batch_id > (SELECT min(batch_id) FROM touched f WHERE f.date_id = states.date_id)"""
)

# Versions are told apart by their whole contents here.
ORDER_AMENDMENTS_SQL = """
    WITH versions AS (SELECT DISTINCT order_id, batch_id, store_id, order_timestamp, items FROM order_feed),
    clear AS (SELECT order_id, batch_id, list(items)[1] AS items FROM versions GROUP BY ALL HAVING count(*) = 1),
    ends AS (SELECT order_id, min(batch_id) AS old_batch, max(batch_id) AS new_batch FROM order_feed GROUP BY order_id),
    amended AS (
        SELECT e.*, o.items AS old_items, n.items AS new_items FROM ends e
        JOIN clear o ON o.order_id = e.order_id AND o.batch_id = e.old_batch
        JOIN clear n ON n.order_id = e.order_id AND n.batch_id = e.new_batch
    ),
    sold AS (
        SELECT order_id, unnest(old_items) AS it, true AS is_old FROM amended
        UNION ALL SELECT order_id, unnest(new_items), false FROM amended
    )
    SELECT order_id, it.product_id AS product_id,
           CAST(coalesce(sum(it.quantity) FILTER (is_old), 0) AS BIGINT) AS old_units,
           CAST(coalesce(sum(it.quantity) FILTER (NOT is_old), 0) AS BIGINT) AS new_units,
           CAST(coalesce(sum(it.quantity * it.unit_price) FILTER (is_old), 0) AS BIGINT) AS old_amount,
           CAST(coalesce(sum(it.quantity * it.unit_price) FILTER (NOT is_old), 0) AS BIGINT) AS new_amount
    FROM sold WHERE it.quantity > 0 AND it.unit_price > 0
    GROUP BY order_id, it.product_id HAVING old_units <> new_units OR old_amount <> new_amount"""

EXPECTED_SQL["order_amendments"] = ORDER_AMENDMENTS_SQL
EXPECTED_SQL["orphan_key_repair"] = ORPHAN_KEY_REPAIR_SQL
EXPECTED_SQL["restated_days"] = RESTATED_DAYS_SQL
EXPECTED_SQL["verified_refresh"] = VERIFIED_REFRESH_SQL
EXPECTED_SQL["like_for_like_sales"] = LIKE_FOR_LIKE_SALES_SQL
EXPECTED_SQL["suspected_stockouts"] = SUSPECTED_STOCKOUTS_SQL
