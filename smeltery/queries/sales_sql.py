"""DuckDB SQL equivalents of the queries in `sales`."""

from smeltery.queries.cleaning_sql import SILVER_ORDERS, parse_date_sql
from smeltery.queries.history_sql import effective_at_sql
from smeltery.queries.star_sql import FACT_DATE, calendar_days_sql

_IS_NOT_REFUNDED = "status IS DISTINCT FROM 'refunded'"
_DATED_FACTS = f"(SELECT *, {FACT_DATE} AS day FROM prior_fact_orders WHERE {FACT_DATE} IS NOT NULL)"
_CURRENT_CUSTOMERS = """(
    FROM prior_dim_customer WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_from DESC) = 1)"""

WEEKLY_CATEGORY_REVENUE = f"""
WITH weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start, category, count(*) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(total_amount) FILTER ({_IS_NOT_REFUNDED}), 0) AS revenue,
           coalesce(sum(total_amount) FILTER (status = 'refunded'), 0) AS refunded_amount
    FROM {_DATED_FACTS} LEFT JOIN prior_dim_product USING (product_id)
    GROUP BY ALL
)
SELECT w.*, p.revenue AS previous_revenue
FROM weeks w
LEFT JOIN weeks p ON p.week_start = w.week_start - 7 AND p.category IS NOT DISTINCT FROM w.category
"""

WEEKDAY_SALES_PROFILE = f"""
SELECT year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter,
       dayofweek(full_date)::INTEGER + 1 AS day_of_week, count(DISTINCT full_date) AS days,
       count(DISTINCT day) AS days_with_orders, count(day) AS orders,
       coalesce(sum(total_amount) FILTER ({_IS_NOT_REFUNDED}), 0) AS revenue
FROM ({calendar_days_sql(f"SELECT day AS order_date FROM {_DATED_FACTS}")})
LEFT JOIN {_DATED_FACTS} ON full_date = day
GROUP BY ALL
"""

REVENUE_BY_COUNTRY_AND_TIER = f"""
SELECT (3 - grouping(country) - grouping(tier) - grouping(category))::INTEGER AS depth,
       country, tier, category, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(total_amount), 0) AS revenue
FROM prior_fact_orders
LEFT JOIN {_CURRENT_CUSTOMERS} USING (customer_id)
LEFT JOIN prior_dim_product USING (product_id)
WHERE {_IS_NOT_REFUNDED}
GROUP BY ROLLUP (country, tier, category)
HAVING count(*) > 0
"""

SUPPLIER_MARGINS = f"""
SELECT supplier_id, year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter,
       count(*) AS orders, count(*) FILTER (NOT priced) AS unpriced_orders,
       coalesce(sum(total_amount) FILTER (priced), 0) AS revenue,
       coalesce(sum(quantity * unit_cost) FILTER (priced), 0) AS cost,
       (revenue - cost) / nullif(revenue, 0) AS margin_rate
FROM (SELECT *, total_amount + quantity + unit_cost IS NOT NULL AS priced
      FROM {_DATED_FACTS} JOIN prior_dim_product USING (product_id))
WHERE {_IS_NOT_REFUNDED}
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_MONTH = f"""
SELECT month_key, category,
       row_number() OVER (PARTITION BY month_key, category
                          ORDER BY units DESC, orders DESC, product_id)::INTEGER AS place,
       product_id, name, orders, units, revenue
FROM (SELECT date_sk // 100 AS month_key, category, product_id, name, count(*) AS orders,
             coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_amount), 0) AS revenue
      FROM prior_fact_orders JOIN prior_dim_product USING (product_id)
      WHERE {_IS_NOT_REFUNDED}
      GROUP BY ALL)
QUALIFY place <= 5
"""

CUSTOMER_ORDER_SUMMARY = f"""
SELECT customer_id, country, tier, count(order_id) AS orders,
       count(DISTINCT product_id) AS products, min(date_sk) AS first_date_sk,
       max(date_sk) AS last_date_sk, count(*) FILTER (status = 'refunded') AS refunded_orders,
       coalesce(sum(total_amount) FILTER ({_IS_NOT_REFUNDED}), 0) AS spend
FROM {_CURRENT_CUSTOMERS} LEFT JOIN prior_fact_orders USING (customer_id)
GROUP BY ALL
"""

SIGNUP_COHORT_ACTIVITY = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', {parse_date_sql("signup_date")})::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {_CURRENT_CUSTOMERS}
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
       active_customers / cohort_size AS active_share
FROM members JOIN {_DATED_FACTS} USING (customer_id)
WHERE day >= cohort_month
GROUP BY 1, 2, 3
"""

MONTHLY_TIER_MIGRATION = f"""
WITH moments AS (
    SELECT customer_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS moment
    FROM (SELECT DISTINCT customer_id FROM prior_dim_customer)
), standings AS (
    SELECT m.customer_id, moment,
           coalesce(arg_max(coalesce(tier, 'unknown'), effective_from), 'absent') AS standing
    FROM moments m
    LEFT JOIN prior_dim_customer v ON m.customer_id = v.customer_id AND {effective_at_sql("moment")}
    GROUP BY ALL
)
SELECT a.moment::DATE AS month_start, a.standing AS from_tier, b.standing AS to_tier,
       count(*) AS customers
FROM standings a
JOIN standings b ON a.customer_id = b.customer_id AND b.moment = a.moment + INTERVAL 1 MONTH
WHERE NOT (a.standing = 'absent' AND b.standing = 'absent')
GROUP BY ALL
"""

DISCOUNT_CODE_USAGE = f"""
SELECT nullif(upper(trim(discount_code, ' ')), '') AS code, count(*) AS orders,
       count(DISTINCT customer_id) AS buyers,
       count(*) FILTER (status = 'refunded') AS refunded_orders,
       coalesce(sum(total_amount), 0) AS amount, min(order_date) AS first_used,
       max(order_date) AS last_used
FROM ({SILVER_ORDERS})
GROUP BY code
"""
