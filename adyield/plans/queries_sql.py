"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete statement over the raw tables registered as
views under their own names.  The shared cleaning, margin and fact steps are
common table expressions in :data:`BASE_CTES`; each query adds its final
SELECT.  The test suite runs these beside the Spark queries and compares the
rows.  Queries whose result is a fitted model, a sketch or a streamed table
have no entry here; they are tested against brute-force computations.
"""

from __future__ import annotations

#: Leading/trailing white space of any kind, in RE2 syntax.
_EDGE = r"'^[\s\pZ]+|[\s\pZ]+$'"


def _norm(expr: str) -> str:
    return f"regexp_replace(lower({expr}), {_EDGE}, '', 'g')"


BASE_CTES = f"""
cs AS (
  SELECT session_id, coalesce(user_id, 'Unknown') AS user_id, session_ts,
         {_norm("coalesce(device, 'Unknown')")} AS device, {_norm("channel")} AS channel,
         campaign_id, landing_page, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at) AS rn
        FROM web_sessions) WHERE rn = 1),
co AS (
  SELECT order_id, session_id, coalesce(user_id, 'Unknown') AS user_id, order_ts, gross_amount,
         discount_amount, net_amount,
         CAST(CASE WHEN net_amount > gross_amount THEN 1 ELSE 0 END AS INTEGER) AS net_gt_gross_flag
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn
        FROM shop_orders) WHERE rn = 1),
ca AS (
  SELECT date, campaign_id, {_norm("channel")} AS channel, spend, impressions, clicks, promo_flag
  FROM (SELECT DISTINCT date, campaign_id, channel, spend, impressions, clicks, promo_flag
        FROM ad_spend_daily)),
el AS (
  SELECT l.order_id, l.product_id, l.quantity, l.unit_price, p.cost, p.category,
         l.quantity * p.cost AS product_cost, l.quantity * l.unit_price AS product_revenue
  FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id),
oc AS (SELECT order_id, coalesce(sum(product_cost), 0) AS total_product_cost FROM el GROUP BY order_id),
om0 AS (
  SELECT co.*, oc.total_product_cost, co.gross_amount - oc.total_product_cost AS true_margin
  FROM co LEFT JOIN oc ON oc.order_id = co.order_id),
fence AS (
  SELECT quantile_cont(true_margin, 0.75)
         + 3 * (quantile_cont(true_margin, 0.75) - quantile_cont(true_margin, 0.25)) AS f
  FROM om0),
om AS (
  SELECT om0.*, CAST(CASE WHEN true_margin > (SELECT f FROM fence) THEN 1 ELSE 0 END AS INTEGER)
         AS margin_outlier_flag
  FROM om0),
att AS (
  SELECT s.session_id, s.user_id, s.session_ts, s.device, s.channel, s.campaign_id, o.order_id,
         coalesce(o.gross_amount, 0) AS gross_amount, coalesce(o.discount_amount, 0) AS discount_amount,
         coalesce(o.net_amount, 0) AS net_amount, coalesce(o.true_margin, 0) AS true_margin,
         CAST(CASE WHEN o.order_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS purchase_flag,
         CAST(s.session_ts AS DATE) AS session_date
  FROM cs s LEFT JOIN om0 o ON o.session_id = s.session_id),
fv AS (SELECT user_id, min(session_ts) AS first_ts FROM cs GROUP BY user_id),
fs AS (
  SELECT a.session_id, a.user_id, a.session_ts, a.device, a.channel, a.campaign_id, a.order_id,
         a.gross_amount, a.discount_amount, a.net_amount, a.true_margin, a.purchase_flag,
         u.signup_date, u.city_tier, u.segment, u.preferred_device,
         CAST(CASE WHEN a.session_ts = fv.first_ts THEN 1 ELSE 0 END AS INTEGER) AS is_new_user,
         a.session_date,
         CASE WHEN a.gross_amount > 0 THEN a.discount_amount / a.gross_amount ELSE 0 END
         AS discount_rate
  FROM att a JOIN fv ON fv.user_id = a.user_id LEFT JOIN shop_users u ON u.user_id = a.user_id),
csd AS (
  SELECT session_date, campaign_id, count(*) AS s, sum(purchase_flag) AS o,
         sum(gross_amount) AS r, sum(true_margin) AS m
  FROM att WHERE campaign_id IS NOT NULL GROUP BY session_date, campaign_id),
fcd0 AS (
  SELECT a.date, a.campaign_id, a.channel, a.spend, a.impressions, a.clicks, a.promo_flag,
         CAST(coalesce(c.s, 0) AS BIGINT) AS attributed_sessions,
         CAST(coalesce(c.o, 0) AS BIGINT) AS attributed_orders,
         CAST(coalesce(c.r, 0) AS DOUBLE) AS attributed_revenue,
         CAST(coalesce(c.m, 0) AS DOUBLE) AS attributed_margin
  FROM ca a LEFT JOIN csd c ON c.session_date = a.date AND c.campaign_id = a.campaign_id),
fcd AS (
  SELECT *,
         CASE WHEN spend > 0 THEN attributed_revenue / spend END AS roas,
         CASE WHEN clicks > 0 THEN spend / clicks END AS cpc,
         CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr,
         CASE WHEN attributed_sessions > 0 THEN attributed_orders / attributed_sessions END AS cvr,
         CASE WHEN attributed_orders > 0 THEN spend / attributed_orders END AS cac_proxy
  FROM fcd0),
daily AS (SELECT date, sum(attributed_revenue) AS total_daily_rev FROM fcd GROUP BY date),
promo AS (
  SELECT date, total_daily_rev,
         avg(total_daily_rev) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
         AS rolling_7d_avg
  FROM daily),
promo_flags AS (
  SELECT *, CAST(CASE WHEN total_daily_rev > 1.5 * rolling_7d_avg THEN 1 ELSE 0 END AS INTEGER)
         AS promo_flag FROM promo),
chd AS (
  SELECT date, channel, sum(spend) AS total_spend, CAST(sum(impressions) AS BIGINT) AS total_impressions,
         CAST(sum(clicks) AS BIGINT) AS total_clicks, CAST(sum(attributed_orders) AS BIGINT) AS attributed_orders,
         sum(attributed_revenue) AS attributed_revenue, sum(attributed_margin) AS attributed_margin,
         max(promo_flag) AS source_promo,
         CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
         CAST(floor(datediff('day', (SELECT min(date) FROM fcd), date) / 7) AS INTEGER) AS week_index
  FROM fcd GROUP BY date, channel),
cp AS (
  SELECT channel, sum(spend) AS total_spend, CAST(sum(attributed_orders) AS BIGINT) AS total_orders,
         sum(attributed_revenue) AS total_revenue, sum(attributed_margin) AS total_margin
  FROM fcd GROUP BY channel),
cprof AS (
  SELECT channel, total_spend, total_orders, total_revenue, total_margin,
         CASE WHEN total_spend <> 0 THEN total_revenue / total_spend END AS roas,
         CASE WHEN total_spend <> 0 THEN total_margin / total_spend END AS margin_roas,
         CASE WHEN total_orders <> 0 THEN total_spend / total_orders END AS cac_proxy,
         CASE WHEN sum(total_spend) OVER () <> 0 THEN 100 * total_spend / sum(total_spend) OVER () END
         AS spend_share_pct,
         CASE WHEN sum(total_margin) OVER () <> 0 THEN 100 * total_margin / sum(total_margin) OVER () END
         AS margin_share_pct
  FROM cp),
camp AS (
  SELECT campaign_id, arg_min(channel, (date, channel)) AS channel, sum(spend) AS total_spend,
         CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(attributed_sessions) AS BIGINT) AS total_sessions,
         CAST(sum(attributed_orders) AS BIGINT) AS total_orders,
         sum(attributed_revenue) AS total_revenue
  FROM fcd GROUP BY campaign_id),
funnel AS (
  SELECT campaign_id, channel, total_spend, total_clicks, total_sessions, total_orders, total_revenue,
         CASE WHEN total_spend <> 0 THEN total_revenue / total_spend END AS roas,
         CASE WHEN total_clicks <> 0 THEN total_spend / total_clicks END AS cpc,
         CASE WHEN total_sessions <> 0 THEN total_orders / total_sessions END AS cvr,
         CASE WHEN total_orders <> 0 THEN total_revenue / total_orders END AS aov
  FROM camp),
waste AS (
  SELECT * FROM funnel
  WHERE total_spend > (SELECT quantile_cont(total_spend, 0.75) FROM funnel) AND roas < 1),
wk AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, sum(spend) AS total_spend,
         CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(attributed_sessions) AS BIGINT) AS attributed_sessions,
         CAST(sum(attributed_orders) AS BIGINT) AS attributed_orders,
         sum(attributed_revenue) AS attributed_revenue, sum(attributed_margin) AS attributed_margin
  FROM fcd GROUP BY 1),
baseline AS (
  SELECT coalesce(sum(spend), 0) AS total_spend, coalesce(sum(attributed_revenue), 0) AS total_revenue,
         coalesce(sum(attributed_margin), 0) AS total_margin
  FROM fcd),
realloc AS (
  SELECT p.channel, coalesce(c.spend_share_pct, 0) AS current_share_pct, p.proposed_share_pct,
         coalesce(c.spend_share_pct, 0) / 100 * b.total_spend / 7 AS current_spend,
         p.proposed_share_pct / 100 * b.total_spend / 7 AS proposed_spend,
         0.5 * (coalesce(c.spend_share_pct, 0) / 100 * b.total_spend / 7) AS min_spend,
         3 * (coalesce(c.spend_share_pct, 0) / 100 * b.total_spend / 7) AS max_spend,
         c.roas, c.margin_roas, c.roas * (1 - p.roas_haircut) AS assumed_roas,
         p.proposed_share_pct / 100 * b.total_spend / 7 * (c.roas * (1 - p.roas_haircut)) AS proj_revenue
  FROM budget_plan p LEFT JOIN cprof c ON c.channel = p.channel CROSS JOIN baseline b)
"""


def with_base(final_select: str) -> str:
    """A complete statement: the shared CTEs followed by ``final_select``."""
    return "WITH " + BASE_CTES.strip() + "\n" + final_select


def named(sql: str, columns: str) -> str:
    """``sql`` with its output columns renamed, in order, to ``columns``."""
    return f"SELECT * FROM (\n{sql}\n) AS result({columns})"


CLEAN_SESSIONS_SQL = with_base("SELECT * FROM cs")
CLEAN_ORDERS_SQL = with_base("SELECT * FROM co")
CLEAN_AD_SPEND_SQL = with_base("SELECT * FROM ca")
ORDER_MARGIN_SQL = with_base("SELECT * FROM om")
FACT_SESSIONS_SQL = with_base("SELECT * FROM fs")
FACT_CAMPAIGN_DAILY_SQL = with_base("SELECT * FROM fcd")
FACT_CHANNEL_DAILY_SQL = with_base("""
SELECT c.date, c.channel, c.total_spend, c.total_impressions, c.total_clicks, c.attributed_orders,
       c.attributed_revenue, c.attributed_margin, c.day_of_week, c.week_index, p.promo_flag,
       CASE WHEN c.total_spend > 0 THEN c.attributed_revenue / c.total_spend END AS roas
FROM chd c LEFT JOIN promo_flags p ON p.date = c.date""")
FACT_CHANNEL_DAILY_SOURCE_PROMO_SQL = with_base("""
SELECT date, channel, total_spend, total_impressions, total_clicks, attributed_orders,
       attributed_revenue, attributed_margin, day_of_week, week_index,
       CAST(source_promo AS INTEGER) AS promo_flag,
       CASE WHEN total_spend > 0 THEN attributed_revenue / total_spend END AS roas
FROM chd""")
PROMO_DAYS_SQL = with_base("SELECT * FROM promo_flags")
DAILY_ORDER_REVENUE_SQL = with_base("""
SELECT CAST(order_ts AS DATE) AS order_date, sum(gross_amount) AS daily_revenue, count(*) AS orders
FROM co GROUP BY 1""")
CHANNEL_PERFORMANCE_SQL = with_base("""
SELECT channel, total_spend, total_revenue, total_orders,
       CASE WHEN total_spend <> 0 THEN total_revenue / total_spend END AS roas FROM cp""")
CHANNEL_PROFITABILITY_SQL = with_base("SELECT * FROM cprof")
TRUE_CAC_SQL = with_base("""
SELECT c.channel, c.total_spend, n.new_users,
       CASE WHEN n.new_users <> 0 THEN c.total_spend / n.new_users END AS true_cac
FROM cprof c LEFT JOIN (
  SELECT channel, count(DISTINCT user_id) AS new_users FROM fs
  WHERE is_new_user = 1 AND channel IS NOT NULL GROUP BY channel) n ON n.channel = c.channel""")
BLENDED_VS_ATTRIBUTED_SQL = with_base("""
SELECT g, a, s,
       CASE WHEN s <> 0 THEN g / s END AS blended_roas,
       CASE WHEN s <> 0 THEN a / s END AS attributed_roas,
       g - a AS unattributed_gap
FROM (SELECT (SELECT coalesce(sum(gross_amount), 0) FROM co) AS g,
             (SELECT coalesce(sum(attributed_revenue), 0) FROM fcd) AS a,
             (SELECT coalesce(sum(spend), 0) FROM ca) AS s)""")
CHANNEL_CONVERSION_SQL = with_base("""
SELECT channel, count(DISTINCT session_id) AS sessions, CAST(sum(purchase_flag) AS BIGINT) AS orders,
       sum(purchase_flag) / count(DISTINCT session_id) AS conversion_rate
FROM fs WHERE channel IS NOT NULL GROUP BY channel""")
DEVICE_CHANNEL_SQL = with_base("""
SELECT device, channel, count(DISTINCT session_id) AS sessions, CAST(sum(purchase_flag) AS BIGINT) AS orders,
       sum(gross_amount) AS revenue, sum(purchase_flag) / count(DISTINCT session_id) AS conversion_rate
FROM fs WHERE channel IS NOT NULL GROUP BY device, channel""")
EXECUTIVE_KPIS_SQL = with_base("""
SELECT s, ses, o, r, m,
       CASE WHEN s <> 0 THEN r / s END, CASE WHEN s <> 0 THEN m / s END,
       CASE WHEN ses <> 0 THEN o / ses END, CASE WHEN o <> 0 THEN s / o END
FROM (SELECT coalesce(sum(spend), 0) AS s, CAST(coalesce(sum(attributed_sessions), 0) AS BIGINT) AS ses,
             CAST(coalesce(sum(attributed_orders), 0) AS BIGINT) AS o,
             coalesce(sum(attributed_revenue), 0) AS r, coalesce(sum(attributed_margin), 0) AS m FROM fcd)""")
CAMPAIGN_SUMMARY_SQL = with_base("""
SELECT campaign_id, channel, total_spend, total_revenue, total_orders, roas FROM funnel""")
CAMPAIGN_FUNNEL_SQL = with_base("SELECT * FROM funnel")
WASTEFUL_CAMPAIGNS_SQL = with_base("SELECT * FROM waste")
WASTED_SPEND_SHARE_SQL = with_base("""
SELECT w, t, CASE WHEN t <> 0 THEN w / t END
FROM (SELECT (SELECT coalesce(sum(total_spend), 0) FROM waste) AS w,
             (SELECT coalesce(sum(total_spend), 0) FROM funnel) AS t)""")
SPEND_INEFFICIENCY_SQL = with_base("""
SELECT campaign_id, channel,
       round_even(100 * total_spend / (SELECT sum(total_spend) FROM funnel), 2) AS spend_share_pct,
       CASE WHEN (SELECT sum(total_revenue) FROM funnel) <> 0 THEN
         round_even(100 * total_revenue / (SELECT sum(total_revenue) FROM funnel), 2) END AS revenue_share_pct,
       roas, CASE WHEN total_orders <> 0 THEN total_spend / total_orders END AS cac_proxy, cvr, cpc
FROM waste""")
TOP_CAMPAIGNS_BY_SPEND_SQL = with_base("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, campaign_id) AS INTEGER) AS rank,
       campaign_id, channel, total_spend, total_revenue, total_orders, roas FROM funnel) WHERE rank <= 10""")
TOP_CAMPAIGNS_BY_REVENUE_SQL = with_base("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, campaign_id) AS INTEGER) AS rank,
       campaign_id, channel, total_spend, total_revenue, total_orders, roas FROM funnel) WHERE rank <= 5""")
WORST_CAMPAIGNS_BY_ROAS_SQL = with_base("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY roas ASC NULLS LAST, campaign_id) AS INTEGER) AS rank,
       * FROM funnel) WHERE rank <= 10""")
BEST_CAMPAIGN_DAY_SQL = with_base("""
SELECT date, campaign_id, channel, spend, attributed_orders, attributed_revenue, roas
FROM fcd WHERE roas IS NOT NULL ORDER BY roas DESC, date, campaign_id LIMIT 1""")
TOP_MARGIN_ORDERS_SQL = with_base("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY net_amount - total_product_cost DESC, order_id) AS INTEGER) AS rank,
         order_id, gross_amount, net_amount, total_product_cost,
         net_amount - total_product_cost AS contribution_margin, net_gt_gross_flag
  FROM om0 WHERE total_product_cost IS NOT NULL) WHERE rank <= 5""")
TOP_ORDER_LINES_SQL = with_base("""
SELECT order_id, product_id, quantity, unit_price, cost, category, product_cost, product_revenue
FROM el WHERE order_id = (SELECT order_id FROM om0 WHERE total_product_cost IS NOT NULL
                          ORDER BY net_amount - total_product_cost DESC, order_id LIMIT 1)""")
CATEGORY_MARGIN_SQL = with_base("""
SELECT category, sum(product_revenue) AS total_revenue, coalesce(sum(product_cost), 0) AS total_cost,
       sum(product_revenue) - coalesce(sum(product_cost), 0) AS margin,
       CASE WHEN sum(product_revenue) <> 0 THEN
         (sum(product_revenue) - coalesce(sum(product_cost), 0)) / sum(product_revenue) END AS margin_fraction
FROM el WHERE category IS NOT NULL GROUP BY category""")
CATEGORY_PERFORMANCE_SQL = with_base("""
SELECT category, total_revenue, total_cost, margin,
       CASE WHEN total_revenue <> 0 THEN round_even(100 * margin / total_revenue, 1) END AS margin_pct,
       CASE WHEN sum(total_revenue) OVER () <> 0 THEN
         round_even(100 * total_revenue / sum(total_revenue) OVER (), 1) END AS revenue_share_pct,
       order_count
FROM (SELECT category, sum(product_revenue) AS total_revenue, coalesce(sum(product_cost), 0) AS total_cost,
             sum(product_revenue) - coalesce(sum(product_cost), 0) AS margin,
             count(DISTINCT order_id) AS order_count
      FROM el WHERE category IS NOT NULL GROUP BY category)""")
NEW_VS_RETURNING_SQL = with_base("""
SELECT t.user_type, coalesce(x.sessions, 0), coalesce(x.orders, 0),
       CASE WHEN coalesce(x.sessions, 0) > 0 THEN round_even(100.0 * x.orders / x.sessions, 2) END,
       round_even(coalesce(x.revenue, 0), 0),
       round_even(coalesce(x.revenue, 0) / greatest(coalesce(x.orders, 0), 1), 0)
FROM (VALUES ('New Users'), ('Returning Users')) t(user_type) LEFT JOIN (
  SELECT CASE WHEN is_new_user = 1 THEN 'New Users' ELSE 'Returning Users' END AS user_type,
         count(*) AS sessions, sum(purchase_flag) AS orders, sum(gross_amount) AS revenue
  FROM fs GROUP BY 1) x ON x.user_type = t.user_type""")


def _buyer_sql(key: str) -> str:
    return with_base(f"""
SELECT {key}, orders, total_revenue, total_margin, aov,
       CASE WHEN sum(total_revenue) OVER () <> 0 THEN
         round_even(100 * total_revenue / sum(total_revenue) OVER (), 1) END,
       CASE WHEN total_revenue <> 0 THEN round_even(100 * total_margin / total_revenue, 1) END
FROM (SELECT u.{key}, count(*) AS orders, sum(o.gross_amount) AS total_revenue,
             coalesce(sum(o.true_margin), 0) AS total_margin, avg(o.gross_amount) AS aov
      FROM om0 o JOIN shop_users u ON u.user_id = o.user_id
      WHERE u.{key} IS NOT NULL GROUP BY u.{key})""")


CITY_TIER_PERFORMANCE_SQL = _buyer_sql("city_tier")
SEGMENT_PERFORMANCE_SQL = _buyer_sql("segment")
WEEKLY_KPIS_SQL = with_base("""
SELECT week_start, total_spend, attributed_sessions, attributed_orders, attributed_revenue,
       CASE WHEN attributed_sessions <> 0 THEN attributed_orders / attributed_sessions END,
       CASE WHEN attributed_sessions <> 0 THEN attributed_revenue / attributed_sessions END,
       CASE WHEN total_spend <> 0 THEN attributed_revenue / total_spend END
FROM wk""")
WEEKLY_KPIS_EXTENDED_SQL = with_base("""
SELECT *,
  CASE WHEN total_spend <> 0 THEN attributed_revenue / total_spend END,
  CASE WHEN total_spend <> 0 THEN attributed_margin / total_spend END,
  CASE WHEN attributed_sessions <> 0 THEN round_even(100 * attributed_orders / attributed_sessions, 2) END,
  CASE WHEN total_impressions <> 0 THEN round_even(100 * total_clicks / total_impressions, 3) END,
  CASE WHEN total_clicks <> 0 THEN round_even(total_spend / total_clicks, 2) END,
  CASE WHEN attributed_orders <> 0 THEN round_even(attributed_revenue / attributed_orders, 0) END,
  CASE WHEN attributed_sessions <> 0 THEN round_even(attributed_revenue / attributed_sessions, 2) END
FROM wk""")
WEEKLY_MARGIN_ROAS_SQL = with_base("""
SELECT week_start, total_spend, attributed_revenue, attributed_margin,
       CASE WHEN total_spend <> 0 THEN attributed_margin / total_spend END FROM wk""")
WEEKLY_ANOMALIES_SQL = with_base("""
SELECT week_start, attributed_revenue, p,
       CASE WHEN p <> 0 THEN 100 * (attributed_revenue - p) / p END
FROM (SELECT week_start, attributed_revenue,
             avg(attributed_revenue) OVER (ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS p
      FROM wk)""")
AMOUNT_IDENTITY_SQL = with_base("""
SELECT count(*), coalesce(sum(abs(gross_amount - discount_amount - net_amount)), 0),
       count(*) FILTER (WHERE abs(gross_amount - discount_amount - net_amount) > 0.005)
FROM co WHERE discount_amount IS NOT NULL""")
LINE_REVENUE_CHECK_SQL = with_base("""
SELECT count(*), coalesce(sum(abs(co.gross_amount - r.rev)), 0),
       count(*) FILTER (WHERE abs(co.gross_amount - r.rev) > 0.005)
FROM co JOIN (SELECT order_id, sum(quantity * unit_price) AS rev FROM order_lines GROUP BY order_id) r
  ON r.order_id = co.order_id""")
MAX_ORDERS_PER_SESSION_SQL = with_base("""
SELECT CAST(coalesce(max(n), 0) AS BIGINT), count(*) FILTER (WHERE n >= 2)
FROM (SELECT session_id, count(*) AS n FROM co WHERE session_id IS NOT NULL GROUP BY session_id)""")
MARGIN_CONSERVATION_SQL = with_base("""
SELECT s, o, o - s FROM (SELECT (SELECT coalesce(sum(true_margin), 0) FROM fs) AS s,
                                (SELECT coalesce(sum(true_margin), 0) FROM om0) AS o)""")
MISSING_COST_LINES_SQL = """
SELECT count(*), count(*) FILTER (WHERE p.cost IS NULL), count(*) FILTER (WHERE p.product_id IS NULL)
FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id"""
DISTINCT_CHANNELS_SQL = """
SELECT 'web_sessions' AS source, channel, count(*) AS rows FROM web_sessions GROUP BY channel
UNION ALL
SELECT 'campaigns', channel, count(*) FROM campaigns GROUP BY channel"""
MONTHLY_BASELINE_SQL = with_base("""
SELECT total_spend, total_revenue, total_margin, total_spend / 7, total_revenue / 7, total_margin / 7
FROM baseline""")
BUDGET_REALLOCATION_SQL = with_base("SELECT * FROM realloc")
BUDGET_SCENARIOS_SQL = with_base("""
SELECT f.scenario, f.factor,
       CASE WHEN f.scenario = 'baseline' THEN b.total_revenue / 7 ELSE f.factor * p.rev END AS revenue,
       CASE WHEN f.scenario <> 'baseline' AND b.total_revenue <> 0 THEN
         100 * (f.factor * p.rev - b.total_revenue / 7) / (b.total_revenue / 7) END,
       CASE WHEN f.scenario = 'baseline' THEN b.total_margin / 7 ELSE f.factor * p.mar END AS margin,
       CASE WHEN f.scenario <> 'baseline' AND b.total_margin <> 0 THEN
         100 * (f.factor * p.mar - b.total_margin / 7) / (b.total_margin / 7) END
FROM (VALUES ('baseline', 1.0::DOUBLE), ('base', 1.0::DOUBLE), ('best', 1.2::DOUBLE), ('worst', 0.8::DOUBLE)) f(scenario, factor)
CROSS JOIN baseline b
CROSS JOIN (SELECT coalesce(sum(proj_revenue), 0) AS rev,
                   coalesce(sum(proposed_spend * margin_roas * 0.75), 0) AS mar FROM realloc) p""")
BUDGET_CONSTRAINTS_SQL = with_base("""
SELECT r.channel, r.proposed_share_pct, p.min_share_pct, p.max_share_pct, r.proposed_spend,
       r.min_spend, r.max_spend,
       CAST(CASE WHEN r.proposed_spend < r.min_spend THEN 1 ELSE 0 END AS INTEGER) AS a,
       CAST(CASE WHEN r.proposed_spend > r.max_spend THEN 1 ELSE 0 END AS INTEGER) AS b,
       CAST(CASE WHEN p.min_share_pct IS NOT NULL AND r.proposed_share_pct < p.min_share_pct THEN 1 ELSE 0 END AS INTEGER) AS c,
       CAST(CASE WHEN p.max_share_pct IS NOT NULL AND r.proposed_share_pct > p.max_share_pct THEN 1 ELSE 0 END AS INTEGER) AS d,
       CAST(CASE WHEN r.proposed_spend < r.min_spend OR r.proposed_spend > r.max_spend
                   OR (p.min_share_pct IS NOT NULL AND r.proposed_share_pct < p.min_share_pct)
                   OR (p.max_share_pct IS NOT NULL AND r.proposed_share_pct > p.max_share_pct)
                 THEN 1 ELSE 0 END AS INTEGER),
       (SELECT sum(proposed_share_pct) FROM budget_plan)
FROM realloc r JOIN budget_plan p ON p.channel = r.channel""")
BUDGET_SENSITIVITY_SQL = with_base("""
SELECT r.channel, s.driver, s.shock_pct,
       CASE WHEN s.driver = 'cvr' THEN r.proj_revenue * s.shock_pct / 100
            ELSE r.proj_revenue * (1 / (1 + s.shock_pct / 100) - 1) END AS revenue_change,
       (SELECT coalesce(sum(proj_revenue), 0) FROM realloc)
       + CASE WHEN s.driver = 'cvr' THEN r.proj_revenue * s.shock_pct / 100
              ELSE r.proj_revenue * (1 / (1 + s.shock_pct / 100) - 1) END
FROM realloc r CROSS JOIN (VALUES ('cvr', -10.0::DOUBLE), ('cvr', 10.0::DOUBLE), ('cpc', -10.0::DOUBLE), ('cpc', 10.0::DOUBLE)) s(driver, shock_pct)""")
REGRESSION_TIME_SPLIT_SQL = with_base("""
SELECT date, CASE WHEN row_number() OVER (ORDER BY date) <= floor(0.8 * count(*) OVER ()) THEN 'train'
                  ELSE 'test' END AS split
FROM (SELECT DISTINCT date FROM ca)""")

#: The five channels of the test tables, in name order (the pivot's columns).
_CHANNELS = ("email", "organic", "paid_social", "referral", "search")
_PIVOT = "SELECT date, " + ", ".join(
    f"coalesce(sum(CASE WHEN channel = '{c}' THEN spend END), 0) AS spend_{c}" for c in _CHANNELS
) + " FROM fcd GROUP BY date"
SPEND_PIVOT_SQL = with_base(_PIVOT)
REGRESSION_FEATURES_SQL = with_base(f"""
SELECT p.*, CAST(isodow(p.date) - 1 AS INTEGER) AS day_of_week,
       CAST(datediff('day', (SELECT min(date) FROM fcd), p.date) AS INTEGER) AS trend,
       f.promo_flag, coalesce(r.daily_revenue, 0) AS daily_revenue
FROM ({_PIVOT}) p
JOIN (SELECT date, CAST(max(promo_flag) AS INTEGER) AS promo_flag FROM fcd GROUP BY date) f ON f.date = p.date
LEFT JOIN (SELECT CAST(order_ts AS DATE) AS order_date, sum(gross_amount) AS daily_revenue
           FROM co GROUP BY 1) r ON r.order_date = p.date""")


def _dup(table: str, key: str | None, dedup: bool) -> str:
    removed = (f"count(*) - count(DISTINCT {key})" if key else
               "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))".format(t=table)
               if dedup else "NULL")
    return (f"SELECT '{table}' AS table_name, count(*) AS row_count, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows, "
            f"CAST({removed} AS BIGINT) AS removed_by_dedup FROM {table}")


DUPLICATE_COUNTS_SQL = "\nUNION ALL\n".join([
    _dup("shop_users", None, False), _dup("web_sessions", "session_id", True),
    _dup("shop_orders", "order_id", True), _dup("order_lines", None, False),
    _dup("products", None, False), _dup("campaigns", None, False),
    _dup("ad_spend_daily", None, True)])


def _flag_rows(name: str, source: str, col: str) -> str:
    return (f"SELECT '{name}', 0, count(*) FILTER (WHERE {col} = 0) FROM {source} UNION ALL "
            f"SELECT '{name}', 1, count(*) FILTER (WHERE {col} = 1) FROM {source}")


FLAG_VALUE_COUNTS_SQL = with_base("\nUNION ALL\n".join([
    _flag_rows("is_new_user", "fs", "is_new_user"), _flag_rows("purchase_flag", "fs", "purchase_flag"),
    _flag_rows("net_gt_gross_flag", "co", "net_gt_gross_flag"),
    _flag_rows("margin_outlier_flag", "om", "margin_outlier_flag"),
    _flag_rows("promo_flag", "promo_flags", "promo_flag")]))


_RAW_SESSION_COLS = ("session_id", "user_id", "session_ts", "device", "channel", "campaign_id",
                     "landing_page", "ingested_at")
_RAW_ORDER_COLS = ("order_id", "session_id", "user_id", "order_ts", "gross_amount", "discount_amount",
                   "net_amount", "ingested_at")
_CLEAN_ORDER_COLS = _RAW_ORDER_COLS[:-1] + ("net_gt_gross_flag",)


def _nulls(stage: str, table: str, source: str, cols) -> list[str]:
    return [f"SELECT '{stage}', '{table}', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {source}"
            for c in cols]


NULL_COUNTS_SQL = with_base("\nUNION ALL\n".join(
    _nulls("raw", "web_sessions", "web_sessions", _RAW_SESSION_COLS)
    + _nulls("raw", "shop_orders", "shop_orders", _RAW_ORDER_COLS)
    + _nulls("clean", "web_sessions", "cs", _RAW_SESSION_COLS)
    + _nulls("clean", "shop_orders", "co", _CLEAN_ORDER_COLS)))

DESCRIBE_MEASURES_SQL = with_base("""
SELECT measure, count(value), avg(value), CASE WHEN count(value) >= 2 THEN stddev_samp(value) END,
       min(value), quantile_cont(value, 0.25), quantile_cont(value, 0.5), quantile_cont(value, 0.75),
       max(value)
FROM (SELECT 'order_true_margin' AS measure, true_margin AS value FROM om0
      UNION ALL SELECT 'order_contribution_margin', net_amount - total_product_cost FROM om0
      UNION ALL SELECT 'session_true_margin', true_margin FROM fs
      UNION ALL SELECT 'roas', roas FROM fcd
      UNION ALL SELECT 'cpc', cpc FROM fcd
      UNION ALL SELECT 'ctr', ctr FROM fcd
      UNION ALL SELECT 'cvr', cvr FROM fcd
      UNION ALL SELECT 'cac_proxy', cac_proxy FROM fcd)
GROUP BY measure""")


# Output column names, as the Spark queries name them.
BLENDED_VS_ATTRIBUTED_SQL = named(BLENDED_VS_ATTRIBUTED_SQL, "total_gross_revenue, total_attributed_revenue, total_spend, blended_roas, attributed_roas, unattributed_gap")
EXECUTIVE_KPIS_SQL = named(EXECUTIVE_KPIS_SQL, "total_spend, total_sessions, total_orders, total_revenue, total_margin, roas, margin_roas, cvr, cac_proxy")
WASTED_SPEND_SHARE_SQL = named(WASTED_SPEND_SHARE_SQL, "wasted_spend, total_spend, wasted_share")
NEW_VS_RETURNING_SQL = named(NEW_VS_RETURNING_SQL, "user_type, sessions, orders, cvr_pct, total_revenue, aov")
CITY_TIER_PERFORMANCE_SQL = named(CITY_TIER_PERFORMANCE_SQL, "city_tier, orders, total_revenue, total_margin, aov, revenue_share_pct, margin_pct")
SEGMENT_PERFORMANCE_SQL = named(SEGMENT_PERFORMANCE_SQL, "segment, orders, total_revenue, total_margin, aov, revenue_share_pct, margin_pct")
WEEKLY_KPIS_SQL = named(WEEKLY_KPIS_SQL, "week_start, spend, sessions, orders, revenue, conversion_rate, revenue_per_session, roas")
WEEKLY_KPIS_EXTENDED_SQL = named(WEEKLY_KPIS_EXTENDED_SQL, "week_start, total_spend, total_impressions, total_clicks, attributed_sessions, attributed_orders, attributed_revenue, attributed_margin, roas, margin_roas, conversion_rate_pct, ctr_pct, cpc, aov, revenue_per_session")
WEEKLY_MARGIN_ROAS_SQL = named(WEEKLY_MARGIN_ROAS_SQL, "week_start, total_spend, total_revenue, total_margin, margin_roas")
WEEKLY_ANOMALIES_SQL = named(WEEKLY_ANOMALIES_SQL, "week_start, total_revenue, prior_4wk_avg, uplift_pct")
AMOUNT_IDENTITY_SQL = named(AMOUNT_IDENTITY_SQL, "orders_checked, abs_diff_sum, mismatched_orders")
LINE_REVENUE_CHECK_SQL = named(LINE_REVENUE_CHECK_SQL, "orders_checked, abs_diff_sum, mismatched_orders")
MAX_ORDERS_PER_SESSION_SQL = named(MAX_ORDERS_PER_SESSION_SQL, "max_orders, sessions_with_multiple_orders")
MARGIN_CONSERVATION_SQL = named(MARGIN_CONSERVATION_SQL, "session_margin_total, order_margin_total, difference")
MISSING_COST_LINES_SQL = named(MISSING_COST_LINES_SQL, "total_lines, missing_cost_lines, unknown_product_lines")
MONTHLY_BASELINE_SQL = named(MONTHLY_BASELINE_SQL, "total_spend, total_revenue, total_margin, monthly_spend, monthly_revenue, monthly_margin")
BUDGET_SCENARIOS_SQL = named(BUDGET_SCENARIOS_SQL, "scenario, factor, revenue, revenue_change_pct, margin, margin_change_pct")
BUDGET_CONSTRAINTS_SQL = named(BUDGET_CONSTRAINTS_SQL, "channel, proposed_share_pct, min_share_pct, max_share_pct, proposed_spend, min_spend, max_spend, below_min_spend, above_max_spend, below_min_share, above_max_share, any_breach, plan_share_total")
BUDGET_SENSITIVITY_SQL = named(BUDGET_SENSITIVITY_SQL, "channel, driver, shock_pct, revenue_change, total_revenue")
FLAG_VALUE_COUNTS_SQL = named(FLAG_VALUE_COUNTS_SQL, "flag_name, flag_value, row_count")
NULL_COUNTS_SQL = named(NULL_COUNTS_SQL, "stage, table_name, column_name, null_count")
DESCRIBE_MEASURES_SQL = named(DESCRIBE_MEASURES_SQL, "measure, count, mean, std, min, p25, p50, p75, max")


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}
