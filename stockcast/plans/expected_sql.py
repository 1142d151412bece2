"""The jobs' results stated as plain SQL for DuckDB.

Each constant is one complete query over the raw tables registered as views
under their own names (``measures_train``, ``stock_movements`` and so on).
The tests run these queries in DuckDB on small inputs and compare them with
the Spark jobs, an independent statement of what each job returns.  The
shared common table expressions below build the cleaned panel and its
metrics once, in SQL, the way the jobs build them with DataFrames.
"""

from __future__ import annotations

from stockcast.sources.schemas import TEST_MONTHS, TRAIN_MONTHS

# Unicode White_Space in RE2 syntax, as stripped by text cleaning.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def clean(expr: str) -> str:
    """SQL of text cleaning: strip Unicode white space, lower-case, empty to null."""
    return f"nullif(lower(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')), '')"


def rnd(expr: str, digits: int = 0) -> str:
    """SQL of half-to-even rounding to ``digits`` decimals, without a negative zero."""
    if digits == 0:
        return f"(round_even(({expr}), 0) + 0.0)"
    scale = 10 ** digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def _cells(table: str, months: list[str]) -> str:
    labels = ", ".join(f"'{m[1:]}'" for m in months)
    values = ", ".join(months)
    return (f"SELECT ProductID AS productid, Product_name AS product_name, Type AS type, "
            f"unnest([{labels}]) AS year_month, unnest([{values}]) AS value FROM {table}")


LONG_MEASURES = f"({_cells('measures_train', TRAIN_MONTHS)}) UNION ALL ({_cells('measures_test', TEST_MONTHS)})"

PANEL_CTES = f"""
cells AS (
    SELECT {clean('productid')} AS productid, {clean('product_name')} AS product_name,
           {clean('type')} AS type, year_month, CAST(value AS DOUBLE) AS value
    FROM ({LONG_MEASURES})
),
facts AS (
    SELECT productid, product_name, year_month,
           min(CASE WHEN type = 'inventory_level' THEN value END) AS inventory_level,
           min(CASE WHEN type = 'sales' THEN value END) AS sales_units
    FROM cells
    WHERE productid IS NOT NULL AND product_name IS NOT NULL AND value IS NOT NULL
      AND type IN ('sales', 'inventory_level')
    GROUP BY productid, product_name, year_month
),
params AS (
    SELECT DISTINCT {clean('ProductID')} AS productid, {clean('Product_name')} AS product_name_params,
           Storage_cost_PLN_per_unit_month AS storage_cost_pln_per_unit_month,
           Shelf_life_months AS shelf_life_months, Lead_time_months AS lead_time_months,
           Safety_stock_months AS safety_stock_months, Price_PLN_per_unit AS price_pln_per_unit
    FROM product_parameters
),
plan AS (
    SELECT DISTINCT {clean('ProductID')} AS productid, {clean('Product_name')} AS product_name_plan,
           Plan_2023_units AS plan_2023_units, Plan_2024_units AS plan_2024_units,
           Plan_2025_units AS plan_2025_units, Plan_2023_PLN AS plan_2023_pln, Plan_2024_PLN AS plan_2024_pln,
           Plan_2025_PLN AS plan_2025_pln, Price_PLN_per_unit AS price_pln_per_unit_plan
    FROM financial_plan
),
panel AS (
    SELECT f.productid, f.product_name, f.year_month, f.inventory_level, f.sales_units,
           p.product_name_params, p.storage_cost_pln_per_unit_month, p.shelf_life_months, p.lead_time_months,
           p.safety_stock_months, p.price_pln_per_unit,
           q.product_name_plan, q.plan_2023_units, q.plan_2024_units, q.plan_2025_units,
           q.plan_2023_pln, q.plan_2024_pln, q.plan_2025_pln, q.price_pln_per_unit_plan,
           CAST(strptime(f.year_month || '01', '%Y%m%d') AS DATE) AS date
    FROM facts f
    LEFT JOIN params p ON f.productid = p.productid
    LEFT JOIN plan q ON f.productid = q.productid
),
trimmed AS (
    SELECT * EXCLUDE (product_name_params, product_name_plan) FROM panel
),
single AS (
    SELECT * FROM trimmed
    WHERE productid NOT IN (SELECT productid FROM trimmed GROUP BY productid, date HAVING count(*) > 1)
),
m1 AS (
    SELECT *, substr(year_month, 1, 4) AS year, CAST(year_month AS INTEGER) AS year_month_numeric,
           {rnd('sales_units * price_pln_per_unit', 2)} AS monthly_revenue,
           {rnd('inventory_level * storage_cost_pln_per_unit_month', 2)} AS inventory_carrying_cost,
           CASE WHEN count(sales_units) OVER w12 = 12 THEN {rnd('sum(sales_units) OVER w12')} END AS annual_sales,
           CASE WHEN count(inventory_level) OVER w12 = 12
                THEN {rnd('sum(inventory_level) OVER w12 / 12')} END AS average_inventory
    FROM single
    WINDOW w12 AS (PARTITION BY productid ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
m2 AS (
    SELECT *, {rnd('annual_sales / 12')} AS average_monthly_demand,
           inventory_level - sales_units AS excess_inventory,
           annual_sales / nullif(average_inventory, 0) AS inventory_turnover
    FROM m1
),
m3 AS (
    SELECT *, average_monthly_demand * lead_time_months AS lead_time_demand FROM m2
),
metrics AS (
    SELECT productid, product_name, year_month, inventory_level, sales_units, storage_cost_pln_per_unit_month,
           shelf_life_months, lead_time_months, safety_stock_months, price_pln_per_unit, plan_2023_units,
           plan_2024_units, plan_2025_units, plan_2023_pln, plan_2024_pln, plan_2025_pln,
           price_pln_per_unit_plan, date, year, year_month_numeric, monthly_revenue, inventory_carrying_cost,
           annual_sales, average_inventory, average_monthly_demand, excess_inventory, inventory_turnover,
           lead_time_demand, {rnd('lead_time_demand / nullif(safety_stock_months, 0)')} AS reorder_point,
           excess_inventory * price_pln_per_unit AS expiration_risk
    FROM m3
)"""


def _growth(x: str, base: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {base} IS NULL OR {base} = 0 THEN 0.0 ELSE ({x} - {base}) / {base} END)"


FEATURE_CTES = PANEL_CTES + f""",
spine AS (
    SELECT productid, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH)) AS DATE) AS date
    FROM metrics GROUP BY productid
),
filled AS (
    SELECT s.productid, s.date, coalesce(m.year_month, strftime(s.date, '%Y%m')) AS year_month,
           m.* EXCLUDE (productid, date, year_month, year)
    FROM spine s LEFT JOIN metrics m ON s.productid = m.productid AND s.date = m.date
),
featured AS (
    SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos,
           lag(sales_units, 1) OVER w AS sales_lag_1, lag(sales_units, 3) OVER w AS sales_lag_3,
           lag(sales_units, 12) OVER w AS sales_lag_12,
           avg(sales_units) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS sales_roll_mean_3,
           coalesce(stddev_samp(sales_units) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0)
               AS sales_roll_std_3,
           avg(sales_units) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS sales_roll_mean_6,
           coalesce(stddev_samp(sales_units) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0.0)
               AS sales_roll_std_6,
           lag(price_pln_per_unit, 1) OVER w AS price_lag_1,
           {_growth('price_pln_per_unit', 'lag(price_pln_per_unit, 1) OVER w')} AS price_pln_per_unit_pct_change,
           lag(inventory_level, 1) OVER w AS inventory_lag_1, lag(inventory_level, 3) OVER w AS inventory_lag_3,
           {_growth('sales_units', 'lag(sales_units, 1) OVER w')} AS sales_mom_1,
           {_growth('inventory_level', 'lag(inventory_level, 1) OVER w')} AS inventory_mom_1,
           {_growth('sales_units', 'lag(sales_units, 12) OVER w')} AS sales_yoy_growth,
           CASE WHEN average_monthly_demand IS NULL OR average_monthly_demand = 0 THEN 1.0
                ELSE average_monthly_demand END AS average_monthly_demand_safe,
           CAST(CASE WHEN shelf_life_months <= 6 THEN 1 ELSE 0 END AS INTEGER) AS short_shelf_life_flag,
           row_number() OVER w AS rn
    FROM filled
    WINDOW w AS (PARTITION BY productid ORDER BY date)
),
features AS (
    SELECT productid, product_name, year_month, date, inventory_level, sales_units, price_pln_per_unit,
           storage_cost_pln_per_unit_month, shelf_life_months, lead_time_months, safety_stock_months,
           monthly_revenue, inventory_carrying_cost, annual_sales, average_inventory, average_monthly_demand,
           excess_inventory, inventory_turnover, lead_time_demand, reorder_point, expiration_risk, year, month,
           month_sin, month_cos, sales_lag_1, sales_lag_3, sales_lag_12, sales_roll_mean_3, sales_roll_std_3,
           sales_roll_mean_6, sales_roll_std_6, price_lag_1, price_pln_per_unit_pct_change, inventory_lag_1,
           inventory_lag_3, sales_mom_1, inventory_mom_1, sales_yoy_growth, average_monthly_demand_safe,
           inventory_level / average_monthly_demand_safe AS inventory_to_avg_monthly_demand,
           excess_inventory / average_monthly_demand_safe AS excess_inventory_pct_of_avg_demand,
           short_shelf_life_flag
    FROM featured WHERE rn > 11
)"""


def _between(a: str, b: str) -> str:
    return f"date BETWEEN DATE '{a}' AND DATE '{b}'"


def _baseline_ctes(prefix: str, history: str, train: str, test: str,
                   models: list[str], label: dict[str, str] | None = None) -> str:
    """CTEs ``{prefix}_pred``: matched predictions of the chosen baselines for one split.

    ``train`` and ``test`` are SQL conditions on ``date``.
    """
    label = label or {}
    selects = {
        "Naive": f"'{label.get('Naive', 'Naive')}' AS Model, t.productid, t.date, t.horizon, n.last_value",
        "Seasonal Naive": "'Seasonal Naive' AS Model, t.productid, t.date, t.horizon, s.sales_units",
        "Moving Average": "'Moving Average' AS Model, t.productid, t.date, t.horizon, a.mean_value",
    }
    unions = "\n        UNION ALL\n        ".join(
        f"SELECT {selects[m]} AS predicted_sales FROM {prefix}_targets t "
        f"LEFT JOIN {prefix}_last n ON t.productid = n.productid "
        f"LEFT JOIN {prefix}_mean a ON t.productid = a.productid "
        f"LEFT JOIN {prefix}_train s ON s.productid = t.productid "
        f"AND s.date = CAST(t.date - INTERVAL 12 MONTH AS DATE)"
        for m in models)
    return f""",
{prefix}_train AS (
    SELECT productid, date, sales_units FROM {history} WHERE {train}
),
{prefix}_test AS (
    SELECT productid, date, sales_units FROM {history} WHERE {test}
),
{prefix}_origin AS (
    SELECT productid, max(date) AS origin FROM {prefix}_train GROUP BY productid
),
{prefix}_last AS (
    SELECT t.productid, t.sales_units AS last_value FROM {prefix}_train t
    JOIN (SELECT productid, max(date) AS d FROM {prefix}_train WHERE sales_units IS NOT NULL GROUP BY productid) x
      ON t.productid = x.productid AND t.date = x.d
),
{prefix}_mean AS (
    SELECT productid, avg(sales_units) AS mean_value FROM (
        SELECT productid, sales_units, row_number() OVER (PARTITION BY productid ORDER BY date DESC) AS rn
        FROM {prefix}_train) WHERE rn <= 3 GROUP BY productid
),
{prefix}_targets AS (
    SELECT o.productid, CAST(h.h AS INTEGER) AS horizon, CAST(o.origin + to_months(CAST(h.h AS INTEGER)) AS DATE) AS date
    FROM {prefix}_origin o CROSS JOIN range(1, 13) h(h)
),
{prefix}_pred AS (
    SELECT p.Model, p.productid, p.date, p.horizon, CAST(p.predicted_sales AS DOUBLE) AS predicted_sales,
           CAST(x.sales_units AS DOUBLE) AS actual_sales
    FROM (
        {unions}
    ) p JOIN {prefix}_test x ON p.productid = x.productid AND p.date = x.date
)"""


BACKTEST_CTES = FEATURE_CTES + ",\nhistory AS (SELECT productid, date, sales_units FROM metrics)" + _baseline_ctes(
    "a", "history", _between("2023-01-01", "2024-12-31"), _between("2025-01-01", "2025-12-31"),
    ["Naive", "Seasonal Naive", "Moving Average"]) + _baseline_ctes(
    "b", "history", _between("2023-01-01", "2023-12-31"), _between("2024-01-01", "2024-12-31"), ["Naive"],
    {"Naive": "Naive (2024 Validation)"}) + """,
runs AS (SELECT * FROM a_pred UNION ALL SELECT * FROM b_pred),
models AS (
    SELECT * FROM (VALUES ('Naive'), ('Seasonal Naive'), ('Moving Average'), ('Naive (2024 Validation)')) m(Model)
)"""


def _mape(actual: str = "actual_sales", predicted: str = "predicted_sales", skip_zero: bool = False) -> str:
    scored = f"{actual} IS NOT NULL" + (f" AND {actual} <> 0" if skip_zero else "")
    return (f"CASE WHEN count(*) FILTER (WHERE {scored} AND {predicted} IS NULL) = 0 "
            f"AND count(*) FILTER (WHERE {scored}) > 0 "
            f"THEN 100.0 * avg(CASE WHEN {scored} THEN abs({actual} - {predicted}) / greatest(abs({actual}), 1e-8) END) "
            f"END")


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


BUILD_PANEL_SQL = _with(PANEL_CTES, "SELECT * FROM panel")
TRIM_PANEL_SQL = _with(PANEL_CTES, "SELECT * FROM trimmed")
PANEL_METRICS_SQL = _with(PANEL_CTES, "SELECT * FROM metrics")
FEATURE_TABLE_SQL = _with(FEATURE_CTES, "SELECT * FROM features")

BACKTEST_PREDICTIONS_SQL = _with(BACKTEST_CTES, "SELECT * FROM a_pred")
BACKTEST_VALIDATION_SQL = _with(BACKTEST_CTES, "SELECT * FROM b_pred")
BACKTEST_HORIZON_MAPE_SQL = _with(BACKTEST_CTES, f"""
SELECT Model, horizon, {_mape()} AS mape, CAST(count(*) FILTER (WHERE actual_sales = 0) AS BIGINT) AS zero_actuals
FROM runs GROUP BY Model, horizon""")
BACKTEST_PRODUCT_MAPE_SQL = _with(BACKTEST_CTES, f"""
SELECT Model, productid, {_mape()} AS mape,
       CAST(count(*) FILTER (WHERE actual_sales = 0) AS BIGINT) AS zero_actuals
FROM runs GROUP BY Model, productid""")
BACKTEST_SUMMARY_SQL = _with(BACKTEST_CTES, f"""
SELECT m.Model, s.Overall_MAPE FROM models m
LEFT JOIN (SELECT Model, {_mape()} AS Overall_MAPE FROM runs GROUP BY Model) s ON m.Model = s.Model""")
RAW_TO_SCORES_SQL = BACKTEST_SUMMARY_SQL
MAPE_WITHOUT_ZERO_ACTUALS_SQL = _with(BACKTEST_CTES, f"""
SELECT m.Model, s.mape, CAST(coalesce(s.scored_rows, 0) AS BIGINT) AS scored_rows,
       CAST(coalesce(s.zero_actuals, 0) AS BIGINT) AS zero_actuals,
       CAST(coalesce(s.null_predictions, 0) AS BIGINT) AS null_predictions
FROM models m LEFT JOIN (
    SELECT Model, {_mape(skip_zero=True)} AS mape,
           count(*) FILTER (WHERE actual_sales IS NOT NULL AND actual_sales <> 0) AS scored_rows,
           count(*) FILTER (WHERE actual_sales = 0) AS zero_actuals,
           count(*) FILTER (WHERE actual_sales IS NOT NULL AND predicted_sales IS NULL) AS null_predictions
    FROM runs GROUP BY Model) s ON m.Model = s.Model""")
PREDICTION_ERRORS_SQL = _with(BACKTEST_CTES, f"""
SELECT Model, productid, date,
       {rnd('(actual_sales - predicted_sales) / nullif(predicted_sales, 0) * 100', 2)} AS forecast_error_pct,
       abs(actual_sales - predicted_sales) AS absolute_error,
       CASE WHEN abs(actual_sales - predicted_sales) > 0 AND abs(actual_sales - predicted_sales) <= 10 THEN 'low'
            WHEN abs(actual_sales - predicted_sales) > 10 AND abs(actual_sales - predicted_sales) <= 50 THEN 'medium'
            WHEN abs(actual_sales - predicted_sales) > 50 THEN 'high' END AS error_category
FROM runs""")


def _next_year(model: str) -> str:
    column = {"Naive": "n.last_value", "Seasonal Naive": "s.sales_units", "Moving Average": "a.mean_value"}[model]
    return _with(PANEL_CTES + ",\nhistory AS (SELECT productid, date, sales_units FROM metrics)" + _baseline_ctes(
        "f", "history", "TRUE", "FALSE", [model]), f"""
SELECT t.productid, t.date, t.horizon, CAST({column} AS DOUBLE) AS predicted_sales
FROM f_targets t
LEFT JOIN f_last n ON t.productid = n.productid
LEFT JOIN f_mean a ON t.productid = a.productid
LEFT JOIN f_train s ON s.productid = t.productid AND s.date = CAST(t.date - INTERVAL 12 MONTH AS DATE)""")


FORECAST_NAIVE_NEXT_YEAR_SQL = _next_year("Naive")
FORECAST_SEASONAL_NEXT_YEAR_SQL = _next_year("Seasonal Naive")
FORECAST_MOVING_AVERAGE_NEXT_YEAR_SQL = _next_year("Moving Average")

ROWS_PER_PRODUCT_SQL = _with(FEATURE_CTES, """
SELECT productid, count(*) AS rows, count(*) = 25 AS full FROM features GROUP BY productid""")

FEATURE_REFRESH_BY_MONTH_SQL = FEATURE_TABLE_SQL
PANEL_REFRESH_WITH_TEST_YEAR_SQL = BUILD_PANEL_SQL


# Reports on the metrics panel ---------------------------------------------------------------------

DATE_PARTS_SQL = _with(PANEL_CTES, """
SELECT productid, date, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS INTEGER) AS year
FROM metrics""")

TRAILING_MEAN_SQL = _with(PANEL_CTES, f"""
SELECT productid, date,
       {rnd('avg(sales_units) OVER (PARTITION BY productid ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', 2)}
           AS sales_7day_avg
FROM metrics""")

GROUP_TOTAL_SQL = _with(PANEL_CTES, """
SELECT productid, date, coalesce(sum(sales_units) OVER (PARTITION BY productid), 0.0) AS product_total_qty
FROM metrics""")

PANEL_PREVIEW_SQL = _with(PANEL_CTES, """
SELECT productid, date, year_month, sales_units, inventory_level, monthly_revenue, reorder_point
FROM metrics ORDER BY productid, date LIMIT 20""")

REORDER_POINT_ADDITIVE_SQL = _with(PANEL_CTES, f"""
SELECT productid, date, reorder_point,
       {rnd('lead_time_demand + average_monthly_demand * safety_stock_months')} AS reorder_point_additive
FROM metrics""")

QUARTERLY_SALES_SQL = _with(PANEL_CTES, """
SELECT productid, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       sum(sales_units) AS sales_units, sum(monthly_revenue) AS revenue, count(sales_units) AS months
FROM metrics GROUP BY ALL""")

SERIES_GAPS_SQL = _with(PANEL_CTES, """
SELECT productid, min(date) AS first_date, max(date) AS last_date, count(*) AS months_present,
       CAST(date_diff('month', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS months_missing,
       count(*) FILTER (WHERE sales_units IS NULL) AS null_sales_months
FROM metrics GROUP BY productid""")

PLAN_VS_ACTUAL_SQL = _with(PANEL_CTES, """
SELECT productid, CAST(year(date) AS INTEGER) AS year,
       max(CASE year(date) WHEN 2023 THEN plan_2023_units WHEN 2024 THEN plan_2024_units
                           WHEN 2025 THEN plan_2025_units END) AS planned_units,
       sum(sales_units) AS actual_units,
       max(CASE year(date) WHEN 2023 THEN plan_2023_pln WHEN 2024 THEN plan_2024_pln
                           WHEN 2025 THEN plan_2025_pln END) AS planned_pln,
       sum(monthly_revenue) AS actual_revenue, count(sales_units) AS months,
       100.0 * abs(sum(sales_units) - max(CASE year(date) WHEN 2023 THEN plan_2023_units
           WHEN 2024 THEN plan_2024_units WHEN 2025 THEN plan_2025_units END))
           / greatest(abs(sum(sales_units)), 1e-8) AS abs_pct_error
FROM metrics WHERE year(date) IN (2023, 2024, 2025) GROUP BY ALL""")

SEASONALITY_PROFILE_SQL = _with(PANEL_CTES + """,
by_month AS (
    SELECT productid, CAST(month(date) AS INTEGER) AS month, avg(sales_units) AS mean_sales,
           count(sales_units) AS years
    FROM metrics WHERE sales_units IS NOT NULL GROUP BY ALL
),
overall AS (SELECT productid, avg(sales_units) AS overall FROM metrics GROUP BY productid)""", """
SELECT b.productid, b.month, b.mean_sales, b.mean_sales / nullif(o.overall, 0) AS seasonal_index, b.years
FROM by_month b JOIN overall o ON b.productid = o.productid""")

YEARLY_SALES_TREND_SQL = _with(PANEL_CTES + """,
yearly AS (
    SELECT productid, CAST(year(date) AS INTEGER) AS year, sum(sales_units) AS total_sales,
           count(sales_units) AS months
    FROM metrics GROUP BY ALL
)""", """
SELECT y.productid, y.year, y.total_sales, y.months,
       (y.total_sales - p.total_sales) / nullif(p.total_sales, 0) AS yoy_growth
FROM yearly y LEFT JOIN yearly p ON y.productid = p.productid AND p.year = y.year - 1""")

STOCKOUT_MONTHS_SQL = _with(PANEL_CTES, """
SELECT productid, count(inventory_level) AS stock_months,
       count(*) FILTER (WHERE inventory_level <= 0) AS stockout_months,
       CAST(count(*) FILTER (WHERE inventory_level <= 0) AS DOUBLE) / nullif(count(inventory_level), 0)
           AS stockout_share,
       min(date) FILTER (WHERE inventory_level <= 0) AS first_stockout
FROM metrics GROUP BY productid""")

_LATEST_CTE = """,
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productid ORDER BY date DESC) AS rn FROM metrics)
    WHERE rn = 1
)"""

TOP_EXPIRATION_RISK_SQL = _with(PANEL_CTES + _LATEST_CTE, """
SELECT CAST(row_number() OVER (ORDER BY expiration_risk DESC, productid) AS INTEGER) AS rank, productid, date,
       expiration_risk, excess_inventory, shelf_life_months
FROM latest WHERE expiration_risk IS NOT NULL ORDER BY expiration_risk DESC, productid LIMIT 100""")

REVENUE_ROLLUP_SQL = _with(PANEL_CTES, """
SELECT CASE grouping(year(date), month(date)) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(monthly_revenue) AS revenue, sum(sales_units) AS units, sum(inventory_carrying_cost) AS carrying_cost
FROM metrics GROUP BY ROLLUP (year(date), month(date))""")

SHORT_SHELF_LIFE_EXPOSURE_SQL = _with(PANEL_CTES + """,
short_latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY productid ORDER BY date DESC) AS rn
                   FROM metrics WHERE shelf_life_months <= 6) WHERE rn = 1
)""", """
SELECT productid, date, shelf_life_months, inventory_level AS stock,
       inventory_level * price_pln_per_unit AS stock_value,
       inventory_level / CASE WHEN average_monthly_demand IS NULL OR average_monthly_demand = 0 THEN 1.0
                              ELSE average_monthly_demand END AS months_of_cover,
       inventory_level / CASE WHEN average_monthly_demand IS NULL OR average_monthly_demand = 0 THEN 1.0
                              ELSE average_monthly_demand END > shelf_life_months AS cover_exceeds_shelf_life
FROM short_latest""")

ABC_CLASSIFICATION_SQL = _with(PANEL_CTES + """,
revenue AS (SELECT productid, sum(monthly_revenue) AS revenue FROM metrics WHERE year(date) = 2025 GROUP BY productid),
positive AS (
    SELECT productid, revenue,
           coalesce(sum(revenue) OVER (ORDER BY revenue DESC, productid ROWS BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING), 0.0) / sum(revenue) OVER () AS prior_share
    FROM revenue WHERE revenue > 0
),
shares AS (
    SELECT * FROM positive
    UNION ALL
    SELECT productid, revenue, CAST(NULL AS DOUBLE) FROM revenue WHERE revenue IS NULL OR revenue <= 0
)""", """
SELECT productid, revenue, prior_share,
       CASE WHEN prior_share < 0.80 THEN 'A' WHEN prior_share < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares""")

DEMAND_INTERMITTENCY_PROFILE_SQL = _with(PANEL_CTES + """,
stats AS (
    SELECT productid, count(*) AS months, count(*) FILTER (WHERE sales_units <> 0) AS nonzero_months,
           avg(sales_units) FILTER (WHERE sales_units <> 0) AS m,
           stddev_pop(sales_units) FILTER (WHERE sales_units <> 0) AS s
    FROM metrics WHERE sales_units IS NOT NULL GROUP BY productid
),
ratios AS (
    SELECT productid, months, nonzero_months,
           CAST(months AS DOUBLE) / nullif(nonzero_months, 0) AS adi,
           CASE WHEN nonzero_months > 0 THEN (s / nullif(m, 0)) * (s / nullif(m, 0)) END AS cv2
    FROM stats
)""", """
SELECT productid, months, nonzero_months, adi, cv2,
       CASE WHEN adi IS NULL OR cv2 IS NULL THEN NULL
            WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi < 1.32 THEN 'erratic'
            WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM ratios""")

INVENTORY_RECOMMENDATIONS_SQL = _with(PANEL_CTES + _LATEST_CTE + """,
history AS (SELECT productid, date, sales_units FROM metrics)""" + _baseline_ctes(
    "f", "history", "TRUE", "FALSE", ["Moving Average"]) + """,
rec AS (
    SELECT l.productid, l.inventory_level AS stock, f.mean_value AS demand, l.lead_time_months AS lt,
           l.safety_stock_months AS ss,
           l.inventory_level IS NOT NULL AND f.mean_value IS NOT NULL AND l.lead_time_months IS NOT NULL
               AND l.safety_stock_months IS NOT NULL AS known
    FROM latest l LEFT JOIN f_mean f ON l.productid = f.productid
)""", """
SELECT productid,
       CASE WHEN known THEN stock END AS stock,
       CASE WHEN known THEN demand END AS demand,
       CASE WHEN known THEN demand * (lt + ss) END AS reorder_level,
       CASE WHEN known THEN stock <= demand * (lt + ss) END AS reorder_now,
       CASE WHEN known THEN CASE WHEN stock <= demand * (lt + ss)
                                 THEN CAST(ceil(demand * (lt + ss) + demand - stock) AS DOUBLE) ELSE 0.0 END END
           AS order_units
FROM rec""")

PLAN_ACCURACY_VS_BASELINES_SQL = _with(BACKTEST_CTES + """,
scored AS (
    SELECT productid, sum(actual_sales) AS actual FROM a_pred WHERE Model = 'Naive' GROUP BY productid
    HAVING count(*) = 12 AND count(actual_sales) = 12
),
sources AS (
    SELECT Model AS source, productid,
           CASE WHEN count(*) = 12 AND count(predicted_sales) = 12 THEN sum(predicted_sales) END AS forecast
    FROM a_pred GROUP BY Model, productid
    UNION ALL
    SELECT 'Manual Plan', productid, CAST(max(plan_2025_units) AS DOUBLE) FROM metrics GROUP BY productid
),
scores AS (
    SELECT s.source, 100.0 * avg(abs(c.actual - s.forecast) / greatest(abs(c.actual), 1e-8))
               FILTER (WHERE s.forecast IS NOT NULL) AS mape,
           count(s.forecast) AS products
    FROM sources s JOIN scored c ON s.productid = c.productid GROUP BY s.source
),
names AS (SELECT * FROM (VALUES ('Naive'), ('Seasonal Naive'), ('Moving Average'), ('Manual Plan')) n(source))""", """
SELECT n.source, s.mape, CAST(coalesce(s.products, 0) AS BIGINT) AS products
FROM names n LEFT JOIN scores s ON n.source = s.source""")

_VALIDATION_ALL = _baseline_ctes("v", "history", _between("2023-01-01", "2023-12-31"),
                                 _between("2024-01-01", "2024-12-31"),
                                 ["Naive", "Seasonal Naive", "Moving Average"])

BEST_BASELINE_PER_PRODUCT_SQL = _with(BACKTEST_CTES + _VALIDATION_ALL + f""",
vm AS (SELECT Model, productid, {_mape()} AS mape FROM v_pred GROUP BY Model, productid),
tm AS (SELECT Model, productid, {_mape()} AS mape FROM a_pred GROUP BY Model, productid),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY mape,
        CASE Model WHEN 'Naive' THEN 0 WHEN 'Seasonal Naive' THEN 1 ELSE 2 END) AS rn
    FROM vm WHERE mape IS NOT NULL
)""", """
SELECT r.productid, r.Model AS chosen_model, r.mape AS validation_mape, t.mape AS test_mape
FROM ranked r LEFT JOIN tm t ON r.productid = t.productid AND r.Model = t.Model WHERE r.rn = 1""")


def _rolling_origin_sql() -> str:
    ctes = []
    for i in range(13):
        year, month = (2023, 12) if i == 0 else (2024, i)
        end = f"last_day(DATE '{year}-{month:02d}-01')"
        ctes.append(_baseline_ctes(f"o{i}", "history", f"date <= {end}", f"date > {end}",
                                   ["Naive", "Seasonal Naive", "Moving Average"]) + f""",
o{i}_scored AS (SELECT Model, {end} AS origin, horizon, count(*) AS matched, {_mape()} AS mape
                FROM o{i}_pred GROUP BY Model, horizon)""")
    union = " UNION ALL ".join(f"SELECT * FROM o{i}_scored" for i in range(13))
    return _with(PANEL_CTES + ",\nhistory AS (SELECT productid, date, sales_units FROM metrics)" + "".join(ctes),
                 union)


ROLLING_ORIGIN_BACKTEST_SQL = _rolling_origin_sql()


# Cleaning and profiling of the raw tables ---------------------------------------------------------

def _raw_columns(table: str) -> list[tuple[str, str]]:
    """(raw header, Spark type name) of each column of a raw table."""
    from stockcast.sources.schemas import RAW_SCHEMAS

    return [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMAS[table].fields]


def _header(name: str) -> str:
    from stockcast.functions.scalars import normalize_header

    return normalize_header(name)


_NUMERIC = {"double", "bigint", "int"}
BUSINESS = ["product_parameters", "financial_plan", "measures_train", "measures_test", "hospitals",
            "stock_movements"]


def _profile(table: str) -> str:
    parts = []
    for i, (name, dtype) in enumerate(_raw_columns(table)):
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, {i + 1} AS position, "
                     f"'{dtype}' AS data_type, count(*) AS rows, count(\"{name}\") AS non_null, "
                     f"count(*) - count(\"{name}\") AS nulls FROM {table}")
    return " UNION ALL ".join(parts)


PROFILE_TABLES_SQL = "SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type, " \
    "CAST(rows AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null, CAST(nulls AS BIGINT) AS nulls FROM (" + \
    " UNION ALL ".join(f"({_profile(t)})" for t in BUSINESS) + ")"

COUNT_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) "
    f"AS duplicate_rows" for t in BUSINESS)


def _parameters_select(fill: dict[str, str] | None = None, as_double: bool = False) -> str:
    cols = []
    for name, dtype in _raw_columns("product_parameters"):
        expr = f'"{name}"'
        if fill and name in fill:
            expr = fill[name].format(c=expr)
        if as_double and dtype in _NUMERIC:
            expr = f"CAST({expr} AS DOUBLE)"
        cols.append(f"{expr} AS {_header(name)}")
    return ", ".join(cols)


_PARAM_NUMERIC = [n for n, t in _raw_columns("product_parameters") if t in _NUMERIC]
_PARAM_TEXT = [n for n, t in _raw_columns("product_parameters") if t == "string"]

IMPUTE_MEAN_SQL = "SELECT " + _parameters_select(
    {n: "coalesce(CAST({c} AS DOUBLE), avg(CAST({c} AS DOUBLE)) OVER ())" for n in _PARAM_NUMERIC},
    as_double=True) + " FROM product_parameters"

DROP_NULL_NUMERIC_SQL = "SELECT " + _parameters_select() + " FROM product_parameters WHERE " + " AND ".join(
    f'"{n}" IS NOT NULL' for n in _PARAM_NUMERIC)

DROP_NULL_TEXT_SQL = "SELECT " + _parameters_select() + " FROM product_parameters WHERE " + " AND ".join(
    f'"{n}" IS NOT NULL' for n in _PARAM_TEXT)

IMPUTE_MODE_SQL = "SELECT " + _parameters_select({
    n: "coalesce({c}, (SELECT v FROM (SELECT \"" + n + "\" AS v, count(*) AS k FROM product_parameters "
       "WHERE \"" + n + "\" IS NOT NULL GROUP BY v) ORDER BY k DESC, v LIMIT 1))" for n in _PARAM_TEXT
}) + " FROM product_parameters"


def _quartile_bounds(source: str, column: str) -> str:
    return (f"(SELECT q[1] - 1.5 * (q[2] - q[1]) AS lo, q[2] + 1.5 * (q[2] - q[1]) AS hi FROM "
            f"(SELECT quantile_cont(\"{column}\", [0.25, 0.75]) AS q FROM {source}))")


IQR_CAP_SQL = "SELECT " + _parameters_select({
    n: ("CASE WHEN {c} < (SELECT lo FROM " + _quartile_bounds("product_parameters", n) + ") "
        "THEN (SELECT lo FROM " + _quartile_bounds("product_parameters", n) + ") "
        "WHEN {c} > (SELECT hi FROM " + _quartile_bounds("product_parameters", n) + ") "
        "THEN (SELECT hi FROM " + _quartile_bounds("product_parameters", n) + ") ELSE {c} END")
    for n in _PARAM_NUMERIC}, as_double=True) + " FROM product_parameters"


def _iqr_remove_sql() -> str:
    ctes = ["s0 AS (SELECT * FROM product_parameters)"]
    for i, n in enumerate(_PARAM_NUMERIC):
        b = _quartile_bounds(f"s{i}", n)
        ctes.append(f"s{i + 1} AS (SELECT * FROM s{i} WHERE \"{n}\" BETWEEN (SELECT lo FROM {b}) "
                    f"AND (SELECT hi FROM {b}))")
    last = f"s{len(_PARAM_NUMERIC)}"
    cols = ", ".join(f'"{n}" AS {_header(n)}' for n, _ in _raw_columns("product_parameters"))
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {cols} FROM {last}"


IQR_REMOVE_SQL = _iqr_remove_sql()


def _clean_table_sql(table: str) -> str:
    cols = _raw_columns(table)
    numeric = [n for n, t in cols if t in _NUMERIC]
    medians = ", ".join(f"median(CAST(\"{n}\" AS DOUBLE)) AS \"med_{n}\"" for n in numeric)
    out = []
    for n, t in cols:
        if t in _NUMERIC:
            out.append(f"coalesce(CAST(d.\"{n}\" AS DOUBLE), m.\"med_{n}\") AS {_header(n)}")
        else:
            out.append(f"{clean(f'coalesce(d.\"{n}\", ' + chr(39) + 'unknown' + chr(39) + ')')} AS {_header(n)}")
    return (f"WITH d AS (SELECT DISTINCT * FROM {table}), m AS (SELECT {medians} FROM d)\n"
            f"SELECT {', '.join(out)} FROM d CROSS JOIN m")


CLEAN_HOSPITALS_SQL = f"""
SELECT hospital_id, {clean("hospital_name")} AS hospital_name, {clean("city")} AS city, {clean("region")} AS region,
       coalesce(CAST(beds AS DOUBLE), avg(beds) OVER ()) AS beds
FROM (SELECT DISTINCT * FROM hospitals)
WHERE hospital_name IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL"""

CLEAN_PRODUCT_PARAMETERS_SQL = _clean_table_sql("product_parameters")
CLEAN_FINANCIAL_PLAN_SQL = _clean_table_sql("financial_plan")
CLEAN_MEASURES_TRAIN_SQL = _clean_table_sql("measures_train")
CLEAN_MEASURES_TEST_SQL = _clean_table_sql("measures_test")

WIDE_TO_LONG_MEASURES_SQL = f"SELECT productid, product_name, type, year_month, CAST(value AS DOUBLE) AS value " \
    f"FROM ({LONG_MEASURES})"

DIMENSION_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {clean('ProductID')} AS productid, count(*) AS rows, count(DISTINCT row({clean('Product_name')}, "
    f"{', '.join(chr(34) + n + chr(34) for n, _ in _raw_columns(t) if n not in ('ProductID', 'Product_name'))})) > 1 AS differing "
    f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY 2 HAVING count(*) > 1" for t in ("product_parameters", "financial_plan"))

ORPHAN_PRODUCTS_SQL = f"""
WITH m AS (SELECT DISTINCT {clean('ProductID')} AS productid FROM measures_train
           UNION SELECT DISTINCT {clean('ProductID')} FROM measures_test),
p AS (SELECT DISTINCT {clean('ProductID')} AS productid FROM product_parameters),
f AS (SELECT DISTINCT {clean('ProductID')} AS productid FROM financial_plan),
ids AS (SELECT productid FROM m UNION SELECT productid FROM p UNION SELECT productid FROM f)
SELECT i.productid, m.productid IS NOT NULL AS in_measures, p.productid IS NOT NULL AS in_parameters,
       f.productid IS NOT NULL AS in_plan
FROM ids i LEFT JOIN m ON i.productid = m.productid LEFT JOIN p ON i.productid = p.productid
LEFT JOIN f ON i.productid = f.productid
WHERE i.productid IS NOT NULL AND NOT (m.productid IS NOT NULL AND p.productid IS NOT NULL AND f.productid IS NOT NULL)"""


# The stock movement feed ---------------------------------------------------------------------------

CURRENT_CTE = f"""
cur AS (
    SELECT movement_id, revision, {clean('productid')} AS productid, hospital_id,
           {clean('movement_type')} AS movement_type, quantity, unit_price, lot_code, expires_on, event_time,
           loaded_at, note, CAST(date_trunc('month', event_time) AS DATE) AS month
    FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY revision DESC) AS rn
          FROM stock_movements)
    WHERE rn = 1
)"""

CURRENT_MOVEMENTS_SQL = _with(CURRENT_CTE, "SELECT * EXCLUDE (month) FROM cur")

MOVEMENT_QUARANTINE_SQL = _with(CURRENT_CTE + f""",
known_products AS (SELECT DISTINCT {clean('ProductID')} AS productid FROM product_parameters),
checked AS (
    SELECT c.*, CASE
        WHEN c.movement_type IS NULL OR c.movement_type NOT IN ('shipment', 'receipt', 'return', 'write_off',
                                                                  'adjustment') THEN 'unknown_type'
        WHEN c.productid IS NULL OR c.productid NOT IN (SELECT productid FROM known_products
                                                        WHERE productid IS NOT NULL) THEN 'unknown_product'
        WHEN c.movement_type IN ('shipment', 'return') AND c.hospital_id IS NULL THEN 'missing_hospital'
        WHEN c.hospital_id IS NOT NULL AND c.hospital_id NOT IN (SELECT hospital_id FROM hospitals)
            THEN 'unknown_hospital'
        WHEN c.quantity < 0 AND c.movement_type <> 'adjustment' THEN 'bad_quantity' END AS reason
    FROM cur c
)""", "SELECT movement_id, revision, productid, movement_type, reason FROM checked WHERE reason IS NOT NULL")

MONTHLY_SHIPMENTS_SQL = _with(CURRENT_CTE, """
SELECT productid, month,
       coalesce(sum(quantity) FILTER (WHERE movement_type = 'shipment'), 0.0) AS shipped_units,
       coalesce(sum(quantity) FILTER (WHERE movement_type = 'return'), 0.0) AS returned_units,
       coalesce(sum(quantity) FILTER (WHERE movement_type = 'shipment'), 0.0)
           - coalesce(sum(quantity) FILTER (WHERE movement_type = 'return'), 0.0) AS net_units,
       coalesce(sum(quantity * unit_price) FILTER (WHERE movement_type = 'shipment'), 0.0)
           - coalesce(sum(quantity * unit_price) FILTER (WHERE movement_type = 'return'), 0.0) AS revenue
FROM cur WHERE movement_type IN ('shipment', 'return') GROUP BY productid, month""")

_FLOW = ("CASE WHEN movement_type IN ('receipt', 'return', 'adjustment') THEN quantity "
         "WHEN movement_type IN ('shipment', 'write_off') THEN -quantity ELSE 0.0 END")

STOCK_POSITION_BY_MONTH_SQL = _with(CURRENT_CTE + f""",
flows AS (SELECT productid, month, sum({_FLOW}) AS net_flow FROM cur WHERE month <= DATE '2025-12-01'
          GROUP BY productid, month),
spine AS (SELECT productid, CAST(unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE)
          AS month FROM flows GROUP BY productid),
filled AS (SELECT s.productid, s.month, coalesce(f.net_flow, 0.0) AS net_flow FROM spine s
           LEFT JOIN flows f ON s.productid = f.productid AND s.month = f.month)""", """
SELECT productid, month, CAST(net_flow AS DOUBLE) AS net_flow,
       CAST(sum(net_flow) OVER (PARTITION BY productid ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING
                                AND CURRENT ROW) AS DOUBLE) AS position
FROM filled""")

LATE_MOVEMENTS_SQL = """
SELECT DISTINCT movement_id, revision, productid, event_time, loaded_at,
       CAST(date_trunc('month', event_time) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP) AS close_time,
       (epoch_us(loaded_at) - epoch_us(CAST(date_trunc('month', event_time) + INTERVAL 1 MONTH
            + INTERVAL 3 DAY AS TIMESTAMP))) / 86400000000.0 AS lateness_days
FROM stock_movements
WHERE loaded_at > CAST(date_trunc('month', event_time) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)"""

_HOSPITAL_DEMAND_CTE = CURRENT_CTE + """,
demand AS (
    SELECT c.hospital_id, c.productid, c.month, h.region,
           sum(CASE WHEN c.movement_type = 'shipment' THEN c.quantity ELSE -c.quantity END) AS net_units,
           count(*) AS movements
    FROM cur c LEFT JOIN (SELECT DISTINCT hospital_id, region FROM hospitals) h ON c.hospital_id = h.hospital_id
    WHERE c.movement_type IN ('shipment', 'return') AND c.hospital_id IS NOT NULL
    GROUP BY c.hospital_id, c.productid, c.month, h.region
)"""

HOSPITAL_MONTHLY_DEMAND_SQL = _with(_HOSPITAL_DEMAND_CTE, "SELECT * FROM demand")

HOSPITAL_REGION_DEMAND_SQL = _with(_HOSPITAL_DEMAND_CTE, """
SELECT CASE WHEN grouping(region, month) = 0 THEN 'month' ELSE 'region' END AS level, region, month,
       sum(net_units) AS net_units, count(DISTINCT hospital_id) AS hospitals
FROM demand GROUP BY GROUPING SETS ((region, month), (region))""")

RECONCILE_FEED_VS_MEASURES_SQL = _with(PANEL_CTES + "," + CURRENT_CTE + """,
feed AS (
    SELECT productid, month,
           coalesce(sum(quantity) FILTER (WHERE movement_type = 'shipment'), 0.0)
               - coalesce(sum(quantity) FILTER (WHERE movement_type = 'return'), 0.0) AS feed_units
    FROM cur WHERE movement_type IN ('shipment', 'return')
      AND month BETWEEN DATE '2023-01-01' AND DATE '2025-12-01'
    GROUP BY productid, month
),
reported AS (
    SELECT productid, date AS month, sales_units AS reported_units FROM metrics
    WHERE date BETWEEN DATE '2023-01-01' AND DATE '2025-12-01'
),
both_sides AS (
    SELECT coalesce(f.productid, r.productid) AS productid, coalesce(f.month, r.month) AS month,
           f.feed_units, r.reported_units, f.feed_units - r.reported_units AS difference
    FROM feed f FULL OUTER JOIN reported r ON f.productid = r.productid AND f.month = r.month
)""", "SELECT * FROM both_sides WHERE difference IS NULL OR difference <> 0")

MONTHLY_WRITEOFFS_SQL = _with(CURRENT_CTE, """
SELECT productid, month, sum(quantity) AS writeoff_units, count(*) AS movements,
       count(DISTINCT lot_code) AS lots
FROM cur WHERE movement_type = 'write_off' GROUP BY productid, month""")

EXPIRING_LOTS_SQL = _with(CURRENT_CTE + f""",
lots AS (SELECT productid, lot_code, sum({_FLOW}) AS net_units, max(expires_on) AS expires_on
         FROM cur WHERE lot_code IS NOT NULL GROUP BY productid, lot_code)""", """
SELECT productid, lot_code, expires_on, net_units, expires_on < DATE '2026-01-01' AS expired
FROM lots WHERE net_units > 0 AND expires_on < DATE '2026-04-01'""")

# Lots are used up one after another, stated as the recursion that it is.
LOT_EXPIRY_PROJECTION_SQL = "WITH RECURSIVE" + _with(CURRENT_CTE + f""",
demand AS (
    SELECT productid, greatest(0, sum(CASE WHEN movement_type = 'shipment' THEN quantity ELSE -quantity END)) / 92 AS daily
    FROM cur WHERE movement_type IN ('shipment', 'return')
      AND event_time >= DATE '2025-10-01' AND event_time < DATE '2026-01-01' GROUP BY productid
),
lots AS (SELECT productid, lot_code, sum({_FLOW}) AS net_units, max(expires_on) AS expires_on
         FROM cur WHERE lot_code IS NOT NULL GROUP BY productid, lot_code),
ranked AS (
    SELECT l.*, coalesce(d.daily, 0) AS daily, date_diff('day', DATE '2026-01-01', l.expires_on) + 1 AS days,
           row_number() OVER (PARTITION BY l.productid ORDER BY l.expires_on, l.lot_code) AS rn
    FROM lots l LEFT JOIN demand d ON l.productid IS NOT DISTINCT FROM d.productid
    WHERE l.net_units > 0 AND l.expires_on >= DATE '2026-01-01'
),
steps AS (
    SELECT *, least(net_units, daily * days) AS used, least(net_units, daily * days) AS before FROM ranked WHERE rn = 1
    UNION ALL
    SELECT r.*, greatest(0, least(r.net_units, r.daily * r.days - s.before)),
           s.before + greatest(0, least(r.net_units, r.daily * r.days - s.before))
    FROM steps s JOIN ranked r ON r.productid IS NOT DISTINCT FROM s.productid AND r.rn = s.rn + 1
)""", """
SELECT productid, lot_code, expires_on, net_units, daily AS daily_demand, used AS used_units, net_units - used AS unsold_units
FROM steps""").removeprefix("WITH")

PRODUCT_HOSPITAL_CONCENTRATION_SQL = _with(CURRENT_CTE + """,
pairs AS (
    SELECT productid, hospital_id,
           sum(CASE WHEN movement_type = 'shipment' THEN quantity ELSE -quantity END) AS net
    FROM cur WHERE movement_type IN ('shipment', 'return') AND hospital_id IS NOT NULL
    GROUP BY productid, hospital_id
),
positive AS (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY net DESC, hospital_id) AS rn,
           sum(net) OVER (PARTITION BY productid) AS total, count(*) OVER (PARTITION BY productid) AS hospitals
    FROM pairs WHERE net > 0
)""", """
SELECT productid, hospitals, hospital_id AS top_hospital_id, net / total AS top_share
FROM positive WHERE rn = 1""")


# Added reports -------------------------------------------------------------------------------------

FORECAST_BIAS_SQL = _with(BACKTEST_CTES, """
SELECT Model, productid,
       count(*) FILTER (WHERE predicted_sales IS NOT NULL AND actual_sales IS NOT NULL) AS rows,
       avg(predicted_sales - actual_sales) AS mean_error,
       100.0 * sum(predicted_sales - actual_sales)
           / nullif(sum(actual_sales) FILTER (WHERE predicted_sales IS NOT NULL), 0) AS bias_pct
FROM runs GROUP BY Model, productid""")

STOCK_COVER_FORECAST_SQL = _with(PANEL_CTES + "," + CURRENT_CTE + f""",
flows AS (SELECT productid, month, sum({_FLOW}) AS net_flow FROM cur WHERE month <= DATE '2025-12-01'
          GROUP BY productid, month),
spine AS (SELECT productid, CAST(unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE)
          AS month FROM flows GROUP BY productid),
positions AS (
    SELECT s.productid, s.month,
           sum(coalesce(f.net_flow, 0.0)) OVER (PARTITION BY s.productid ORDER BY s.month) AS position,
           row_number() OVER (PARTITION BY s.productid ORDER BY s.month DESC) AS rn
    FROM spine s LEFT JOIN flows f ON s.productid = f.productid AND s.month = f.month
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY productid ORDER BY date DESC) AS rn FROM metrics),
demand AS (
    SELECT productid, avg(sales_units) FILTER (WHERE rn <= 3) AS demand,
           max(shelf_life_months) FILTER (WHERE rn = 1) AS shelf_life_months
    FROM ranked GROUP BY productid
),
latest AS (SELECT productid, month, CAST(position AS DOUBLE) AS position FROM positions WHERE rn = 1)""", """
SELECT coalesce(l.productid, d.productid) AS productid, l.month, l.position, d.demand,
       CASE WHEN d.demand > 0 THEN l.position / d.demand END AS cover_months, d.shelf_life_months,
       CASE WHEN d.demand > 0 THEN l.position / d.demand END > d.shelf_life_months AS exceeds_shelf_life
FROM latest l FULL OUTER JOIN demand d ON l.productid = d.productid""")

HOSPITAL_REORDER_INTERVALS_SQL = _with(CURRENT_CTE + """,
days AS (SELECT DISTINCT hospital_id, productid, CAST(event_time AS DATE) AS day FROM cur
         WHERE movement_type = 'shipment' AND hospital_id IS NOT NULL),
gaps AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY hospital_id, productid ORDER BY day), day) AS gap
         FROM days),
pairs AS (SELECT hospital_id, productid, count(*) AS shipment_days, median(gap) AS median_gap_days,
                 max(day) AS last_shipment FROM gaps GROUP BY hospital_id, productid),
as_of AS (SELECT max(CAST(event_time AS DATE)) AS d FROM cur)""", """
SELECT hospital_id, productid, shipment_days, CAST(median_gap_days AS DOUBLE) AS median_gap_days, last_shipment,
       CAST(date_diff('day', last_shipment, (SELECT d FROM as_of)) AS BIGINT) AS days_since_last,
       date_diff('day', last_shipment, (SELECT d FROM as_of)) > 2 * median_gap_days AS overdue
FROM pairs WHERE shipment_days >= 2""")

LOT_RECALL_TRACE_SQL = _with(CURRENT_CTE, """
SELECT c.productid, c.lot_code, c.hospital_id, any_value(h.hospital_name) AS hospital_name, any_value(h.city) AS city,
       sum(CASE WHEN movement_type = 'shipment' THEN quantity ELSE 0 END) AS shipped_units,
       sum(CASE WHEN movement_type = 'return' THEN quantity ELSE 0 END) AS returned_units,
       sum(CASE WHEN movement_type = 'shipment' THEN quantity ELSE -quantity END) AS outstanding_units,
       CAST(min(event_time) FILTER (movement_type = 'shipment') AS DATE) AS first_shipped,
       CAST(max(event_time) FILTER (movement_type = 'shipment') AS DATE) AS last_shipped
FROM cur c LEFT JOIN hospitals h ON c.hospital_id = h.hospital_id
WHERE movement_type IN ('shipment', 'return') AND lot_code IS NOT NULL AND quantity <> 0
GROUP BY c.productid, c.lot_code, c.hospital_id""")

# Every judged shipment beside all earlier movements of its product's other lots.
LOT_FEFO_VIOLATIONS_SQL = _with(CURRENT_CTE + f""",
moves AS (SELECT movement_id, coalesce(productid, '') AS p, lot_code, movement_type, quantity, event_time, {_FLOW} AS flow,
                 max(expires_on) OVER (PARTITION BY productid, lot_code) AS expires_on FROM cur WHERE lot_code IS NOT NULL),
judged AS (SELECT * FROM moves WHERE movement_type = 'shipment' AND quantity > 0 AND expires_on IS NOT NULL),
sooner AS (SELECT s.movement_id FROM judged s JOIN moves m ON m.p = s.p AND m.expires_on < s.expires_on
           AND m.expires_on >= CAST(s.event_time AS DATE) AND m.event_time < s.event_time
           GROUP BY s.movement_id, m.lot_code HAVING sum(m.flow) > 0)""", """
SELECT nullif(p, '') AS productid, CAST(date_trunc('month', event_time) AS DATE) AS month, count(*) AS shipments,
       count(*) FILTER (WHERE movement_id IN (SELECT movement_id FROM sooner)) AS breaches,
       coalesce(sum(quantity) FILTER (WHERE movement_id IN (SELECT movement_id FROM sooner)), 0) AS breach_units
FROM judged GROUP BY ALL""")

LOT_AGE_AT_SHIPMENT_SQL = _with(CURRENT_CTE + f""",
released AS (SELECT nullif(lower(regexp_replace(productid, '^{_WS}+|{_WS}+$', '', 'g')), '') AS productid, lot_code,
                    min(released_on) AS released_on FROM production_orders GROUP BY 1, 2),
shipped AS (SELECT c.productid, CAST(date_trunc('month', event_time) AS DATE) AS month, quantity,
                   date_diff('day', released_on, CAST(event_time AS DATE)) AS age
            FROM cur c LEFT JOIN released r ON c.productid IS NOT DISTINCT FROM r.productid AND c.lot_code = r.lot_code
            WHERE movement_type = 'shipment' AND c.lot_code IS NOT NULL AND quantity > 0)""", """
SELECT productid, month, sum(quantity) AS shipped_units, coalesce(sum(quantity) FILTER (WHERE age IS NULL), 0) AS undated_units,
       coalesce(sum(quantity) FILTER (WHERE age < 0), 0) AS premature_units,
       sum(quantity * age) FILTER (WHERE age >= 0) / sum(quantity) FILTER (WHERE age >= 0) AS mean_age_days,
       max(age) FILTER (WHERE age >= 0) AS oldest_age_days
FROM shipped GROUP BY productid, month""")
