"""DuckDB reference query for the forecast. The trained models are evaluated on held-out rows instead."""

from ledgerflow.operators import sql

OUTFLOW_FORECAST = f"""
WITH months AS (
         SELECT account_number, month_start, sum(withdrawn) AS outflow FROM {sql.BOOKED_FACTS} GROUP BY 1, 2),
     calendar AS (
         SELECT account_number, min(month_start) AS first_month,
                CAST(unnest(generate_series(min(month_start), (SELECT max(month_start) FROM months),
                                            INTERVAL 1 MONTH)) AS DATE) AS month_start
         FROM months GROUP BY 1),
     series AS (
         SELECT *, date_diff('month', first_month, month_start) AS x, CAST(coalesce(outflow, 0) AS DOUBLE) AS y
         FROM calendar LEFT JOIN months USING (account_number, month_start))
SELECT account_number, CAST(count(*) AS INTEGER) AS history_months, regr_slope(y, x) AS slope,
       CAST(max(month_start) + INTERVAL 1 MONTH AS DATE) AS forecast_month,
       greatest(regr_intercept(y, x) + slope * count(*), 0) AS forecast
FROM series GROUP BY 1 HAVING count(*) >= 3"""
