"""DuckDB SQL equivalents of the queries in `tideweir.plans.retail`, where expressible in SQL."""

RETAIL_REVENUE_BY_CODE = """
    SELECT stock_code, count(*) AS line_count, coalesce(fsum(quantity * price) FILTER (isfinite(price)), 0) AS revenue
    FROM retail_lines WHERE stock_code != '' GROUP BY stock_code
"""
