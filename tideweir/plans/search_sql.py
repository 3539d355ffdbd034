"""DuckDB equivalents of the `tideweir.plans.search` queries that can be expressed in SQL."""

BOOK_UPSERT_SPLIT = """
    SELECT seq, title, author, description, pub_year,
           CASE WHEN delivery = 1 THEN 'keep'
                WHEN bool_or(delivery = 1) OVER book THEN 'update' ELSE 'insert' END AS action
    FROM books WHERE title IS NOT NULL
    WINDOW book AS (PARTITION BY title, author)
    QUALIFY row_number() OVER (PARTITION BY title, author ORDER BY delivery != 1 DESC, seq DESC) = 1
"""
