-- The three best months and weeks by sales, earlier period first on ties.
WITH lines AS (SELECT DISTINCT * FROM retail_records),
dated AS (
    SELECT *, CAST(try_strptime(transaction_date, '%m-%d-%Y') AS DATE) AS sale_date,
           CAST(quantity AS DOUBLE) * unit_price AS sales
    FROM lines
    WHERE regexp_full_match(transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
      AND try_strptime(transaction_date, '%m-%d-%Y') IS NOT NULL
)
,
periods AS (
    SELECT 'month' AS grain, CAST(date_trunc('month', sale_date) AS DATE) AS period_start, COALESCE(SUM(sales), 0) AS sales FROM dated GROUP BY 2
    UNION ALL
    SELECT 'week' AS grain, CAST(date_trunc('week', sale_date) AS DATE) AS period_start, COALESCE(SUM(sales), 0) AS sales FROM dated GROUP BY 2
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY grain ORDER BY sales DESC, period_start) AS INTEGER) AS rank FROM periods)
SELECT grain, rank, period_start, sales FROM ranked WHERE rank <= 3
