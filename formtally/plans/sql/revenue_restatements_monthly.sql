WITH versions AS (
  SELECT DISTINCT submission_id, submitted_at,
    CASE WHEN Section = 'General_Sales' THEN date_trunc('month', Sales_Date) END AS month,
    coalesce(Sales_Total_Revenue, 0) AS amount
  FROM submissions
), steps AS (
  SELECT *, lag(month) OVER w AS old_month, lag(amount) OVER w AS old_amount,
    CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS arrival_month
  FROM versions WINDOW w AS (PARTITION BY submission_id ORDER BY submitted_at)
), moves AS (
  SELECT month AS sales_month, arrival_month, amount FROM steps WHERE month IS NOT NULL
  UNION ALL
  SELECT old_month, arrival_month, -old_amount FROM steps WHERE old_month IS NOT NULL
), monthly AS (
  SELECT CAST(sales_month AS DATE) AS sales_month, arrival_month, sum(amount) AS change
  FROM moves GROUP BY ALL
)
SELECT *, sum(change) OVER (PARTITION BY sales_month ORDER BY arrival_month) AS revenue FROM monthly
