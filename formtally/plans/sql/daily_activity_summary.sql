-- One line per event day with the rows of each record type and the day's totals.
WITH d AS (SELECT *, CASE Section WHEN 'Visitors' THEN Date_of_Visit WHEN 'Fingerlings_Sales' THEN Fingerling_Sale_Date
        WHEN 'General_Sales' THEN Sales_Date WHEN 'Food_Fish_Harvest' THEN Harvest_Date
        WHEN 'Pre-Orders' THEN Order_Date WHEN 'Official_Calls_and_Emails' THEN Call_Date
        WHEN 'Pond_Pairing' THEN Pairing_Date END AS day FROM submissions WHERE Section IN ('Visitors', 'Fingerlings_Sales', 'General_Sales', 'Food_Fish_Harvest', 'Pre-Orders', 'Official_Calls_and_Emails', 'Pond_Pairing'))
SELECT day,
    CAST(count(*) FILTER (WHERE Section = 'Visitors') AS BIGINT) AS visits,
    CAST(count(*) FILTER (WHERE Section = 'Fingerlings_Sales') AS BIGINT) AS fingerling_sales,
    CAST(count(*) FILTER (WHERE Section = 'General_Sales') AS BIGINT) AS sales,
    CAST(count(*) FILTER (WHERE Section = 'Food_Fish_Harvest') AS BIGINT) AS harvests,
    CAST(count(*) FILTER (WHERE Section = 'Pre-Orders') AS BIGINT) AS pre_orders,
    CAST(count(*) FILTER (WHERE Section = 'Official_Calls_and_Emails') AS BIGINT) AS official_coms,
    CAST(count(*) FILTER (WHERE Section = 'Pond_Pairing') AS BIGINT) AS pairings,
    CAST(coalesce(sum(Numbers_Sold) FILTER (WHERE Section = 'Fingerlings_Sales'), 0) AS BIGINT) AS fingerlings,
    CAST(coalesce(sum(Sales_Total_Revenue) FILTER (WHERE Section = 'General_Sales'), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(coalesce(sum(Total_Weight_Harvested) FILTER (WHERE Section = 'Food_Fish_Harvest'), 0) AS DECIMAL(28,2)) AS harvested_kg
FROM d WHERE day IS NOT NULL
GROUP BY 1
