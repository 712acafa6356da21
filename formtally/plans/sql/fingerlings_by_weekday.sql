-- Fingerling sales and fingerlings sold per day of the week.
SELECT strftime(Fingerling_Sale_Date, '%a') AS weekday,
    CAST(dayofweek(Fingerling_Sale_Date) + 1 AS INTEGER) AS weekday_number,
    CAST(count(*) AS BIGINT) AS sales, CAST(coalesce(sum(Numbers_Sold), 0) AS BIGINT) AS fingerlings
FROM submissions WHERE Section = 'Fingerlings_Sales' AND Fingerling_Sale_Date IS NOT NULL
GROUP BY 1, 2
