-- Current official calls and emails per month, subject and mode.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
)
SELECT CAST(date_trunc('month', Call_Date) AS DATE) AS month,
    trim(CASE WHEN position(': ' IN Call_Subject) > 0
              THEN substr(Call_Subject, 1, position(': ' IN Call_Subject) - 1) ELSE Call_Subject END) AS subject,
    Call_Mode, CAST(count(*) AS BIGINT) AS contacts, CAST(count(Agreed_Delivery_Date) AS BIGINT) AS with_delivery
FROM latest WHERE Section = 'Official_Calls_and_Emails' AND Call_Date IS NOT NULL
GROUP BY 1, 2, 3
