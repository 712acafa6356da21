-- Rows of record type Official_Calls_and_Emails with the dataset's columns.
SELECT Call_Date, Caller_Organisation, Call_Mode, Call_Subject, Agreed_Delivery_Date
FROM submissions WHERE Section = 'Official_Calls_and_Emails'
