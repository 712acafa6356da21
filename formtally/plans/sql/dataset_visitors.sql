-- Rows of record type Visitors with the dataset's columns.
SELECT Date_of_Visit, Visitor_s_name, Visitor_s_Contact, Visitor_s_County, Visit_Purpose, Visitor_Time_In, Visitor_Time_Out
FROM submissions WHERE Section = 'Visitors'
