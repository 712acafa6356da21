-- Visitor log rows holding both words 'karundi' and 'purchase' in some column, ignoring case.
WITH v AS (
    SELECT Date_of_Visit, Visitor_s_name, Visitor_s_Contact, Visitor_s_County, Visit_Purpose,
        Visitor_Time_In, Visitor_Time_Out,
        lower(concat_ws(chr(1), strftime(Date_of_Visit, '%Y-%m-%d'), Visitor_s_name, Visitor_s_Contact,
            Visitor_s_County, Visit_Purpose, Visitor_Time_In, Visitor_Time_Out)) AS hay
    FROM submissions WHERE Section = 'Visitors'
)
SELECT Date_of_Visit, Visitor_s_name, Visitor_s_Contact, Visitor_s_County, Visit_Purpose,
    Visitor_Time_In, Visitor_Time_Out
FROM v WHERE contains(hay, 'karundi') AND contains(hay, 'purchase')
