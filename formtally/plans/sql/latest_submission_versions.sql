-- The newest version of every record, one row per submission_id.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
)
SELECT submission_id, submission_uuid, submitted_at, submitted_by, form_version, Section, Date_of_Visit, Visitor_Group_Size, Visitor_s_name, Visitor_s_Contact, Visitor_s_County, Visit_Purpose, Visitor_Time_In, Visitor_Time_Out, Visit_Note, Fingerling_Sale_Date, Farmer_Name, Farmer_Contact, Farmer_County, Fingerlings_Sold, Numbers_Sold, Fingerling_Unit_Price, Sales_Date, Product_Sold, Quantity_Sold, Sales_Total_Revenue, Payment_Mode, Receipt_number, Harvest_Date, Pond_Harvested, Species_Harvested, Number_Harvested, Total_Weight_Harvested, Order_Date, Customer_Name, Customer_Contact, Product_Ordered, Order_Quantity, Order_Delivery_Date, Call_Date, Caller_Organisation, Call_Mode, Call_Subject, Agreed_Delivery_Date, Pairing_Date, Pond_Number, Females_Stocked, Males_Stocked, Stocking_Pairing_Ratio, Remarks FROM latest
