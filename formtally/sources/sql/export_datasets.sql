-- One row per exported dataset with its row count and column list.
SELECT 'Fingerlings' AS dataset, CAST(count(*) FILTER (WHERE Section = 'Fingerlings_Sales') AS BIGINT) AS row_count,
    'Fingerling_Sale_Date,Farmer_Name,Farmer_Contact,Farmer_County,Fingerlings_Sold,Numbers_Sold' AS column_list FROM submissions
UNION ALL SELECT 'Revenue', count(*) FILTER (WHERE Section = 'General_Sales'),
    'Sales_Date,Product_Sold,Quantity_Sold,Sales_Total_Revenue,Payment_Mode,Receipt_number' FROM submissions
UNION ALL SELECT 'Food_Fish', count(*) FILTER (WHERE Section = 'Food_Fish_Harvest'),
    'Harvest_Date,Pond_Harvested,Species_Harvested,Number_Harvested,Total_Weight_Harvested' FROM submissions
UNION ALL SELECT 'Visitors', count(*) FILTER (WHERE Section = 'Visitors'),
    'Date_of_Visit,Visitor_s_name,Visitor_s_Contact,Visitor_s_County,Visit_Purpose,Visitor_Time_In,Visitor_Time_Out' FROM submissions
UNION ALL SELECT 'Orders', count(*) FILTER (WHERE Section = 'Pre-Orders'),
    'Order_Date,Customer_Name,Customer_Contact,Product_Ordered,Order_Quantity,Order_Delivery_Date' FROM submissions
UNION ALL SELECT 'Official_Coms', count(*) FILTER (WHERE Section = 'Official_Calls_and_Emails'),
    'Call_Date,Caller_Organisation,Call_Mode,Call_Subject,Agreed_Delivery_Date' FROM submissions
UNION ALL SELECT 'Tilapia_Pairing', count(*) FILTER (WHERE Section = 'Pond_Pairing'),
    'Pairing_Date,Pond_Number,Females_Stocked,Males_Stocked,Stocking_Pairing_Ratio' FROM submissions
