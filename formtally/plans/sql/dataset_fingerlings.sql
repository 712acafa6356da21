-- Rows of record type Fingerlings_Sales with the dataset's columns.
SELECT Fingerling_Sale_Date, Farmer_Name, Farmer_Contact, Farmer_County, Fingerlings_Sold, Numbers_Sold
FROM submissions WHERE Section = 'Fingerlings_Sales'
