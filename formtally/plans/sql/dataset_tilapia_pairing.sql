-- Rows of record type Pond_Pairing with the dataset's columns.
SELECT Pairing_Date, Pond_Number, Females_Stocked, Males_Stocked, Stocking_Pairing_Ratio
FROM submissions WHERE Section = 'Pond_Pairing'
