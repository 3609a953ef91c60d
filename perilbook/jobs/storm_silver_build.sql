-- Uses: cleaned_storms
SELECT * FROM cleaned_storms
