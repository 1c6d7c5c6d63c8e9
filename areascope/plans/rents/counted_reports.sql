-- Each report that has a city, a district and a finite rent, once.
SELECT DISTINCT * FROM rent_reports WHERE city IS NOT NULL AND district IS NOT NULL AND isfinite(rent)
