-- Flight summary rows with exact repeats dropped.
SELECT DISTINCT * FROM flight_summary
