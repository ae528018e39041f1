-- What a backfill of 2022 writes: that year's rows of the table built on the whole history.
SELECT * FROM $featured_table WHERE year = 2022
