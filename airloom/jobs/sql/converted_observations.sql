-- The readings that conversion accepts.
SELECT * EXCLUDE (record_no) FROM $accepted_records
