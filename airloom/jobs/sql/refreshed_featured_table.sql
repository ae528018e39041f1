-- The featured table built from scratch on the archive after the feed is merged in.
WITH merged AS MATERIALIZED $merged_archive
SELECT * FROM (WITH observations AS (SELECT * EXCLUDE (source) FROM merged) FROM $featured_table)
