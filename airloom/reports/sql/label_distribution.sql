-- The featured rows with each label, by prefecture, year and measure.
SELECT
    prefecture_en, year, replace(label_column, '_label', '') AS measure, label,
    count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY prefecture_en, year, label_column) AS share
FROM (
    UNPIVOT (SELECT prefecture_en, year, COLUMNS('_label') FROM $featured_table)
    ON COLUMNS('_label') INTO NAME label_column VALUE label
)
GROUP BY prefecture_en, year, label_column, label
