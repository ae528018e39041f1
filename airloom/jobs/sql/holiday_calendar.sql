-- The holidays of 2018 to 2025, found by holding every day against every rule.
WITH days AS (
    SELECT midnight::DATE AS date
    FROM range(DATE '2017-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS each_day(midnight)
), ruled AS (
    SELECT date, arg_min(holiday_name, rule_id) AS holiday_name
    FROM days JOIN holiday_rules ON month(date) = month_no
    WHERE year(date) BETWEEN coalesce(first_year, 0) AND coalesce(last_year, 9999) AND CASE kind
        WHEN 'fixed' THEN day(date) = day_no
        WHEN 'monday' THEN isodow(date) = 1 AND (day(date) + 6) // 7 = day_no
        WHEN 'equinox' THEN day(date)
            = floor(base_day + 0.242194::DOUBLE * (year(date) - 1980)) - (year(date) - 1980) // 4
    END
    GROUP BY date
), ordinary AS (
    SELECT date FROM days ANTI JOIN ruled USING (date)
), substitutes AS (
    SELECT min(ordinary.date) AS date
    FROM ruled JOIN ordinary ON ordinary.date > ruled.date
    WHERE isodow(ruled.date) = 7
    GROUP BY ruled.date
), added AS (
    SELECT date, CASE
        WHEN date IN (FROM substitutes) THEN 'Substitute Holiday'
        WHEN date - 1 IN (SELECT date FROM ruled) AND date + 1 IN (SELECT date FROM ruled)
            THEN 'Citizens'' Holiday'
    END AS holiday_name
    FROM ordinary
)
SELECT * FROM (FROM ruled UNION ALL FROM added)
WHERE holiday_name IS NOT NULL AND year(date) BETWEEN 2018 AND 2025
