"""The observation queries stated a second time, in DuckDB SQL over the raw tables. Tests compare the two."""

_INTEGER_PATTERN = r"'\s*[+-]?[0-9]+\s*'"
_DECIMAL_PATTERN = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

# Shared steps: typed rows, current figures, their quarters, and the national population.
WITH_CLEAN_INPUTS = f"""
WITH typed AS (
    SELECT file_id, released_at, trim(series_id, ' ') AS series_id, trim(period, ' ') AS period,
           trim(footnote_codes, ' ') AS footnote_codes, trim(year, ' ') AS year_cell, trim(value, ' ') AS value_cell,
           CASE WHEN regexp_full_match(year, {_INTEGER_PATTERN}) THEN try_cast(year AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(value, {_DECIMAL_PATTERN}) AND isfinite(try_cast(value AS DOUBLE))
                THEN try_cast(value AS DOUBLE) END AS value
    FROM observations
), releases AS (
    SELECT series_id, year, period, released_at, max(value) AS value
    FROM typed WHERE series_id <> '' AND year IS NOT NULL AND period <> '' GROUP BY ALL
), figures AS (
    SELECT * FROM releases QUALIFY released_at = max(released_at) OVER (PARTITION BY series_id, year, period)
), quarters AS (
    SELECT series_id, year, period, value, 4 * year::BIGINT + try_cast(period[3] AS INTEGER) - 1 AS q
    FROM figures WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') AND value IS NOT NULL
), members AS (
    SELECT line_no, replace(m.key, ' ', '') AS name, m.id,
           CASE WHEN m.type IN ('BIGINT', 'UBIGINT')
                  OR m.type = 'VARCHAR' AND regexp_full_match(m.value ->> '$', ' *[0-9]+ *')
                THEN try_cast(m.value ->> '$' AS BIGINT) END AS number
    FROM national_lines, json_each(CASE WHEN json_valid(line) THEN line ELSE '{{}}' END) AS m
), records AS (
    SELECT arg_max_null(number, id) FILTER (name = 'IDYear') AS year,
           arg_max_null(number, id) FILTER (name = 'Population') AS population
    FROM members GROUP BY line_no
), populations AS (
    SELECT year, max(population) AS population FROM records GROUP BY year
), ranked_years AS (
    SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY total DESC NULLS LAST, year NULLS LAST))::INTEGER
              AS year_rank
    FROM (SELECT series_id, year, count(value) AS value_count, round(fsum(value), 6) AS total FROM typed GROUP BY ALL)
)
"""

CLEAN_OBSERVATIONS = f"{WITH_CLEAN_INPUTS} SELECT file_id, series_id, year, period, value, footnote_codes FROM typed"

REJECTED_CELLS = f"""{WITH_CLEAN_INPUTS}
SELECT file_id, column_name, cell, count(*) AS row_count
FROM (
    SELECT file_id, 'year' AS column_name, year_cell AS cell FROM typed WHERE year IS NULL
    UNION ALL SELECT file_id, 'value', value_cell FROM typed WHERE value IS NULL
)
WHERE cell IS NOT NULL GROUP BY ALL
"""

LATEST_OBSERVATIONS = f"{WITH_CLEAN_INPUTS} SELECT series_id, year, period, value, released_at FROM figures"

REVISIONS = f"""{WITH_CLEAN_INPUTS}
SELECT series_id, year, period, released_at, value,
       lag(released_at) OVER history AS previous_released_at, lag(value) OVER history AS previous_value
FROM releases
WINDOW history AS (PARTITION BY series_id, year, period ORDER BY released_at)
QUALIFY previous_released_at IS NOT NULL AND value IS DISTINCT FROM previous_value
"""

REVISION_SIZES = f"""{WITH_CLEAN_INPUTS}
SELECT series_id, count(*) AS figure_count, count(*) FILTER (move <> 0) AS revised_count,
       avg(move) AS mean_revision, avg(abs(move)) AS mean_abs_revision
FROM (
    SELECT series_id, arg_max_null(value, released_at) - arg_min_null(value, released_at) AS move
    FROM releases GROUP BY series_id, year, period HAVING count(*) > 1
)
WHERE move IS NOT NULL GROUP BY series_id
"""

YEAR_RANKS = f"{WITH_CLEAN_INPUTS} SELECT * FROM ranked_years"

OBSERVATIONS_WITH_POPULATION = f"""{WITH_CLEAN_INPUTS}
SELECT series_id, year, period, value, population FROM typed LEFT JOIN records USING (year)
"""

BEST_COMPLETE_YEAR = f"""{WITH_CLEAN_INPUTS}
SELECT series_id, year, total, population
FROM (SELECT series_id, year, round(sum(value), 6) AS total FROM quarters GROUP BY ALL HAVING count(*) = 4)
LEFT JOIN populations USING (year)
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY total DESC, year) = 1
"""

ANNUAL_AVERAGE_MISMATCHES = f"""{WITH_CLEAN_INPUTS}
SELECT series_id, year, value AS annual_value, quarter_mean, round(value - quarter_mean, 6) AS difference
FROM figures
JOIN (SELECT series_id, year, round(avg(value), 6) AS quarter_mean FROM quarters GROUP BY ALL HAVING count(*) = 4)
    USING (series_id, year)
WHERE period = 'Q05' AND abs(difference) > 0.1
"""

QUARTER_GAPS = f"""{WITH_CLEAN_INPUTS}
SELECT series_id,
       floor((q + 1) / 4)::INTEGER AS first_year, 'Q0' || (((q + 1) & 3) + 1) AS first_period,
       floor((next_q - 1) / 4)::INTEGER AS last_year, 'Q0' || (((next_q - 1) & 3) + 1) AS last_period,
       next_q - q - 1 AS missing_quarters
FROM (SELECT series_id, q, lead(q) OVER (PARTITION BY series_id ORDER BY q) AS next_q FROM quarters)
WHERE next_q > q + 1
"""

GROWTH_RATES = f"""{WITH_CLEAN_INPUTS}
SELECT a.series_id, a.year, a.period, a.value,
       round(a.value - b.value, 6) AS quarter_change,
       round(a.value + b.value + c.value + d.value, 6) AS trailing_total,
       100 * (a.value - e.value) / abs(nullif(e.value, 0)) AS year_growth_pct
FROM quarters a
LEFT JOIN quarters b ON b.series_id = a.series_id AND b.q = a.q - 1
LEFT JOIN quarters c ON c.series_id = a.series_id AND c.q = a.q - 2
LEFT JOIN quarters d ON d.series_id = a.series_id AND d.q = a.q - 3
LEFT JOIN quarters e ON e.series_id = a.series_id AND e.q = a.q - 4
"""

POPULATION_CORRELATION = f"""{WITH_CLEAN_INPUTS}
SELECT series_id, count(*) AS year_count,
       CASE WHEN min(value) < max(value) AND min(population) < max(population) THEN corr(value, population) END
           AS correlation
FROM figures JOIN populations USING (year)
WHERE period = 'Q05' AND value IS NOT NULL AND population IS NOT NULL
GROUP BY series_id HAVING count(*) >= 3
"""

TOP_SERIES = f"""{WITH_CLEAN_INPUTS}
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY total DESC, series_id))::INTEGER AS series_rank,
       series_id, total
FROM (SELECT series_id, year, round(sum(value), 6) AS total FROM quarters GROUP BY ALL)
QUALIFY series_rank <= 10
"""

OUTLIERS = f"""{WITH_CLEAN_INPUTS}, centred AS (
    SELECT * FROM quarters
    JOIN (SELECT series_id, median(value) AS series_median FROM quarters GROUP BY ALL HAVING count(*) >= 12)
        USING (series_id)
)
SELECT series_id, year, period, value, series_median, 0.6745 * (value - series_median) / mad AS score
FROM centred JOIN (SELECT series_id, median(abs(value - series_median)) AS mad FROM centred GROUP BY ALL)
    USING (series_id)
WHERE mad >= 1e-9 AND abs(score) > 3.5
"""

SEASONAL_ADJUSTMENT = f"""{WITH_CLEAN_INPUTS}, detrended AS (
    SELECT a.series_id, a.period, a.value - sum(b.value * if(abs(a.q - b.q) = 2, 1, 2)) / 8 AS distance
    FROM quarters a JOIN quarters b ON b.series_id = a.series_id AND b.q BETWEEN a.q - 2 AND a.q + 2
    GROUP BY a.series_id, a.period, a.q, a.value HAVING count(*) = 5
), effects AS (
    SELECT series_id, period, distance - avg(distance) OVER (PARTITION BY series_id) AS effect
    FROM (SELECT series_id, period, avg(distance) AS distance FROM detrended GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY series_id) = 4
)
SELECT series_id, year, period, value,
       if(abs(effect) < 1e-9, 0, effect) AS seasonal, if(abs(value - effect) < 1e-9, 0, value - effect) AS adjusted
FROM quarters JOIN effects USING (series_id, period)
"""

LINEAR_TRENDS = f"""{WITH_CLEAN_INPUTS}
SELECT series_id, point_count, if(abs(a) < 1e-9, 0, a) AS slope, if(abs(b) < 1e-9, 0, b) AS intercept,
       if(abs(r) < 1e-9, 0, r) AS r_squared
FROM (
    SELECT series_id, count(*) AS point_count, regr_slope(value, x) AS a, regr_intercept(value, x) AS b,
           CASE WHEN min(value) < max(value) THEN regr_r2(value, x) END AS r
    FROM (SELECT *, q / 4 - 2018 AS x FROM quarters) GROUP BY series_id HAVING count(*) >= 8
)
"""
