WITH named AS (
    SELECT *, try_strptime(file_name[15:22], '%Y%m%d') AS rate_date, file_name[24:26] AS file_base,
           string_split(line_text, ',') AS fields
    FROM rate_lines WHERE regexp_full_match(file_name, 'currency_rate-\d{8}-[A-Z]{3}\.csv')
), lines AS (
    SELECT *, strftime(rate_date, '%Y%m%d')::INT AS date_sid FROM named WHERE rate_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS rate_date,
           count(DISTINCT file_base) * count(DISTINCT file_base) AS expected_rows
    FROM lines
)
SELECT strftime(rate_date, '%Y%m%d')::INT AS date_sid, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (line_no > 1 AND line_text != '') + file_count AS rate_rows,
       expected_rows, rate_rows != expected_rows AS needs_reload
FROM calendar LEFT JOIN lines USING (rate_date) GROUP BY rate_date, expected_rows
