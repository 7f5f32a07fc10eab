WITH named AS (
    SELECT *, try_strptime(file_name[15:22], '%Y%m%d') AS rate_date, file_name[24:26] AS file_base,
           string_split(line_text, ',') AS fields
    FROM rate_lines WHERE regexp_full_match(file_name, 'currency_rate-\d{8}-[A-Z]{3}\.csv')
), lines AS (
    SELECT *, strftime(rate_date, '%Y%m%d')::INT AS date_sid FROM named WHERE rate_date IS NOT NULL
)
SELECT date_sid, rate_date, nullif(fields[1], '') AS base, nullif(fields[2], '') AS currency,
       CASE WHEN regexp_full_match(fields[4], '\d+(\.\d+)?') THEN fields[4]::FLOAT END
           AS exchange_rate,
       CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(fields[3] AS TIMESTAMP) END AS last_updated
FROM lines WHERE line_no > 1 AND line_text != ''
UNION ALL
SELECT DISTINCT date_sid, rate_date, file_base, file_base, 1::FLOAT, rate_date FROM lines
