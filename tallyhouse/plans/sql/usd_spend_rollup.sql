WITH named AS (
    SELECT *, try_strptime(file_name[15:22], '%Y%m%d') AS rate_date, file_name[24:26] AS file_base,
           string_split(line_text, ',') AS fields
    FROM rate_lines WHERE regexp_full_match(file_name, 'currency_rate-\d{8}-[A-Z]{3}\.csv')
), lines AS (
    SELECT *, strftime(rate_date, '%Y%m%d')::INT AS date_sid FROM named WHERE rate_date IS NOT NULL
), rates AS (
    SELECT file_base AS currency, date_sid, arg_max(fields[4]::DOUBLE, line_no) AS rate
    FROM lines
    WHERE line_no > 1 AND fields[1] = file_base AND fields[2] = 'USD'
      AND regexp_full_match(fields[4], '\d+(\.\d+)?') AND try_cast(fields[4] AS DOUBLE) > 0
    GROUP BY ALL
), rated AS (
    SELECT utc_date_sid, platform_id, tot_spend, if(f.currency = 'USD', 1, rate) AS rate
    FROM hourly_fact f
    ASOF LEFT JOIN rates r ON f.currency = r.currency AND f.utc_date_sid >= r.date_sid
)
SELECT utc_date_sid, platform_id, sum(tot_spend::DOUBLE * rate) AS spend_usd,
       count(tot_spend * rate) AS converted_rows,
       count(tot_spend) FILTER (rate IS NULL) AS unrated_rows
FROM rated GROUP BY ALL
