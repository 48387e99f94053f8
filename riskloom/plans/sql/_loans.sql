-- The loans with finite numbers and a cleaned status.
SELECT *, (status = 'D')::INT AS is_default
FROM (
    SELECT * REPLACE (
        if(isfinite(amount), amount, NULL) AS amount,
        if(isfinite(payments), payments, NULL) AS payments,
        coalesce(replace(regexp_replace(status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '"', ''), 'nan') AS status)
    FROM loans
)
