WITH parsed AS (
    SELECT src_row, referral_status,
        regexp_extract(
            trim(client_ref, $SPACE),
            '^([+-]?)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?$',
            ['sign', 'whole', 'part', 'power']
        ) AS number,
        rtrim(number['whole'] || number['part'], '0') AS digits,
        length(number['whole']) + coalesce(try_cast(number['power'] AS DOUBLE), 0) - length(digits) AS zeros
    FROM legal_referrals
)
SELECT src_row,
    CASE
        WHEN number['whole'] || number['part'] = '' THEN NULL
        WHEN digits = '' THEN 0
        WHEN zeros BETWEEN 0 AND 18 THEN try_cast(number['sign'] || digits || repeat('0', zeros::INT) AS BIGINT)
    END AS client_id,
    CASE WHEN client_id IS NULL THEN 'bad_id' WHEN referral_status = 'Approved' THEN 'received' ELSE 'not_approved' END
        AS outcome
FROM parsed
