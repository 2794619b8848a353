WITH counts AS (
    SELECT opening_bucket, zone_name, disposition, count(*) AS accounts,
        round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY opening_bucket, zone_name), 0) AS nearest
    FROM ($open_field_accounts)
    WHERE opening_bucket IS NOT NULL AND zone_name IS NOT NULL
    GROUP BY opening_bucket, zone_name, disposition
),
adjusted AS (
    SELECT *, if(
        row_number() OVER (PARTITION BY opening_bucket, zone_name ORDER BY accounts DESC, disposition) = 1,
        10000 - sum(nearest) OVER (PARTITION BY opening_bucket, zone_name),
        0
    )::BIGINT AS adjustment_bp
    FROM counts
)
SELECT opening_bucket, zone_name, disposition, accounts, nearest::BIGINT + adjustment_bp AS share_bp,
    adjustment_bp
FROM adjusted
