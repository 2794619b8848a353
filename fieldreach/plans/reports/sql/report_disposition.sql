WITH pool AS (SELECT disposition, zone_name FROM ($open_field_accounts) WHERE opening_bucket = 0),
lines AS (
    SELECT grouping(disposition) AS is_total, disposition, count(zone_name) AS with_zone,
        count(*) FILTER (zone_name = 'East') AS east_pct,
        count(*) FILTER (zone_name = 'North 1') AS north_1_pct,
        count(*) FILTER (zone_name = 'North 2') AS north_2_pct,
        count(*) FILTER (zone_name = 'South') AS south_pct,
        count(*) FILTER (zone_name = 'West 1') AS west_1_pct,
        count(*) FILTER (zone_name = 'West 2') AS west_2_pct,
        greatest(count(*), 1) AS total_pct
    FROM pool GROUP BY ROLLUP (disposition)
)
SELECT row_number() OVER (ORDER BY is_total, disposition) AS line_no,
    coalesce(disposition, 'Total') AS disposition,
    coalesce(round_even(COLUMNS('_pct') / nullif(max(COLUMNS('_pct')) OVER (), 0) * 100 * 100, 0) / 100, 0)
FROM lines
WHERE is_total = 1 OR with_zone > 0
