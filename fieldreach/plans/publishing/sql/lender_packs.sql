WITH packed AS (SELECT * FROM ($open_field_accounts) WHERE nbfc IS NOT NULL),
zones AS (
    SELECT nbfc, zone_name, count(*) AS accounts,
        sum(COLUMNS('ftd|^(call|visit|total)_coverage'))::BIGINT,
        round_even(sum(COLUMNS('^(call|visit|total)_intensity'))::DOUBLE / count(*) * 10, 0)
    FROM packed WHERE zone_name IS NOT NULL GROUP BY nbfc, zone_name
),
lines AS (
    SELECT * FROM zones
    UNION ALL BY NAME
    SELECT nbfc, coalesce(sum(COLUMNS('accounts|ftd|coverage')), 0)::BIGINT,
        round_even(sum(COLUMNS('intensity')) / count(*), 0)
    FROM (SELECT DISTINCT nbfc FROM packed) LEFT JOIN zones USING (nbfc) GROUP BY nbfc
),
figures AS (
    SELECT nbfc, zone_name, COLUMNS('accounts|ftd|coverage'), COLUMNS('intensity') / 10,
        round_even(COLUMNS('.*(?:ftd|coverage).*')::DOUBLE / nullif(accounts, 0) * 100 * 10, 0) / 10 AS '\0_pct'
    FROM lines
)
SELECT nbfc, row_number() OVER (PARTITION BY nbfc ORDER BY zone_name NULLS LAST) AS line_no,
    coalesce(zone_name, 'Grand Total') AS zone_name, accounts,
    click_to_ftd_calls, total_ftd_calls, total_ftd_calls_pct, ftd_visits, ftd_visits_pct,
    call_coverage, visit_coverage, total_coverage, call_intensity, visit_intensity, total_intensity,
    call_coverage_pct, visit_coverage_pct, total_coverage_pct
FROM figures
