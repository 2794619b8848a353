-- Report lines over `reported`: accounts with a `major` and a `minor` key, supplied by the including
-- statement. kind is 0 for a detail line, 1 for a subtotal and 2 for the grand total. Percentages are exact.
-- An account without a minor key counts in its subtotal only if it is marked `in_subtotal`.
WITH marked AS (FROM reported UNION ALL BY NAME SELECT false AS in_subtotal WHERE false),
grouped AS (
    SELECT grouping(minor) AS kind, major, minor, count(*) AS accounts,
        sum(COLUMNS('ftd|^(call|visit|total)_coverage'))::BIGINT,
        round_even(sum(COLUMNS('^(call|visit|total)_intensity'))::DOUBLE / count(*) * 10, 0)
    FROM marked
    WHERE major IS NOT NULL AND (minor IS NOT NULL OR in_subtotal)
    GROUP BY GROUPING SETS ((major, minor), (major))
    HAVING count(minor) > 0
),
with_total AS (
    SELECT *, count(*) OVER (PARTITION BY major) AS group_length FROM grouped
    UNION ALL BY NAME
    SELECT 2 AS kind,
        coalesce(sum(COLUMNS('accounts|ftd|coverage')), 0)::BIGINT,
        round_even(sum(COLUMNS('intensity')) / count(*), 0)
    FROM grouped WHERE kind = 0
)
SELECT kind, major, minor, group_length,
    CASE kind WHEN 0 THEN major::VARCHAR WHEN 1 THEN major || ' Total' ELSE 'Grand Total' END AS major_label,
    coalesce(minor::VARCHAR, '') AS minor_label,
    COLUMNS('accounts|ftd|coverage'),
    COLUMNS('intensity') / 10,
    COLUMNS('.*(?:ftd|coverage).*')::DOUBLE / nullif(accounts, 0) * 100 AS '\0_pct'
FROM with_total
