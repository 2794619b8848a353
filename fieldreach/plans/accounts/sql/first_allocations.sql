SELECT * FROM allocations
WHERE application_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY application_no ORDER BY row_no) = 1
