"""Reports for the monthly book and daily summary, with numbered rows, subtotals and a grand total."""
