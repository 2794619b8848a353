"""Portfolio reports beyond the monthly book: by risk, promise to pay, geography, outcome and past report date."""
