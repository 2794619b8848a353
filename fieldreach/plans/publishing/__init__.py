"""Published outputs: the monthly book, field extracts, daily summary and lender report packs."""
