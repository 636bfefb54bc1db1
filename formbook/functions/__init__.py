"""Column expressions: text repair, codes, dates and small numeric helpers."""
