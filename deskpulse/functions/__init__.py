"""Column expressions for JSON and CSV parsing, date arithmetic, exact rounding, labels and tokenization."""
