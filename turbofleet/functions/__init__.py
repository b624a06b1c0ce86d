"""Column expressions: labels, grades, exact means, text fields, payloads."""
