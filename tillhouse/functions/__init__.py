"""Column expressions for dates, money, text and CSV fields."""
