"""Column expressions: text cleaning, casts, date parts, money, keys and business labels."""
