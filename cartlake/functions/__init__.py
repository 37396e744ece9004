"""Column expressions for the business rules on text, dates, money, ratings, JSON and vectors."""
