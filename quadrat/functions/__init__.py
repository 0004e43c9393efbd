"""Scalar distributions for result rows and Column expressions for data rows."""
