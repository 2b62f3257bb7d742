"""Column expressions shared by the operators: money arithmetic, dates, random values and CSV parsing."""
