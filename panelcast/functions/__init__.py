"""Column expressions shared by the operators: dates, calendar parts and text."""
