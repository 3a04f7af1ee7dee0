"""Column expressions shared by the operators: dates, periods, numbers and text."""
