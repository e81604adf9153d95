"""Data quality checks for inputs that cause dropped, duplicated or misattributed FTE facts."""
