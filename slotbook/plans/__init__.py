"""Lazy query plans that transform staged schedules into FTE facts, and their variants."""
