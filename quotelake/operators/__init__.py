"""Operators: functions from DataFrames to DataFrames for every step of the quote pipeline."""
