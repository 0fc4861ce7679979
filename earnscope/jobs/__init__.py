"""Batch jobs for the income study, which take DataFrames and write tables and reports."""
