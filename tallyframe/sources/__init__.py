"""Readers for table folders, CSV files and spreadsheet workbooks, and table writers."""
