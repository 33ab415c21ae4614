"""Readers and writers: raw landed tables, CSV and workbook folders, replaceable catalog tables."""
