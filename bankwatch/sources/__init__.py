"""Inputs: landed feed files, validation of their rows, and CSV, XLSX and JDBC readers."""
