"""Compositions of operators: warehouse state, reports, jobs and the daily load."""
