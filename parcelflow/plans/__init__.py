"""Runnable jobs and reports: each reads the landed tables from a folder and
returns (or writes) a DataFrame."""
