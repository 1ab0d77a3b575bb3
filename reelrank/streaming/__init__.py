"""Structured Streaming jobs that keep a store's tables up to date.

Each function takes streaming DataFrames and returns the started query. With an ``interval`` the
query keeps running; without one it processes the available data and stops. Checkpoints are kept in
the store, so calling the function again resumes without losing or duplicating rows.
"""
