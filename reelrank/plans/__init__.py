"""Predefined plans: functions that take a session and an input directory and return a DataFrame.

Plans that write use a new store in scratch space, so they show their job's output without
modifying the inputs. Where a plan can be expressed in plain SQL, ``sql/`` has a DuckDB query of
the same name that the tests use as a reference.
"""
