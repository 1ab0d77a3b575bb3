"""Storage-agnostic DataFrame transformations.

Operators that are iterative, or that partition their work based on input size, run Spark jobs
eagerly and materialize intermediate results in scratch space.
"""
