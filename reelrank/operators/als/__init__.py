"""Stepwise alternating least squares (ALS) solver, used for every fit regardless of data size.

``pyspark.ml.recommendation.ALS`` always initializes randomly, uses single precision, reports
nothing between iterations and collects all ratings of a movie in one task. Warm starts, fold-ins,
learning curves, tuning and skew from popular movies need the same algorithm without those limits.

Each iteration has a map stage and a reduce stage:

1. Ratings are partitioned by user once (``blocks``). Given the movie vectors, each block solves
   for its user vectors and emits partial statistics for each movie (``tasks``).
2. The partial statistics are shuffled by movie, summed and solved (``evidence``).

``fit`` orchestrates both stages, and ``least_squares`` implements the per-task linear algebra.
"""
