"""ratekit: explicit-rating analytics on Apache Spark.

Reads raw rating logs and movie catalogues, validates and quarantines bad
input, makes a repeatable stratified holdout split with no cold-start users
or items, profiles the data, fits additive item/user/genre/week effects with
optional shrinkage, tunes the penalty over whole grids in one pass, and scores
models by RMSE.  Every operation is a DataFrame transformation, so Spark's
optimizer plans and distributes the work.
"""

__version__ = "0.1.0"
