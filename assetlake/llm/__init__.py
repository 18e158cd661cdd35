"""Operators for preparing language-model training text.

Every operator takes DataFrames and column names and returns DataFrames.
Tables that a job reads more than once are written to the shared folder named
by ``spark.checkpoint.dir`` (see :mod:`assetlake.llm.working`), so a job
survives the loss of executors.
"""
