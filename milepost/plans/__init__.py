"""Predefined jobs over a dataset: each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan applies library components to the input tables in ``data_dir`` (see ``milepost.sources.inputs``). Plans that
write data use a new warehouse in the session's scratch directory, so the input dataset is never modified. Dates and
thresholds are keyword arguments.
"""
