"""Operators for preparing language-model training data.

The Python functions that run inside Spark tasks travel with the job, so
executors need numpy and pyarrow but not this package.
"""

from tickwise.functions.shipping import ship_by_value

ship_by_value(__name__)
