"""Linked-data graphs from annotated TEI/XML corpora and fact tables, built as Spark jobs.

Every operator is a plain function from DataFrames to a DataFrame, so operators compose
with ``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
