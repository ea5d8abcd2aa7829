"""lumenflow: click-stream, payment, catalog-search, document-maintenance and
warehouse analytics expressed as Spark DataFrame jobs.

Operators are plain functions from DataFrames to DataFrames (``operators``),
readers and writers live in ``sources``, column-level helpers in
``functions``, ready-made jobs over a data folder in ``plans`` and the
Structured Streaming forms in ``streaming``.
"""

__version__ = "0.1.0"
