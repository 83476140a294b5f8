"""Spark jobs for refrigerated truck fleet telemetry.

Batch jobs live in ``plans`` and streaming jobs in ``streaming``. Both are built from the column expressions in
``functions``, the DataFrame operators in ``operators``, the decision trees in ``models`` and the readers and tables in
``sources``.
"""

__version__ = "0.1.0"
