"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations alongside the jobs that run them on a data directory. A job takes
``(spark, data_dir)`` and returns its result; jobs that write tables also take ``output_dir``. The ``sql`` directory
contains reference SQL implementations that the tests compare against.
"""
