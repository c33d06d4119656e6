"""Jobs and reports; each public ``*_job`` takes ``(spark, root, ...)``.

``root`` is the folder holding the input tables as ``<name>.parquet``.
"""
