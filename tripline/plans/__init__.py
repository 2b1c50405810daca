"""Jobs: operators composed over stored tables, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``: ``ride_messages``
(the topic envelope), ``ride_bronze``, ``ride_silver`` and ``check_specs``.
Jobs that write place their tables in a fresh folder under the shared
``spark.checkpoint.dir`` and return what they stored, read back.
"""
