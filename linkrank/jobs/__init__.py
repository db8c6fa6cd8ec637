"""Ready-made reports over a folder of parquet tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame; nothing is collected.
Reports that save files write them to a fresh folder under the session's
checkpoint folder and return what was written, read back.
"""
