"""Predefined analyses over a directory of review tables; each takes ``(spark, data_dir)``."""
