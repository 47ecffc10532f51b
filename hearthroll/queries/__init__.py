"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Date-dependent queries also take a ``config``, which
defaults to `SNAPSHOT_CONFIG`. Queries that publish output also take an ``output_dir``, which defaults to a new
folder under ``spark.checkpoint.dir``. In either case they return the data that was written.
"""

from datetime import date

from hearthroll.config import ReportConfig

# A fixed report date keeps the predefined queries reproducible. ``ReportConfig()`` uses the current date.
SNAPSHOT_CONFIG = ReportConfig(report_date=date(2026, 6, 1))
