"""Spark jobs that turn soil telemetry and weather forecasts into irrigation decisions.

Batch jobs are in ``loamline.plans`` and streaming jobs in ``loamline.streaming``. Each takes a
Spark session and the directory containing the input tables, and returns a DataFrame.
"""

__version__ = "0.1.0"
