"""Wardlens: a hospital-quality lakehouse on Apache Spark.

Quarterly CSV releases are ingested as strings (bronze), cleaned and typed (silver), and modelled
as a star schema with a scorecard (gold), with reporting, audits and incremental updates on top.
"""

__version__ = "0.1.0"
