"""Multi-tenant marketing analytics on Spark.

Turns nested web-analytics events and advertising statistics into sessions,
attributed conversions, a daily campaign mart with return on ad spend, and the
dashboards, industry reports, alerts and data-quality checks built on it.

Every operator is a DataFrame -> DataFrame function made of built-in Spark
expressions. The tenant is a column, so one plan serves all tenants; the run
date is an argument, so runs repeat exactly.
"""

from marketlens.config import RunConfig

__all__ = ["RunConfig"]
