"""runway: a PySpark job that turns landed on-time flight rows and a free-text
data dictionary into an analytics-ready star schema, plus the reports,
incremental loads and streams built on it."""

__version__ = "0.1.0"
