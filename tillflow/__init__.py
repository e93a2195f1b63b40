"""tillflow: retail sales analytics on Apache Spark.

Batch ETL over landed till files, a star-schema warehouse with its reports,
integrity audits, data-lake zone flows and a Structured Streaming job for
sale events.  Every job is a DataFrame plan; see README.md.
"""

__version__ = "0.1.0"
