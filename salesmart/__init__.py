"""salesmart: a retail sales warehouse built on Spark.

Raw shop CSV drops are loaded incrementally with an audit log, validated into a
typed staging table (bad lines are quarantined with a reason), and turned into a
star schema, customer recency-frequency-monetary and monthly revenue marts, and
dashboard reports. Every step is a DataFrame-to-DataFrame function; the jobs in
``salesmart.plans`` persist them as Parquet tables.
"""

__version__ = "0.1.0"
