"""clickmart: an online shop's clickstream-to-warehouse pipeline on Spark.

Raw event logs, crawler responses, an IP range database and a currency seed go
in; a star schema of sales, data-quality reports and dashboard tables come out.
Everything is expressed with the DataFrame and Structured Streaming APIs so
that Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
