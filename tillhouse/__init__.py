"""tillhouse: a retail star-schema warehouse on Spark.

Raw CSV batch feeds (as string tables) are cleansed and deduplicated by declared specs,
merged into SCD1/SCD2 dimensions (late batches included), validated point-of-sale lines
are joined to the versions valid at sale time and upserted into a currency-converted fact,
quality checks run at every layer, and marts feed dashboards.
"""

__version__ = "0.1.0"
