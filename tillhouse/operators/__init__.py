"""DataFrame -> DataFrame operators of the warehouse: cleansing, deduplication, history
merges, point-in-time joins, validation, fact measures, enrichment, quality checks and marts."""
