"""Structured Streaming over arriving batch files: dimension loads, the transaction load
and running store-day totals, each restartable from its checkpoint."""
