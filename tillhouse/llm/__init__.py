"""Text corpus preparation for language-model training: filtering, deduplication,
tokenising, packing and search, each as a Spark job over whole tables."""
