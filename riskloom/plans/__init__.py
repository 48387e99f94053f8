"""Predefined queries that take ``(spark, data_dir)``, where ``data_dir`` contains the standard tables."""
