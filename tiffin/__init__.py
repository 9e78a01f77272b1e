"""Tiffin: a layered, incremental food-delivery warehouse on PySpark.

CSV files are ingested from a landing folder into *raw* tables as strings, upserted into typed *clean*
tables and versioned in SCD Type 2 *dimensions*. ``tiffin.plans.warehouse`` runs the full pipeline.
"""
