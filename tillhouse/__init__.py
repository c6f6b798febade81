"""Tillhouse: a sales data warehouse on Spark, from raw point-of-sale exports to reporting marts."""
