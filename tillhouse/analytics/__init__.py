"""Analytical queries over the data marts, the snowflake schema and the sales feed."""
