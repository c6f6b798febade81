"""DataFrame transformations for the snowflake schema: feed, dimensions, fact table and marts."""
