"""DataFrame-to-DataFrame operators: Silver, Gold, warehouse merges and serving."""
