"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Jobs that write (Silver, Gold, rejects, warehouse) put their tables in a fresh
folder under the session's checkpoint directory and return what they wrote,
read back from storage.
"""
