"""Jobs that write to a warehouse: ingest, refresh, reload, merge, rewrite and train."""
