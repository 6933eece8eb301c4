"""Where records come from and go to: topics, catalog tables, HTTP and the synthetic generator."""
