"""Jobs that load source data into target tables and persist state between runs."""
