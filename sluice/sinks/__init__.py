"""Writers: delimited text, JSON reports, partitioned tables and per-key logs."""
