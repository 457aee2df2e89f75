"""Sources: the raw-file registry, HTTP snapshots, delimited files and the lake."""
