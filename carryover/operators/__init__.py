"""DataFrame operators: keys and key maps, joins, reshaping, checks, scans, graphs."""
