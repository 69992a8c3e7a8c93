"""Sources and sinks: the landing zone, stored tables, the catalog, exports and publishing."""
