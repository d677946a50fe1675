"""Sources and sinks: landed tables, typed monitoring views, offsets, topics and indices."""
