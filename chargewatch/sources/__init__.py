"""Sources and sinks: landed tables, Bronze line files, feeds and landing loads."""
