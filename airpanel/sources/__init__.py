"""Sources and sinks: monitoring feeds, sensor uploads, CSV folders, table writers."""
