"""Sources and sinks: the landing zone, remote feeds, tables and external targets."""
