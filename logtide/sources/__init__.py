"""Sources: log tables (batch and stream), lookups, JSON codecs, incremental reads."""
