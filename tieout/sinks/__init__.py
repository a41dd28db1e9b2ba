"""Output sinks: partitioned tables, keyed tables, audit exports and text sheets."""
