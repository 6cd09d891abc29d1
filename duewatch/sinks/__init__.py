"""Output sinks: overwritten tables, batch logs, outboxes and databases."""
