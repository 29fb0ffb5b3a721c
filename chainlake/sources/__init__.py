"""Sources and sinks: landed tables, broker messages, JSONL, Bronze and the lake."""
