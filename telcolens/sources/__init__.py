"""Source tables, declared schemas, snapshot tables and report export."""
