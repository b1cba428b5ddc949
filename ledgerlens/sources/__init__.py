"""Reading delivered CSV extracts and writing tables, snapshots and views."""
