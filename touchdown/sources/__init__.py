"""Reading the source tables, scanning time ranges and writing extracts."""
