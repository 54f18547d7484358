"""Load orchestration: run a definition or a set of resources to write tables, save state and produce a report."""
