"""End-to-end jobs run by the CLI. Each takes paths or tables, then writes and verifies its outputs."""
