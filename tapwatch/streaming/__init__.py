"""Structured Streaming jobs that watch a folder of packets or capture files."""

from pathlib import Path

# SQL for the result each stream converges to, loaded with ``tapwatch.plans.sql.load_statement``.
SQL_FOLDER = Path(__file__).parent / "sql"
