"""Readers and writers: capture files, CSV exports, models, stored tables and the alert log."""
