"""File-based tables with idempotent writes, so failed jobs can retry without duplicating rows."""
