"""Idempotent data lake jobs. Each can be rerun after an interruption without duplicating rows."""
