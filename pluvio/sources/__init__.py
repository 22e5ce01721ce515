"""Readers and writers: raw readings, live API pages, forecast logs and checkpoints."""
