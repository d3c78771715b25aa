"""Readers of landed inputs: the folder listing, logger files, project databases, archives."""
