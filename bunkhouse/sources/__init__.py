"""Readers for snapshots, JSON input files, SQL files and exported documents."""
