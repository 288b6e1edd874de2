"""Strategies for loading incoming records into the room and student tables."""
