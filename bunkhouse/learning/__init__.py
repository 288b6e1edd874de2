"""Models for clustering rooms and assisting with the manual correction of incomplete records."""
