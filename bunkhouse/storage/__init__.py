"""Writers for tables, lookup copies and exported documents."""
