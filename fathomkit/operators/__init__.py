"""Named analyses over the canonical sensor table."""
