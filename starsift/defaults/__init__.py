"""Default lookup tables, used by the jobs unless overridden."""
