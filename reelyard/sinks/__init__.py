"""Writers for tables and rejected records. Appends are resumable by load id, and merges are atomic."""
