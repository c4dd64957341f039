"""Writers with the replace and append semantics the jobs need."""
