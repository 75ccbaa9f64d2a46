"""Reading sources, the managed-table writer and schema tools."""
