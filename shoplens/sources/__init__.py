"""sources of shoplens."""
