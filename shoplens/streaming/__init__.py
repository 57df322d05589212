"""streaming of shoplens."""
