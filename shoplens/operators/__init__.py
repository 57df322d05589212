"""operators of shoplens."""
