"""functions of shoplens."""
