"""plans of shoplens."""
