"""Filter, validate, merge and aggregate exam results whose fields are raw strings."""
