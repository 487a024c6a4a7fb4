"""Business analytics on the warehouse. Each query takes a star schema, optionally filtered."""
