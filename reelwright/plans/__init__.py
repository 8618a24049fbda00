"""Film business logic, expressed as DataFrame transformations that do not write to the warehouse."""
