"""Column-level functions: text parsing, keyed random draws and small reshapes."""
