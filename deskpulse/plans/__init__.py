"""The reporting models, as lazy plans from raw tables through facts to marts."""
