"""Writers that commit their changes atomically."""
