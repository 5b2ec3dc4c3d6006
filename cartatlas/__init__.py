"""Sales reporting and IP geolocation for e-commerce purchases, built on Apache Spark."""

__version__ = "0.1.0"
