"""Customer-retention analytics on Spark: predict repeat customers from an order log."""

__version__ = "0.1.0"
