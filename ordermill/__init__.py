"""Daily loads, reports and analyses of an online shop's orders, reviews and shipments."""

__version__ = "0.1.0"
