"""Revenue analytics for hotel and short-term-rental portfolios, on PySpark."""

__version__ = "0.1.0"
