"""Find manipulative wording in web pages with Apache Spark."""

__version__ = "0.1.0"
