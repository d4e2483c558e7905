"""Campaign audiences, delivery lists and campaign reports for a subscription business, on Spark."""

from mailwright.session import build_session
from mailwright.sources.tables import Tables

__all__ = ["Tables", "build_session"]
