"""PySpark jobs for retail sales rankings and their supporting data pipelines."""

from tillrank.functions.days import DayRange
from tillrank.session import get_session

__all__ = ["DayRange", "get_session"]
