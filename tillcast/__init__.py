"""Repeat-purchase analytics on Apache Spark to predict which customers will buy next week."""

from tillcast.session import build_session
from tillcast.settings import AS_CODED, AS_DOCUMENTED, Settings

__all__ = ["AS_CODED", "AS_DOCUMENTED", "Settings", "build_session"]
