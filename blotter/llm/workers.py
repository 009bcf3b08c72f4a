"""Makes this package importable in Python workers, however the session was started."""

from blotter.session import ship_package

__all__ = ["ship_package"]
