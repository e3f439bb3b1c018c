"""Help-desk reporting and analytics on PySpark."""

from deskpulse.sources.tables import HelpDesk
from deskpulse.sources.warehouse import Warehouse
from deskpulse.targets import Band, Targets

__all__ = ["Band", "HelpDesk", "Targets", "Warehouse"]
