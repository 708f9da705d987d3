"""Plan-versus-actual freight cost reporting on PySpark."""

from laneledger.ledger import Ledger
from laneledger.runtime import build_session
from laneledger.sources.tables import read_ledger
from laneledger.sources.warehouse import Warehouse

__all__ = ["Ledger", "Warehouse", "build_session", "read_ledger"]
