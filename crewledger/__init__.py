"""Spark jobs that reconcile a contractor portal with the HR warehouse and the ERP."""

from crewledger.plans.scope import Scope
from crewledger.sources.extract import Extract
from crewledger.storage.store import Store

__all__ = ["Extract", "Scope", "Store"]
