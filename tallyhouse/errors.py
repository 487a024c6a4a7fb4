"""Exceptions raised by warehouse loads and cube requests."""

from __future__ import annotations


class WarehouseError(Exception):
    """Base class for this package's exceptions."""


class SourceError(WarehouseError):
    """The source is missing a table, column or extract that a load requires."""


class NotLoadedError(WarehouseError):
    """A job tried to read a warehouse table that has not been loaded yet."""


class StaleSnapshotError(WarehouseError):
    """Another writer published to the store after this writer opened it."""


class RequestError(WarehouseError, ValueError):
    """A cube request contains an unknown name or an unsupported combination."""


class ConstraintError(WarehouseError):
    """Rows violate a table constraint."""

    def __init__(self, table: str, rule: str, violations: int):
        super().__init__(f"{table}: {violations} violation(s) of rule '{rule}'")
        self.table = table
        self.rule = rule
        self.violations = violations
