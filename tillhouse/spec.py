"""Declared table specs.

A spec lists a feed's business columns in file order with their clean-layer type and the
rules the cleanser and the quality checks read: key membership, required-ness, a default
for bad values, a validity pattern, a named format, case folding and allowed values.
Schemas are fixed and declared, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

STRING = "string"
LONG = "bigint"
DECIMAL = "decimal(38,9)"
DATE = "date"
TIMESTAMP = "timestamp"

# Case folding applied to a cleansed string column.
TITLE = "title"
UPPER = "upper"
KEEP = "keep"


@dataclass(frozen=True)
class Col:
    name: str
    type: str = STRING
    description: str = ""
    key: bool = False
    required: bool = False
    default: str | None = None
    pattern: str | None = None
    format: str | None = None
    case: str = TITLE
    allowed: tuple[str, ...] = ()
    derived: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A feed and its dimension.

    ``natural_key`` names the merge key of the dimension (for a keyless feed, the columns
    that identify a promotion); ``history`` is ``"scd2"`` or ``"scd1"``; ``tracked`` lists
    the attributes whose change opens a new version (default: every non-key, non-derived
    column); ``dropped`` lists clean-layer columns the dimension leaves out.
    """

    name: str
    feed: str
    columns: tuple[Col, ...]
    natural_key: tuple[str, ...] = ()
    history: str = "scd2"
    surrogate: str = ""
    dropped: tuple[str, ...] = ()
    tracked_override: tuple[str, ...] | None = None
    derived: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.columns if c.key]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def dimension_columns(self) -> list[str]:
        """Business columns carried by the dimension, in declared order."""
        return [c.name for c in self.columns if c.name not in self.dropped]

    @property
    def attributes(self) -> list[str]:
        return [n for n in self.dimension_columns if n not in self.natural_key]

    @property
    def tracked(self) -> list[str]:
        if self.tracked_override is not None:
            return list(self.tracked_override)
        return [n for n in self.attributes if not self.col(n).derived]
